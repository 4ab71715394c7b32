"""Allowing and blocking web addresses by rules, and by a learnt judgement where no rule fits.

The judgement is a logistic regression on hashed character n-grams of host and path, fitted on a small
table of labelled addresses. Scoring is one expression of built-in functions.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SIZES = (3, 4, 5)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Made-up names of sites that corpora leave out: gambling, pills, adult content, advertising, spam, fraud.
UNWANTED = """
casino-royal online-casino lucky-casino casino-bonus casinos poker-win free-poker pokerroom bet-now sports-bets best-bets
live-betting free-spins slots-win jackpot-win win-big lottery-win free-prize free-gift cheap-pills pills-online diet-pills
cheap-viagra cheap-meds cheap-pharma cheap-replica cheap-loans payday-loans fast-cash adult-video adult-chat adults-only
xxx-tube hot-sex sex-dating porn-x adult-x hot-girls ads-server ad-track ads-click track-ads adtracker banner-ads
click-track ads-popup spam-links link-farm seo-spam spamblog spam-mail content-farm crack-keygen warez-free crypto-double
get-rich free-followers free-money win-iphone cheap-watches
"""

#: Made-up names of ordinary sites.
ORDINARY = """
library museum university school news weather recipes hospital council docs railway travel theatre books history wiki
forum football music farming astronomy language shop bakery mountain energy insurance teacher orchestra water cinema
bicycle statistics kitchen harbour archive parliament biology radio gallery north-shore dictionary children photography
heritage transport engineering theology nation weather-station the-observer athletics therapy others heathland rather
thunder northern eastern western southern another together weathering breathing ordering rendering station nationtimes
table-tennis reasonable sensible onion honor interest interior winter window winding tracking-birds farmers free-library
aderland leisure treasure tonality shelter theorem thesis stone stonework rivers riverside ashland handcraft ontario
andover tinder-box bluebird edition traditions foundation institute institution seaside hearing athens thread leather
"""

#: Ends of addresses that occur with sites of either kind.
PATHS = ("/en/1204.html", "/", "/en/7319/", "/fr/5521", "/de/3301/", "/es/9120.html", "/en/4410?page=2")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


CORPUS_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


@dataclass(frozen=True)
class Model:
    """Weight of each bucket, and the score of an address without any known n-gram."""

    weights: tuple[float, ...]
    base: float


def small(text: Column) -> Column:
    """``text`` with A to Z in lower case; other letters stay."""
    return F.translate(text, CAPITALS, SMALL)


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, A to Z in lower case; empty without ``://``."""
    return small(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path with its first slash, without query and fragment; may be empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def gram_buckets(host: Column, path: Column) -> Column:
    """Buckets of the distinct character n-grams of an address, whose numbers all count as 0."""
    text = F.concat(F.lit("."), host, small(F.regexp_replace(path, "[0-9]+", "0")))
    # A look-ahead matches at every character, so that neighbouring n-grams overlap.
    grams = F.concat(*[F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in SIZES])
    return F.array_distinct(F.transform(grams, lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int")))


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled addresses: (url, unwanted)."""
    kinds = [F.struct(F.lit(text).alias("names"), F.lit(k).alias("unwanted")) for k, text in ((1, UNWANTED), (0, ORDINARY))]
    lists = spark.range(1).select(F.inline(F.array(*kinds)))
    names = F.split(F.trim(F.translate("names", "\n", " ")), " +")
    sites = lists.select(F.posexplode(names).alias("place", "site"), "unwanted")
    path = F.element_at(F.array(*map(F.lit, PATHS)), (F.col("place") % len(PATHS) + 1).cast("int"))
    return sites.select(F.concat(F.lit("http://"), "site", F.lit(".test"), path).alias("url"), "unwanted")


def fit(labelled: DataFrame, penalty: float = 0.01, most: int = 100_000) -> Model:
    """Fit the regression on (url, unwanted) rows, of which at most ``most`` are used, by a hash.

    N-grams of a single address are left out, as they say little about others. So are rows with a NULL.
    """
    # Imported here, as MLlib takes memory in every process that loads it.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    usable = labelled.where("url IS NOT NULL AND unwanted IS NOT NULL")
    url = F.col("url")
    rows = usable.orderBy(F.xxhash64("url"), "url", "unwanted").limit(most)
    rows = rows.select(F.col("unwanted").cast("double"), gram_buckets(host_of(url), path_of(url))).collect()
    often = Counter(b for _, grams in rows for b in grams)
    column = {b: i for i, b in enumerate(sorted(b for b, n in often.items() if n > 1))}
    if not column:
        return Model((0.0,) * BUCKETS, -1.0)
    known = [(label, sorted(column[b] for b in grams if b in column)) for label, grams in rows]
    points = [(label, Vectors.sparse(len(column), own, [1.0] * len(own))) for label, own in known]
    table = labelled.sparkSession.createDataFrame(points, ["label", "features"]).coalesce(1)
    fitted = LogisticRegression(maxIter=30, regParam=penalty, standardization=False).fit(table)
    weights = dict(zip(column, fitted.coefficients.toArray().tolist(), strict=True))
    return Model(tuple(weights.get(b, 0.0) for b in range(BUCKETS)), float(fitted.intercept))


def unwanted_score(host: Column, path: Column, model: Model) -> Column:
    """Probability that an address is unwanted."""
    text = ",".join(f"{w:.5g}" if w else "0" for w in model.weights)
    weights = F.split(F.lit(text), ",").cast("array<double>")  # constant, so worked out once
    total = F.aggregate(gram_buckets(host, path), F.lit(model.base), lambda sum_, b: sum_ + F.get(weights, b))
    return 1 / (1 + F.exp(-total))


def rule_of(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL. Meant for up to some hundred rules."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def judge_addresses(pages: DataFrame, model: Model, rules: tuple[Rule, ...] = (), url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, score and verdict (``allow`` or ``block``) of each address.

    The longest rule that fits decides; without one, addresses that score 1/2 or more are blocked. A
    NULL address, or one without ``://``, has an empty host and path. Columns of ``pages`` named like
    a result column are replaced by it.
    """
    results = ("host", "path", "rule", "score", "verdict")
    own = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    address = F.col(f"`{url}`")
    # Step by step, as a column that is used twice in one step would be worked out twice.
    parts = pages.select(own, host_of(address).alias("host"), path_of(address).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = parts.select("*", rule_of(host, path, rules).alias("found"), unwanted_score(host, path, model).alias("score"))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    columns = [F.col("row")[c].alias(c) for c in pages.columns if c not in results]
    return judged.select(*columns, "host", "path", F.col("found.rule").alias("rule"), "score", verdict.alias("verdict"))


def judged_pages(spark, folder: str) -> DataFrame:
    """The verdict on every page's address by the corpus rules and the built-in labelled addresses."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    judged = judge_addresses(pages, fit(labelled_addresses(spark)), CORPUS_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
