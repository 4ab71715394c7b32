"""Drawing the documents that are most like a target corpus, by importance weights and random noise.

Every word and pair of neighbouring words falls into one of BUCKETS buckets. A bucket's gain is the
log ratio of its share of the target to its share of the corpus, and a document's weight is the mean
gain of its features. Adding noise of a Gumbel distribution to the weights makes the highest scores a
draw without replacement. The lowest score still drawn is found by distributed quickselect: random
rows serve as pivots, exact counts below, at and above them tell where it lies, and only that part of
the keys goes on. The rows drawn are then sorted and ranked; the others never are.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import per_slice, saved, slices, word_blocks
from ledgerloom.operators.positions import with_position

BUCKETS = 10_000
FEWEST_WORDS = 20
PIVOTS = 16
SEED = 7
#: Letters and digits stay, A to Z in lower case, as do all bytes outside ASCII; the rest parts words.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of the features, block by block."""
    last = None
    for words in word_blocks(text.encode().translate(LETTERS)):
        if not words:
            continue
        single = list(map(crc32, words))
        before = single[:-1] if last is None else [last, *single[:-1]]
        after = words[1:] if last is None else words
        # The checksum of a pair goes on from that of its first word.
        pairs = [crc32(word, crc32(b" ", start)) for word, start in zip(after, before, strict=True)]
        last = single[-1]
        yield len(words), np.array(single + pairs, np.int64) % BUCKETS


def count_features(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for text in batch.column("text"):
                for _, found in feature_buckets(text.as_py() or ""):
                    total += np.bincount(found, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    parts = docs.select("text").mapInArrow(count, "bucket long, n long")
    rows = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # BUCKETS rows at most
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down."""
    ratio = (target + 1) * float(corpus.sum() + BUCKETS) / ((corpus + 1) * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every whole text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            words = features = total = 0
            for n, found in feature_buckets(text or ""):
                words, features, total = words + n, features + len(found), total + int(gain[found].sum())
            rows.append((words, features, total // features if features else 0))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        return pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_slice(rows, work, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run with one seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def smallest_keys_end(rows: DataFrame, names: list[str], k: int) -> tuple | None:
    """The ``k``-th smallest key by quickselect; ``names`` are long columns that together are unique."""
    part, turn = rows.select(*names), 0
    key = F.struct(*names)
    while k > 0:
        chosen = part.orderBy(F.xxhash64(*names, F.lit(turn)), *names).limit(PIVOTS).collect()
        if not chosen:
            return None
        pivots = sorted(map(tuple, chosen))
        fixed = [F.struct(*[F.lit(v).cast("long").alias(n) for v, n in zip(p, names, strict=True)]) for p in pivots]
        counts = part.agg(
            *[F.count_if(key < p).alias(f"below_{i}") for i, p in enumerate(fixed)],
            *[F.count_if(key == p).alias(f"at_{i}") for i, p in enumerate(fixed)],
        ).first()
        below, at = counts[: len(pivots)], counts[len(pivots) :]
        i = sum(n < k for n in below)  # pivots that are not above the key
        if i and below[i - 1] + at[i - 1] >= k:
            return pivots[i - 1]
        if i:
            part, k = part.where(key > fixed[i - 1]), k - below[i - 1] - at[i - 1]
        if i < len(pivots):
            part = part.where(key < fixed[i])
        turn += 1
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is NULL if it isn't drawn.

    ``percent`` of the documents with FEWEST_WORDS or more are drawn, those with the highest scores; of
    equal scores, the smaller id. Repeated rows count one by one. A NULL text has no words; a NULL id
    comes before all others.
    """
    weighed = weigh(docs, gains(count_features(docs), count_features(target)))
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    # The number tells repeated rows apart; writing the table fixes it.
    rows = saved(scored.withColumn("number", F.monotonically_increasing_id()), "resampling")
    names = ["place", "id", "number"]
    keyed = rows.withColumns({"place": -F.col("score"), "id": F.coalesce("doc_id", F.lit(-(1 << 63)))})
    able = keyed.where(F.col("n_words") >= FEWEST_WORDS)
    last = smallest_keys_end(able, names, able.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    end = F.struct(*[F.lit(v).cast("long").alias(n) for v, n in zip(last, names, strict=True)])
    drawn = (F.col("n_words") >= FEWEST_WORDS) & (F.struct(*names) <= end)
    winners = with_position(keyed.where(drawn), [F.col(n) for n in names], "rank")
    rest = keyed.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.select(*columns, "rank").unionByName(rest.select(*columns, "rank"))


def benchmark_like_documents(spark, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they are like the benchmark's texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
