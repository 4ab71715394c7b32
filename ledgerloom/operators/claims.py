"""Unique keys in master tables: who may take a name, code or e-mail address, in order of the requests.

A request takes a key for a new record or for one that is renamed, and a rename frees the record's old
key for later requests. Outcomes therefore depend on earlier ones. They are settled for all requests
at once, in rounds: every round replays the keys' holders from the last round's outcomes, until none
changes. An outcome is final as soon as those before it are, so the rounds follow the longest chain of
requests that wait for each other's keys, not their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip
from ledgerloom.operators.positions import with_position
from ledgerloom.session import ensure_checkpoint_dir

ACCEPTED, CONFLICT, INVALID, UNKNOWN = "accepted", "conflict", "invalid", "unknown"


def free_keys(claims: DataFrame, held: DataFrame) -> DataFrame:
    """(seq, free) for every claim: whether no other record has the key when the claim's turn comes.

    ``claims``: seq (unique), record (NULL for a new one), key, able. A claim that finds its key free
    takes it if it is ``able``; the record's former key is free from then on. ``held``: (record, key) at
    the start, where several records may share a key. Keys compare exactly.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    start = held.groupBy("key").agg(F.count("*").alias("holders"))
    first = held.select("record", F.col("key").alias("first_key"))
    # New records get numbers of their own, below those of existing ones.
    named = claims.withColumn("record", F.coalesce(F.col("record").cast("string"), F.concat(F.lit("new-"), F.col("seq"))))
    named = named.join(first.withColumn("record", F.col("record").cast("string")), "record", "left")
    state = named.join(start, "key", "left").select(
        "seq", "record", "key", "able", "first_key", F.coalesce("holders", F.lit(0)).alias("holders"), F.lit(True).alias("free")
    )
    state = state.checkpoint()
    earlier = Window.partitionBy("record").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    while True:
        takes = F.col("able") & F.col("free")
        former = F.coalesce(F.last(F.when(takes, F.col("key")), ignorenulls=True).over(earlier), F.col("first_key"))
        own = state.withColumn("former", former)
        asks = own.select("key", "seq", takes.cast("int").alias("change"), F.lit(True).alias("asks"))
        leaves = own.where(takes & F.col("former").isNotNull()).select(
            F.col("former").alias("key"), "seq", F.lit(-1).alias("change"), F.lit(False).alias("asks")
        )
        moved = F.coalesce(F.sum("change").over(before), F.lit(0)).alias("moved")
        others = asks.unionByName(leaves).select("seq", "asks", moved).where("asks").select("seq", "moved")
        held_by_itself = F.coalesce((F.col("former") == F.col("key")).cast("int"), F.lit(0))
        now = F.col("holders") + F.col("moved") - held_by_itself == 0
        following = own.join(others, "seq").select(*state.columns[:-1], now.alias("free"), F.col("free").alias("was"))
        following = following.checkpoint()
        state = following.drop("was")
        if following.where("free <> was").isEmpty():
            return state.select("seq", "free")


def master_key(entity: Column, key: Column) -> Column:
    """How a key compares within its kind of record: items exactly, the others without regard to case."""
    return F.when(entity == "item", key).otherwise(F.lower(key))


def screen_master_changes(
    changes: DataFrame, vendors: DataFrame, sites: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Admit new vendors, sites, items and users, and vendor renames: ``changes`` with key and outcome.

    ``changes``: (seq, entity, action, vendor_id, new_key, name). Other actions are left out. The names
    and addresses asked for are trimmed for vendors and users. The outcome is the first that holds:
    invalid (no key, or no name on a new site, item or user), conflict (another record has the key),
    unknown (a rename of no known vendor), accepted.
    """
    entity, action = F.col("entity"), F.col("action")
    creates = (action == "create") & entity.isin("vendor", "site", "item", "user")
    renames = (action == "rename") & (entity == "vendor")
    asked = changes.where(creates | renames)
    key = F.when(entity.isin("vendor", "user"), strip(F.col("new_key"))).otherwise(F.col("new_key"))
    missing = lambda c: F.coalesce(c, F.lit("")) == ""
    known = vendors.select(F.col("id").alias("vendor_id"), F.lit(True).alias("known")).distinct()
    rows = asked.withColumn("key", key).join(known, "vendor_id", "left").withColumns(
        {
            "known": (F.col("action") == "create") | F.coalesce("known", F.lit(False)),
            "invalid": missing(F.col("key")) | ((F.col("action") == "create") & (entity != "vendor") & missing(F.col("name"))),
        }
    )
    compared = F.concat(entity, F.lit(":"), master_key(entity, F.col("key")))
    record = F.when(F.col("action") == "rename", F.col("vendor_id"))
    claims = rows.where("NOT invalid").select("seq", record.alias("record"), compared.alias("key"), F.col("known").alias("able"))
    stored = {"vendor": (vendors, "name"), "site": (sites, "code"), "item": (items, "item_code"), "user": (users, "email")}
    # Only vendors can be renamed, so only they need to be told apart.
    held = [
        table.select(
            (F.col("id") if kind == "vendor" else F.lit(None).cast("long")).alias("record"),
            F.concat(F.lit(f"{kind}:"), master_key(F.lit(kind), F.col(column))).alias("key"),
        )
        for kind, (table, column) in stored.items()
    ]
    free = free_keys(claims, reduce(DataFrame.unionByName, held).where("key IS NOT NULL"))
    outcome = (
        F.when(F.col("invalid"), INVALID)
        .when(~F.col("free"), CONFLICT)
        .when(~F.col("known"), UNKNOWN)
        .otherwise(ACCEPTED)
    )
    return rows.join(free, "seq", "left").select(*changes.columns, "key", outcome.alias("outcome"))


def next_masters(
    screened: DataFrame, vendors: DataFrame, sites: DataFrame, items: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """The master tables after the accepted changes, and the refused ones with their reason.

    New records are active and numbered on in the order of their requests; other columns stay NULL.
    """
    accepted = screened.where(F.col("outcome") == ACCEPTED)
    last = accepted.where("action = 'rename'").groupBy(F.col("vendor_id").alias("id")).agg(F.max_by("key", "seq").alias("renamed"))
    renamed = vendors.join(last, "id", "left").withColumn("name", F.coalesce("renamed", "name")).select(vendors.columns)

    def added(table: DataFrame, kind: str, **columns: Column) -> DataFrame:
        fresh = accepted.where((F.col("action") == "create") & (F.col("entity") == kind))
        if "id" in table.columns:
            top = table.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
            fresh = with_position(fresh, [F.col("seq")], "id", start=top + 1)
            columns["id"] = F.col("id")
        rows = fresh.select(*[v.alias(k) for k, v in columns.items()], F.lit(True).alias("is_active"))
        return table.unionByName(rows, allowMissingColumns=True)

    name, key = F.col("name"), F.col("key")
    return {
        "vendor_master": added(renamed, "vendor", name=key),
        "sites": added(sites, "site", code=key, name=name),
        "stock_items": added(items, "item", item_code=key, item_name=name),
        "users": added(users, "user", email=key, name=name),
        "refused": screened.where(F.col("outcome") != ACCEPTED),
    }
