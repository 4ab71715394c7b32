"""Deleting records together with what depends on them, by a declared list of links between tables.

A link says which column of a child table names a record of a parent table, and what a child means
for its parent's deletion: either it holds the parent back, or it goes with it. Links are walked level
by level from the records asked for, so that a child that goes can itself be held or take others along.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDS, GOES = "holds", "goes"


@dataclass(frozen=True)
class Link:
    """Rows of ``child`` whose ``column`` has the key of a ``parent`` record."""

    parent: str
    child: str
    column: str
    effect: str


#: Column that names the records of each table.
KEYS = {
    "vendor_master": "id",
    "stock_items": "item_code",
    "stock_moves": "seq",
    "quotations": "id",
    "purchase_orders": "po_number",
    "bills": "sl",
    "bill_lines": "id",
    "bill_updates": "sl",
    "grn_entries": "id",
    "material_trackers": "id",
}

#: Requisitions and orders keep their lines inside the row, so these go without a link.
LINKS = (
    Link("vendor_master", "quotations", "vendor_id", HOLDS),
    Link("stock_items", "stock_moves", "item_code", GOES),
    Link("purchase_orders", "bills", "po_number", HOLDS),
    Link("purchase_orders", "grn_entries", "po_number", HOLDS),
    Link("bills", "bill_lines", "sl", GOES),
    Link("bills", "bill_updates", "sl", GOES),
)


def dependants(
    tables: dict[str, DataFrame], table: str, wanted: DataFrame, links: tuple[Link, ...], keys: dict[str, str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Who holds the ``wanted`` records (key) of ``table``, and what would go with them.

    Returns (held, reached): ``held`` has the keys that a dependant holds back on any level; ``reached``
    has, for every table, the pairs (root, key) of records that go with a wanted one. Links must not
    lead back to a table above them.
    """
    level = {table: wanted.select(F.col("key").alias("root"), "key").distinct()}
    reached, held = dict(level), [wanted.select(F.col("key").alias("root")).limit(0)]
    while level:
        below: dict[str, list[DataFrame]] = {}
        for link in links:
            if link.parent not in level or link.child not in tables:
                continue
            children = tables[link.child].select(F.col(keys[link.child]).alias("own"), F.col(link.column).alias("key"))
            if link.effect == HOLDS:
                held.append(level[link.parent].join(children, "key", "left_semi").select("root"))
            else:
                found = level[link.parent].join(children, "key").select("root", F.col("own").alias("key"))
                below.setdefault(link.child, []).append(found)
        level = {name: reduce(DataFrame.unionByName, parts).distinct() for name, parts in below.items()}
        for name, found in level.items():
            reached[name] = reached[name].unionByName(found).distinct() if name in reached else found
    return reduce(DataFrame.unionByName, held).distinct(), reached


def remove_records(
    tables: dict[str, DataFrame],
    table: str,
    wanted: DataFrame,
    links: tuple[Link, ...] = LINKS,
    keys: dict[str, str] = KEYS,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the ``wanted`` records (key) of ``table`` with their dependants, unless something holds them.

    Returns (outcomes, next tables). Outcomes has one row per distinct wanted key: key, outcome
    (``deleted``, ``held`` or ``unknown``) and, for every table that a deletion can reach, how many of its
    rows went, in a map. Only tables that a deletion can change are returned.
    """
    asked = wanted.where("key IS NOT NULL").select("key").distinct()
    present = asked.join(tables[table].select(F.col(keys[table]).alias("key")), "key", "left_semi")
    held, reached = dependants(tables, table, present, links, keys)
    going = {name: found.join(held, "root", "left_anti") for name, found in reached.items()}
    rest = {
        name: tables[name].join(found.select(F.col("key").alias(keys[name])).distinct(), keys[name], "left_anti")
        for name, found in going.items()
    }
    counts = [found.select("root", F.lit(name).alias("table_name")) for name, found in going.items()]
    removed = reduce(DataFrame.unionByName, counts).groupBy("root", "table_name").agg(F.count("*").alias("n"))
    removed = removed.groupBy("root").agg(F.map_from_entries(F.collect_list(F.struct("table_name", "n"))).alias("removed"))
    outcomes = (
        asked.join(present.withColumn("known", F.lit(True)), "key", "left")
        .join(held.select(F.col("root").alias("key"), F.lit(True).alias("held")), "key", "left")
        .join(removed.join(held, "root", "left_anti").withColumnRenamed("root", "key"), "key", "left")
        .select("key", F.expr("CASE WHEN known IS NULL THEN 'unknown' WHEN held THEN 'held' ELSE 'deleted' END AS outcome"), "removed")
    )
    return outcomes, rest


def delete_masters(requests: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply requests to delete vendors and stock items: (outcomes, next tables).

    ``requests``: (seq, entity, vendor_id, item_code) with entity ``vendor`` or ``item``; item codes are
    trimmed. One outcome per request with the number of stock movements that went along. A second
    request for a deleted record finds it unknown.
    """
    from ledgerloom.functions.text import strip

    code = strip(F.col("item_code"))
    asked = {
        "vendor": ("vendor_master", F.col("vendor_id")),
        "item": ("stock_items", F.when(code != "", code)),
    }
    parts, following = [], {}
    for entity, (table, key) in asked.items():
        own = requests.where(F.col("entity") == entity).select("seq", "entity", key.alias("key"))
        outcomes, rest = remove_records(tables, table, own)
        following |= rest
        first = own.where("key IS NOT NULL").groupBy("key").agg(F.min("seq").alias("first"))
        judged = own.join(outcomes.join(first, "key"), "key", "left")
        repeated = (F.col("outcome") == "deleted") & (F.col("seq") > F.col("first"))
        outcome = F.when(F.col("outcome").isNull() | repeated, "unknown").otherwise(F.col("outcome"))
        moves = F.when(outcome == "deleted", F.coalesce(F.try_element_at("removed", F.lit("stock_moves")), F.lit(0)))
        parts.append(judged.select("seq", "entity", outcome.alias("outcome"), F.coalesce(moves, F.lit(0)).alias("moves_removed")))
    return reduce(DataFrame.unionByName, parts), following
