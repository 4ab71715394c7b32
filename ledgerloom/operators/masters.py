"""Master data: listings, clean-up, repeatable loads, orphans and control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip
from ledgerloom.operators.orders import live
from ledgerloom.operators.positions import with_position


def master_listings(vendors: DataFrame, sites: DataFrame) -> DataFrame:
    """Active vendors by name (code-point order, ties by id) and active sites by id."""
    active = F.col("is_active") == F.lit(True)
    v = with_position(vendors.filter(active).select("id", "name"), [F.col("name"), F.col("id")])
    s = with_position(sites.filter(active).select("id", "name"), [F.col("id")])
    return v.select(F.lit("vendors").alias("listing"), "id", "name", "position").unionByName(
        s.select(F.lit("sites").alias("listing"), "id", "name", "position")
    )


def stock_listing(stock: DataFrame) -> DataFrame:
    """The stock catalogue ordered by category, then name, then code, with positions."""
    ordered = with_position(
        stock.select("item_code", "item_name", "category", "unit", "current_qty", "reorder_qty"),
        [F.col("category").asc_nulls_first(), F.col("item_name").asc_nulls_first(), F.col("item_code")],
    )
    return ordered.select("item_code", "item_name", "category", "unit", "current_qty", "reorder_qty", "position")


def normalize_vendors(vendors: DataFrame) -> DataFrame:
    """Trim vendor text (NULL becomes ''); trade name defaults to the name."""

    def clean(c: str):
        return F.coalesce(strip(F.col(c)), F.lit(""))

    trade = clean("trade_name")
    return vendors.select(
        "id",
        clean("name").alias("name"),
        F.when(trade == "", clean("name")).otherwise(trade).alias("trade_name"),
        clean("city").alias("city"),
        clean("gstin").alias("gstin"),
        clean("vendor_type").alias("vendor_type"),
        "is_active",
    )


def insert_missing(
    target: DataFrame, rows: DataFrame, key: str, order: str | None = None, only_if_empty: bool = False
) -> DataFrame:
    """Repeatable load: existing keys win, then the first incoming row per key.

    ``order`` picks the first incoming row of a repeated key (lowest value
    wins; without it, an arbitrary but single row). With ``only_if_empty``
    nothing is loaded into a table that already has rows, as for a seed
    catalogue. Loading the result again adds nothing.
    """
    incoming = rows.join(target.select(key), key, "left_anti")
    if order is not None:
        first = incoming.groupBy(key).agg(F.min(F.struct(order, *[c for c in incoming.columns if c not in (key, order)])).alias("_r"))
        incoming = first.select(key, "_r.*").select(*rows.columns)
    else:
        incoming = incoming.dropDuplicates([key])
    if only_if_empty:
        has_rows = target.select(F.lit(1).alias("_x")).limit(1).agg(F.count(F.lit(1))).scalar()
        incoming = incoming.filter(has_rows == 0)
    return target.unionByName(incoming, allowMissingColumns=True)


def seed_missing(master: DataFrame, names: DataFrame) -> DataFrame:
    """Repeatable load: existing names win; each missing name is added once.

    ``names`` has a ``name`` column, compared exactly. New rows get ids after
    the current greatest id, in name order. Loading the result again adds
    nothing.
    """
    incoming = names.select("name").distinct().join(master.select("name"), "name", "left_anti")
    top = master.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    loaded = with_position(incoming, [F.col("name")], name="id", start=top + 1)
    merged = insert_missing(
        master.select("name", "id", F.lit("existing").alias("origin")),
        loaded.select("name", "id", F.lit("loaded").alias("origin")),
        "name",
    )
    return merged.select("name", "origin", "id")


def orphan_records(
    grns: DataFrame, orders: DataFrame, moves: DataFrame, items: DataFrame,
    updates: DataFrame, bills: DataFrame, log: DataFrame,
) -> DataFrame:
    """Child rows whose parent is missing, keys compared exactly as stored."""
    g = grns.join(orders.select("po_number"), "po_number", "left_anti").select(
        F.lit("grn_entries").alias("source"), F.col("id").cast("string").alias("child_key"),
        F.col("po_number").alias("parent_key"),
    )
    m = moves.join(items.select("item_code"), "item_code", "left_anti").select(
        F.lit("stock_moves").alias("source"), F.col("seq").cast("string").alias("child_key"),
        F.col("item_code").alias("parent_key"),
    )
    u = updates.join(bills.select("sl"), "sl", "left_anti").select(
        F.lit("bill_updates").alias("source"), F.col("sl").alias("child_key"), F.col("sl").alias("parent_key"),
    )
    raised = log.filter(F.col("action") == "raise").select("indent_no")
    a = log.filter(F.col("action") != "raise").join(raised, "indent_no", "left_anti").select(
        F.lit("indent_log").alias("source"), F.col("seq").cast("string").alias("child_key"),
        F.col("indent_no").alias("parent_key"),
    )
    return g.unionByName(m).unionByName(u).unionByName(a)


def table_counts(tables: dict[str, DataFrame], bills_name: str = "bills") -> DataFrame:
    """Rows per table, plus the live-bill count: a snapshot's control totals."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    if bills_name in tables:
        parts.append(
            live(tables[bills_name]).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit("bills_live").alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)
