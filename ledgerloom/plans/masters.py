"""Runnable master-data jobs: listings, clean-up, loads, orphans, control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import masters as ops
from ledgerloom.plans.sqltext import strip_sql
from ledgerloom.sources.tables import TRACKER_TABLES, Tables


def master_listings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.master_listings(t.vendor_master, t.sites)


def stock_listing(spark: SparkSession, folder: str) -> DataFrame:
    return ops.stock_listing(Tables(spark, folder).stock_items)


def feed_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.normalize_vendors(Tables(spark, folder).vendor_master)


def seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors named on orders, loaded into the vendor master once each."""
    t = Tables(spark, folder)
    return ops.seed_missing(t.vendor_master, t.purchase_orders.select(F.col("vendor").alias("name")))


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.orphan_records(
        t.grn_entries, t.purchase_orders, t.stock_moves, t.stock_items, t.bill_updates, t.bills, t.indent_log
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.table_counts({name: t[name] for name in TRACKER_TABLES})


MASTER_LISTINGS_SQL = """
SELECT 'vendors' AS listing, id, name, row_number() OVER (ORDER BY name COLLATE "binary", id) AS position
FROM vendor_master WHERE is_active
UNION ALL
SELECT 'sites', id, name, row_number() OVER (ORDER BY id) FROM sites WHERE is_active
"""


def _clean(c: str) -> str:
    return f"coalesce({strip_sql(c)}, '')"


FEED_NORMALISATION_SQL = f"""
SELECT id, {_clean('name')} AS name,
  CASE WHEN {_clean('trade_name')} = '' THEN {_clean('name')} ELSE {_clean('trade_name')} END AS trade_name,
  {_clean('city')} AS city, {_clean('gstin')} AS gstin, {_clean('vendor_type')} AS vendor_type, is_active
FROM vendor_master
"""

ORPHAN_RECORDS_SQL = """
SELECT 'grn_entries' AS source, CAST(id AS VARCHAR) AS child_key, po_number AS parent_key FROM grn_entries g
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.po_number = g.po_number)
UNION ALL
SELECT 'stock_moves', CAST(seq AS VARCHAR), item_code FROM stock_moves m
WHERE NOT EXISTS (SELECT 1 FROM stock_items s WHERE s.item_code = m.item_code)
UNION ALL
SELECT 'bill_updates', sl, sl FROM bill_updates u WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE b.sl = u.sl)
UNION ALL
SELECT 'indent_log', CAST(seq AS VARCHAR), indent_no FROM indent_log l
WHERE action <> 'raise' AND NOT EXISTS (
  SELECT 1 FROM indent_log r WHERE r.action = 'raise' AND r.indent_no = l.indent_no)
"""

TABLE_COUNTS_SQL = (
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TRACKER_TABLES)
    + " UNION ALL SELECT 'bills_live', count(*) FROM bills WHERE is_deleted = false"
)

STOCK_LISTING_SQL = """
SELECT item_code, item_name, category, unit, current_qty, reorder_qty,
  row_number() OVER (ORDER BY category COLLATE "binary" NULLS FIRST, item_name COLLATE "binary" NULLS FIRST, item_code COLLATE "binary") AS position
FROM stock_items
"""
