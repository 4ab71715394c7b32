"""Runnable snapshot export of the tracker tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_work_dir
from ledgerloom.sources.snapshots import export_snapshot
from ledgerloom.sources.tables import Tables

SNAPSHOT_TABLES = (
    "sites", "vendor_master", "purchase_orders", "grn_entries", "bills",
    "bill_lines", "bill_updates", "stock_items", "material_trackers",
)


def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every tracker table whole, then the manifest; return the counts."""
    t = Tables(spark, folder)
    _, manifest = export_snapshot({n: t[n] for n in SNAPSHOT_TABLES}, new_work_dir(spark, "snapshot"))
    return manifest


SNAPSHOT_EXPORT_SQL = (
    " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in SNAPSHOT_TABLES)
    + " UNION ALL SELECT 'bills_live', count(*) FROM bills WHERE is_deleted = false"
)
