"""Loading the tracker and purchasing tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACKER_TABLES = (
    "sites",
    "vendor_master",
    "purchase_orders",
    "grn_entries",
    "bills",
    "bill_lines",
    "bill_updates",
    "stock_items",
    "stock_moves",
    "sync_events",
    "indent_log",
    "material_trackers",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy, cached-by-name access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
