"""Publishing several tables together: all of them or none.

Plain Parquet folders have no transactions, so a job writes every table of
a change into one new version folder and writes the manifest last. Readers
only trust a version whose manifest exists; a job that dies half-way leaves
a folder without a manifest, which nothing reads. Row counts in the
manifest are observed while writing, not by a second pass.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def publish(
    tables: dict[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    partition_by: dict[str, list[str]] | None = None,
) -> tuple[str, dict[str, int]]:
    """Write every table under a new version folder, then its manifest.

    ``partition_by`` names, per table, columns to split its folder by.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    stamp = dt.datetime.now(dt.timezone.utc)
    version = f"{root.rstrip('/')}/v{stamp:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    counts: dict[str, int] = {}
    for name, df in tables.items():
        obs = Observation(f"publish-{name}-{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt)
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.save(f"{version}/{name}")
        counts[name] = int(obs.get["rows"])
    entries = [(n, c) for n, c in counts.items()]
    meta = {"version": version.rsplit("/", 1)[-1], "written_at": stamp.isoformat(), "format": fmt}
    manifest = spark.createDataFrame(entries, "table_name string, row_count long").withColumn(
        "meta", F.lit(json.dumps(meta))
    )
    manifest.coalesce(1).write.json(f"{version}/{MANIFEST}")
    return version, counts


def read_manifest(spark: SparkSession, version: str) -> DataFrame:
    """The manifest of a published version; fails if the version is incomplete."""
    return spark.read.schema("table_name string, row_count long, meta string").json(f"{version}/{MANIFEST}")


def read_published(spark: SparkSession, version: str, name: str, fmt: str = "parquet") -> DataFrame:
    names = {r.table_name for r in read_manifest(spark, version).select("table_name").collect()}
    if name not in names:
        raise KeyError(f"{name} is not part of {version}")
    return spark.read.format(fmt).load(f"{version}/{name}")
