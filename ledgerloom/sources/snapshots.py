"""Snapshots of the tracker tables: export with a manifest, restore by merge.

Export writes each table whole (all columns, deleted rows included) into one
folder per table and the manifest last, with true row counts observed while
writing. Restore merges a snapshot into current tables: existing rows win,
except department records, which the snapshot replaces; or, in replace mode,
the tables are emptied first. Counts are true counts, not rows offered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.publish import publish


def export_snapshot(tables: dict[str, DataFrame], root: str, bills_name: str = "bills") -> tuple[str, DataFrame]:
    """Write the tables and return (version folder, manifest rows).

    The manifest has one row per table plus ``bills_live``.
    """
    version, counts = publish(tables, root)
    spark = next(iter(tables.values())).sparkSession
    rows = list(counts.items())
    if bills_name in tables:
        live_count = spark.read.parquet(f"{version}/{bills_name}").filter(F.col("is_deleted") == F.lit(False)).count()
        rows.append(("bills_live", live_count))
    return version, spark.createDataFrame(rows, "table_name string, row_count long")


def restore_snapshot(
    current: dict[str, DataFrame], snapshot: dict[str, DataFrame], mode: str = "merge"
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Restore vendors, bills and department records from a snapshot.

    merge: a vendor present by id or by exact name is kept, else inserted; a
    bill present by ``sl`` is kept, else inserted; an incoming department
    record replaces the one with the same ``sl``, else is inserted.
    replace: the tables are emptied first, so every snapshot row is inserted.
    Returns (next tables, counts: incoming, inserted, kept, replaced, rows_after).
    """
    if mode not in ("merge", "replace"):
        raise ValueError(f"unknown restore mode {mode!r}")
    if mode == "replace":
        current = {k: v.limit(0) for k, v in current.items()}
    out: dict[str, DataFrame] = {}
    counts = []

    cv, sv = current["vendor_master"], snapshot["vendor_master"]
    by_id = sv.join(cv.select("id"), "id", "left_semi")
    by_name = sv.join(cv.select("name"), "name", "left_semi")
    present = by_id.unionByName(by_name).select("id").distinct()
    fresh_v = sv.join(present, "id", "left_anti")
    out["vendor_master"] = cv.unionByName(fresh_v, allowMissingColumns=True)
    counts.append(("vendor_master", sv, fresh_v, None, out["vendor_master"]))

    cb, sb = current["bills"], snapshot["bills"]
    fresh_b = sb.join(cb.select("sl"), "sl", "left_anti")
    out["bills"] = cb.unionByName(fresh_b, allowMissingColumns=True)
    counts.append(("bills", sb, fresh_b, None, out["bills"]))

    cu, su = current["bill_updates"], snapshot["bill_updates"]
    replaced = su.join(cu.select("sl"), "sl", "left_semi")
    fresh_u = su.join(cu.select("sl"), "sl", "left_anti")
    out["bill_updates"] = cu.join(su.select("sl"), "sl", "left_anti").unionByName(su, allowMissingColumns=True)
    counts.append(("bill_updates", su, fresh_u, replaced, out["bill_updates"]))

    tagged = []
    for name, inc, ins, rep, after in counts:
        for tag, df in (("incoming", inc), ("inserted", ins), ("replaced", rep), ("rows_after", after)):
            if df is not None:
                tagged.append(df.select(F.lit(name).alias("table_name"), F.lit(tag).alias("tag")))
    per = reduce(DataFrame.unionByName, tagged).groupBy("table_name").agg(
        *[F.count_if(F.col("tag") == t).alias(t) for t in ("incoming", "inserted", "replaced", "rows_after")]
    )
    summary = per.select(
        "table_name", "incoming", "inserted",
        (F.col("incoming") - F.col("inserted") - F.col("replaced")).alias("kept"),
        "replaced", "rows_after",
    )
    return out, summary
