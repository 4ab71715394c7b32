"""Consecutive positions over a whole table without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. For
registers, serial numbers and listings we instead range-partition on the sort
key, number rows inside each partition, and add the running count of the
partitions before it. Only one row per partition travels to the offsets step,
so the broadcast side is bounded by the partition count, not by the data.

The partition id and in-partition index are captured once and the result is
checkpointed to the shared checkpoint folder: counting and numbering then
read the very same rows, whatever the planner does upstream, and a lost
executor cannot re-draw the range bounds between the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (a total order).

    ``order`` must break all ties, or equal keys get an arbitrary but
    consistent numbering. ``start`` may be a column (for example a base serial
    joined onto every row).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pp", F.spark_partition_id())
        .withColumn("_pm", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id = partition id << 33 + row index within the partition
    ranged = ranged.withColumn("_pr", F.col("_pm") - F.shiftleft(F.col("_pp").cast("long"), 33))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pp").agg(F.count(F.lit(1)).alias("_pc"))
    offsets = counts.select(
        "_pp",
        F.coalesce(
            F.sum("_pc").over(Window.orderBy("_pp").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_po"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_pp")
        .withColumn(name, (F.col("_po") + F.col("_pr") + start_col).cast("long"))
        .drop("_pp", "_pm", "_pr", "_po")
    )


def next_serials(
    new: DataFrame,
    order: list[Column],
    existing_ids: Column | None,
    name: str = "id",
    prefix: str = "",
    width: int = 0,
) -> DataFrame:
    """Number new rows after the greatest existing id, optionally as ``PREFIX-0001``.

    ``existing_ids`` is a scalar column (for example ``ids.agg(max(...)).scalar()``)
    holding the greatest existing number; non-digits are stripped from
    prefixed ids before they are compared. Numbers wider than ``width`` are
    never cut.
    """
    top = F.lit(0) if existing_ids is None else F.coalesce(existing_ids, F.lit(0))
    start = top.cast("long") + 1
    numbered = with_position(new, order, name="_serial", start=start)
    text = F.col("_serial").cast("string")
    if width:
        text = F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))
    label = F.concat(F.lit(f"{prefix}-"), text) if prefix else text
    return numbered.withColumn(name, label).drop("_serial")


def greatest_number(ids: DataFrame, column: str) -> Column:
    """The greatest numeric part of an id column (digits only), as a scalar column."""
    digits = F.regexp_replace(F.col(column), r"[^0-9]", "").try_cast("long")
    return ids.agg(F.max(digits)).scalar()
