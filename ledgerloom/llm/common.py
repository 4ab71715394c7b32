"""Helpers shared by the text jobs: saved intermediate tables, tokenizer files, bounded Arrow batches."""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import new_work_dir

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WHITE = re.compile(rb"[ \t\n\v\f\r]")
MADE: dict[str, str] = {}  # folders that ``saved`` has written in this process, by name


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that runs inside as soon as it has ended."""
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def bound_batches(spark: SparkSession) -> None:
    """From now on, let this session hand rows to Python some BATCH_BYTES at a time.

    Spark's default is 10,000 rows, which long texts make large on both sides.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later stages then read one fixed copy that survives lost executors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    MADE[path.rpartition("/")[2]] = path
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_saved(table: DataFrame) -> None:
    """Delete the files behind ``table``, as far as ``saved`` wrote them in this process.

    Nothing that is still to be computed may read them.
    """
    context = table.sparkSession.sparkContext
    for name in {file.split("/")[-2] for file in table.inputFiles()} & MADE.keys():
        path = context._jvm.org.apache.hadoop.fs.Path(MADE.pop(name))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of every document; a NULL text becomes an empty one."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None):
    """Broadcast one vocabulary file (a few MB, whatever the corpus), read where the driver runs.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return spark.sparkContext.broadcast((Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes())


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one piece holds about SLICE_BYTES of text, or one longer row."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + (n or 0) > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < len(lengths):
            yield batch.slice(start)


def per_slice(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, column: str = "text"
) -> DataFrame:
    """Apply ``work`` to bounded slices of ``df`` on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, column):
            out = work(piece)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def labelled_rows(docs: DataFrame, labels: DataFrame, column: str, sample: int) -> DataFrame:
    """Distinct (text, label) of at most ``sample`` ids of each class, chosen by a hash of the ids.

    Rows with a NULL id, text or label are left out.
    """
    usable = labels.select("doc_id", F.col(column).cast("int").alias("label")).distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    some = [usable.where(F.col("label") == k).orderBy(*order).limit(sample) for k in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))  # 2 * sample narrow rows at most
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").where("text IS NOT NULL")
    return rows.select("text", "label").distinct()


def fitted(rows: DataFrame, fit: Callable[[list[tuple[str, int]]], Any]) -> Any:
    """What ``fit`` makes of the (text, label) rows of a ``labelled_rows`` sample, in order.

    It runs in one task, so that only the model reaches the driver. With one text per id, the task holds
    at most 2 * ``sample`` times the bytes of the longest labelled text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [tuple(row.values()) for batch in batches for row in batch.select(["text", "label"]).to_pylist()]
        yield pa.record_batch({"model": pa.array([pickle.dumps(fit(sorted(found)))], pa.binary())})

    row = rows.repartition(1).mapInArrow(work, "model binary").first()
    return pickle.loads(row.model) if row else fit([])  # Spark starts no task for an empty table


def word_blocks(raw: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text between ASCII white space, in order and some ``size`` bytes at a time."""
    start, view = 0, memoryview(raw)
    while start < len(raw):
        cut = WHITE.search(raw, start + size)
        end = cut.start() if cut else len(raw)
        yield bytes(view[start:end]).split()
        start = end
