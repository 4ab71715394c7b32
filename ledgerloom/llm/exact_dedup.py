"""Exact deduplication by distributed radix partitioning, most significant bytes first.

A document's key is its length in bytes followed by its bytes, so the members of a group all end at
once. Each round splits the groups by their next bytes and counts the parts; a part with a single
member is unique and leaves. Rounds take 16 times more bytes each, so even very long copies need a
few rounds. Counts are combined before each shuffle, and the join that hands them back can split a
busy key, so a text with any number of copies never meets in one task. No digest decides equality.

A filter of fixed size holds the first parts that several texts share. Texts that it doesn't know are
unique and stay where they are; the filter may let others pass, which later rounds then single out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import saved, shuffles_removed

FILTER_WORDS = 1 << 20  # of 64 bits: 8 MB, whatever the corpus
FIRST_BYTES = 32
GROWTH = 16


def counted(rows: DataFrame, key: list[str], *more: Column) -> DataFrame:
    """Rows with the size ``n`` of their part, NULL for the only member.

    The parts are written first: a join that shuffles both of its sides can split a busy key.
    """
    parts = saved(rows.groupBy(*key).agg(F.count("*").alias("n"), *more).where("n > 1"), "copies")
    return rows.join(parts, key, "left")


def known_to(keys: DataFrame) -> Callable[[Column], Column]:
    """A test whether a key (long) may be among ``keys``; it never denies one that is."""
    word = F.pmod(F.shiftright("key", 6), F.lit(FILTER_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    with shuffles_removed(keys.sparkSession):
        filled = keys.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    passing = keys.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def test(key: pd.Series) -> pd.Series:
        own = key.to_numpy()
        return pd.Series(passing.value[(own >> 6) % FILTER_WORDS] >> (own & 63) & 1 == 1)

    return test


def resolve(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, number, best, size): each row packed up, and the id and number of the row that stays."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit("")).cast("binary")
    rows = docs.select(row.alias("row")).withColumn("length", F.octet_length(text))
    rows = rows.withColumn("digit", F.substring(text, 1, FIRST_BYTES))
    parts = saved(rows.groupBy("length", "digit").agg(F.count("*").alias("n")).where("n > 1"), "copies")
    first = F.xxhash64("length", "digit").alias("key")
    marked = rows.withColumn("shared", known_to(parts.select(first))(first))
    alone = marked.where("NOT shared").withColumn("number", F.lit(0).cast("long"))
    rows = marked.where("shared").drop("shared").join(parts, ["length", "digit"], "left")
    # Numbers tell repeated rows apart; writing the table fixes them.
    state = saved(rows.withColumn("number", F.monotonically_increasing_id()).drop("digit"), "copies")
    own = F.struct(F.col("row")[id_col].alias("id"), "number")
    single = alone.select("row", "number").unionByName(state.where("n IS NULL").select("row", "number"))
    done = [single.select("row", "number", own.alias("best"), F.lit(1).cast("long").alias("size"))]
    state = state.where("n > 1").withColumn("part", F.col("length").cast("long"))
    start, depth = 0, FIRST_BYTES * GROWTH
    while not state.isEmpty():
        rows = state.drop("n").withColumn("digit", F.substring(text, start + 1, depth - start))
        rows = counted(rows, ["part", "digit"], F.max(own).alias("top"), F.min("number").alias("low"))
        state = saved(rows.drop("digit", "part").withColumnRenamed("low", "part"), "copies")
        ended = F.col("n").isNull() | (F.col("length") <= depth)
        done.append(
            state.where(ended).select(
                "row", "number", F.coalesce("top", own).alias("best"), F.coalesce("n", F.lit(1)).alias("size")
            )
        )
        state = state.where(~ended).drop("top")
        start, depth = depth, depth * GROWTH
    return reduce(DataFrame.unionByName, done)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size and kept.

    Of the rows with equal texts, the one with the largest id stays; its id is ``keep_id`` of all of
    them. A NULL text equals an empty one. A NULL id is the smallest. Of repeated rows with the
    largest id, one stays. Columns of ``docs`` named like a result column are replaced by it.
    """
    results = {
        "keep_id": F.col("best.id"),
        "group_size": F.col("size"),
        "kept": F.col("number") == F.col("best.number"),
    }
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in results]
    return resolve(docs, id_col, text_col).select(*columns, *[v.alias(k) for k, v in results.items()])


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each distinct text, with the columns of ``docs``."""
    return resolve(docs, "doc_id", "text").where("number = best.number").select("row.*")


def duplicate_documents(spark, folder: str) -> DataFrame:
    """For every document, the document that stays in its place, and a digest of its text."""
    marked = mark_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)
