"""Packing of tokenised documents into sequences of bounded length by repeated local best fit.

Every task packs its own pieces by best fit. Sequences that are nearly full are done; the others
become single items of the next round, in fewer and fuller tasks, until one task has packed the
last of them or a round no longer saves anything. No task ever holds more than MOST_ITEMS items.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import WORDS, byte_letters, load
from ledgerloom.llm.common import per_slice, saved, texts, tokenizer_file

MOST_ITEMS = 200_000
NEARLY_FULL = 63 / 64


@lru_cache(2)
def fast_encoder(file: bytes) -> tiktoken.Encoding:
    """The vocabulary for tiktoken, which needs ids in the order of the merges."""
    spec, letters = json.loads(file), byte_letters()
    vocab, added = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(made, made[1:], strict=False)):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocab.items() if t not in added}
    return tiktoken.Encoding("own", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=added)


def token_ids(file: bytes, text: str) -> np.ndarray:
    try:
        return fast_encoder(file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern search gives up on very long runs of white space
        return np.frombuffer(load(file).encode([text])[0], "<u4")


def token_pieces(
    docs: DataFrame, file: str, capacity: int = 1024, end_id: int = 2, folder: str | None = None
) -> DataFrame:
    """Token pieces of every document: (doc_id, piece, start, length, ids).

    A document's ids are followed by ``end_id``. Only a document longer than ``capacity`` is cut:
    into pieces of that length, of which the first may be shorter. A NULL or empty text gives one
    piece with the end id alone. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    vocabulary = tokenizer_file(docs.sparkSession, file, folder)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.append(token_ids(vocabulary.value, text), end_id).astype("<u4")
            count = math.ceil(len(ids) / capacity)
            first = len(ids) - capacity * (count - 1)
            for k in range(count):
                start = first + capacity * (k - 1) if k else 0
                end = first + capacity * k
                rows.append((doc_id, k, start, end - start, ids[start:end].tobytes()))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECES, strict=True)], NAMES)

    return per_slice(texts(docs), work, "doc_id long, piece int, start long, length long, ids binary")


NAMES = ["doc_id", "piece", "start", "length", "ids"]
PIECES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest items first, each into the fullest bin that takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    spaces: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit n is set if a bin has space for n more
    made = 0
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit := some >> n:
            space = n + (fit & -fit).bit_length() - 1
            b = spaces[space].pop()
            if not spaces[space]:
                some ^= 1 << space
        else:
            space, b, made = capacity, made, made + 1
        bins[i], offsets[i] = b, capacity - space
        if left := space - n:
            spaces[left].append(b)
            some |= 1 << left
    return bins, offsets


def pack_locally(items: DataFrame, capacity: int, size: str, bin_col: str, offset_col: str, level: int) -> DataFrame:
    """Best fit inside each task; adds a bin number unique over all tasks and levels, and the offset."""
    schema = f"{bin_col} long, {offset_col} long"
    columns = items.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0

        def packed(held: list[pa.RecordBatch]) -> pa.Table:
            nonlocal made
            table = pa.Table.from_batches(held)
            bins, offsets = best_fit(table.column(size).to_numpy(), capacity)
            numbers = bins + (level << 58 | task << 34) + made
            made += int(bins.max()) + 1
            return table.append_column(bin_col, pa.array(numbers)).append_column(offset_col, pa.array(offsets))

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= MOST_ITEMS:
                yield from packed(held).to_batches()
                held = []
        if held:
            yield from packed(held).to_batches()

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.select(columns).mapInArrow(run, f"{types}, {schema}")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a place: adds sequence_id and offset to the columns of ``pieces``.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; other columns pass through. The
    pieces of a sequence lie side by side from offset 0. An empty table gives an empty one.
    """
    placed = saved(pack_locally(pieces, capacity, "length", "sequence_id", "offset", 0), "packing")
    loads = placed.groupBy("sequence_id").agg(F.sum("length").alias("load"))
    bins = saved(loads.where(F.col("load") < int(capacity * NEARLY_FULL)), "packing")
    level, before = 1, bins.count()
    while before > 1:
        tasks = math.ceil(before / MOST_ITEMS)
        moved = saved(
            pack_locally(bins.repartition(tasks), capacity, "load", "into", "shift", level), "packing"
        )
        placed = (
            placed.join(moved.select("sequence_id", "into", "shift"), "sequence_id", "left")
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .withColumn("sequence_id", F.coalesce("into", "sequence_id"))
            .drop("into", "shift")
        )
        loads = moved.groupBy(F.col("into").alias("sequence_id")).agg(F.sum("load").alias("load"))
        bins = saved(loads.where(F.col("load") < int(capacity * NEARLY_FULL)), "packing")
        after = bins.count()
        if tasks == 1 or after > 0.99 * before:
            break
        level, before = level + 1, after
    return placed.select(*pieces.columns, "sequence_id", "offset")


def packed_documents(spark, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), "byte_bpe_50k.json")
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
