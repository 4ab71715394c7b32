"""Removing byte spans that an earlier document already has, by grouping equal windows of DEPTH bytes.

A window is first known by its anchor, the GRAM bytes in it with the lowest hash. It is the same
wherever the window stands, and some seventeen neighbouring windows share it, so one row stands for
all of them. Anchors that a single document has leave after this first pass. The second pass tells
the windows around the others apart by a hash of all their bytes and finds the first document of
each. Rows of one anchor meet in one task for that, unless the anchor is busy, as in a phrase that
many documents have: its windows are then dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import per_slice, saved, shuffles_removed, texts
from ledgerloom.llm.shingles import BYTES, SPREAD, mix

DEPTH = 50
GRAM = 16
SPOTS = DEPTH - GRAM + 1  # places of an anchor in a window
PLACE_BITS = np.uint64(28)
FILTER_WORDS = 1 << 20  # of 64 bits: 8 MB, whatever the corpus
MOST_ROWS = 20_000
BUSY_ROWS = 20_000  # an anchor that stands in more places is busy
ONE_WINDOW = -1  # in place of an anchor's spot: the row asks for a single window
FOUND = "gram long, doc_id long, row long, start long, bits long, anchor long, around binary"


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, along the last axis."""
    whole, done, part, length, power = None, 0, BYTES[data], 1, SPREAD
    while True:
        if size & length:
            if whole is None:
                whole = part
            else:
                n = part.shape[-1] - done
                whole = whole[..., :n] * power + part[..., done : done + n]
            done += length
        if 2 * length > size:
            return whole
        part = part[..., :-length] * power + part[..., length:]
        length, power = 2 * length, power * power


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` neighbouring values from each place on."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(raw: list[bytes]) -> tuple[np.ndarray, ...]:
    """For every anchor of the texts side by side: hash, text, place, and its first and last window."""
    data = np.frombuffer(b"".join(raw), np.uint8)
    if len(data) < DEPTH:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4)))
    ends = np.cumsum([len(r) for r in raw])
    grams = mix(rolling(data, GRAM))
    ranked = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    chosen = (lowest(ranked, SPOTS) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(chosen))
    owner = np.searchsorted(ends, starts, "right")
    inside = starts + DEPTH <= ends[owner]
    starts, chosen, owner = starts[inside], chosen[inside], owner[inside]
    if not len(starts):
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4)))
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])])
    at = np.flatnonzero(new)
    last = np.concatenate([at[1:], [len(starts)]]) - 1
    return grams[chosen[at]], owner[at], chosen[at], starts[at], starts[last]


def has(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which hashes a filter lets pass."""
    return bits[(key >> 6) % FILTER_WORDS] >> (key & 63) & 1 == 1


def earliest(code: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each place the smallest id among those with the same code."""
    order = np.lexsort((ids, code))
    new = np.concatenate([[True], code[order][1:] != code[order][:-1]])
    out = np.empty(len(ids), np.int64)
    out[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return out


def shared_anchors(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two filters of fixed size: the anchors of two or more documents, and the busy ones among them."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, owner, *_ = anchors([t.encode() for t in batch.column("text").to_pylist()])
        ids = batch.column("doc_id").to_numpy()[owner]
        order = np.lexsort((ids, grams))
        grams, ids = grams[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
        after = np.concatenate([first[1:], [len(grams)]])[: len(first)]
        columns = grams[first].view(np.int64), ids[first], ids[after - 1], after - first
        return pa.record_batch([pa.array(x) for x in columns], ["gram", "low", "high", "places"])

    found = per_slice(docs, work, "gram long, low long, high long, places long")
    ends = F.min("low").alias("low"), F.max("high").alias("high"), F.sum("places").alias("places")
    shared = found.groupBy("gram").agg(*ends).where("low < high")
    word = F.pmod(F.shiftright("gram", 6), F.lit(FILTER_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, cast(gram & 63 as int))")
    busy = F.when(F.col("places") > BUSY_ROWS, bit).otherwise(F.lit(0).cast("long"))
    with shuffles_removed(docs.sparkSession):
        filled = shared.groupBy(word).agg(F.bit_or(bit).alias("shared"), F.bit_or(busy).alias("busy")).toArrow()
    filters = np.zeros((2, FILTER_WORDS), np.int64)
    for bits, name in zip(filters, ("shared", "busy"), strict=True):
        bits[filled["word"].to_numpy()] = filled[name].to_numpy()
    return filters[0], filters[1]


def surroundings(docs: DataFrame, filters: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(gram, doc_id, row, start, bits, anchor, around) for the windows of every shared anchor.

    ``bits`` says which windows from ``start`` on a row is about. There are three kinds of rows:
    all windows of an anchor, with the bytes ``around`` it; one window of a busy anchor, with the
    window's hash as ``gram``; and windows that an earlier text of the same slice has. The last
    need no comparison and go to any task.
    """
    passing = docs.sparkSession.sparkContext.broadcast(filters)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shared, often = passing.value
        raw = [t.encode() for t in batch.column("text").to_pylist()]
        grams, owner, place, first, last = anchors(raw)
        key = grams.view(np.int64)
        hit = has(shared, key)
        key, owner, place, first, last = (x[hit] for x in (key, owner, place, first, last))
        data, ids = b"".join(raw), batch.column("doc_id").to_numpy()[owner]
        rows, starts = batch.column("row").to_numpy()[owner], first - np.cumsum([0, *map(len, raw)])[owner]
        anywhere = mix((rows + starts).view(np.uint64)).view(np.int64)
        busy = has(often, key)

        def part(at: np.ndarray, gram: np.ndarray, bits: np.ndarray, anchor: np.ndarray, around: pa.Array) -> pa.RecordBatch:
            columns = [*map(pa.array, (gram, ids[at], rows[at], starts[at], bits, anchor)), around]
            return pa.record_batch(columns, ["gram", "doc_id", "row", "start", "bits", "anchor", "around"])

        at = np.flatnonzero(~busy)
        around = [data[a : b + DEPTH] for a, b in zip(first[at].tolist(), last[at].tolist(), strict=True)]
        lowest_id: dict[bytes, int] = {}
        for text, i in zip(around, ids[at].tolist(), strict=True):
            lowest_id[text] = min(i, lowest_id.get(text, i))
        known = np.array([lowest_id[t] < i for t, i in zip(around, ids[at].tolist(), strict=True)], bool)
        asked = pa.array([None if k else t for t, k in zip(around, known, strict=True)], pa.binary())
        bits = (np.int64(1) << (last - first + 1)[at]) - 1
        parts = [part(at, np.where(known, anywhere[at], key[at]), bits, (place - first)[at], asked)]

        at = np.flatnonzero(busy)
        if len(at):
            count = (last - first + 1)[at]
            begins = np.cumsum(count) - count
            which = np.repeat(at, count)
            window = np.arange(len(which)) - np.repeat(begins, count)
            code = mix(rolling(np.frombuffer(data, np.uint8), DEPTH)[first[which] + window]).view(np.int64)
            known, bits = earliest(code, ids[which]) < ids[which], np.int64(1) << window
            settled = np.add.reduceat(np.where(known, bits, 0), begins)
            at, settled = at[settled != 0], settled[settled != 0]
            parts.append(part(at, anywhere[at], settled, np.zeros(len(at), np.int64), pa.nulls(len(at), pa.binary())))
            which, code, bits = which[~known], code[~known], bits[~known]
            parts.append(part(which, code, bits, np.full(len(which), ONE_WINDOW), pa.nulls(len(which), pa.binary())))
        return pa.concat_batches(parts)

    return per_slice(docs, work, FOUND)


def repeated(rows: pa.Table) -> pa.Table:
    """Which windows of whole groups of one anchor stand in an earlier document, as bits."""
    gram, doc_id, anchor = (rows[k].to_numpy() for k in ("gram", "doc_id", "anchor"))
    width = SPOTS - 1 + DEPTH
    text = b"".join(t.ljust(width, b"\0") for t in rows["around"].to_pylist())
    codes = rolling(np.frombuffer(text, np.uint8).reshape(-1, width), DEPTH)
    which, window = np.nonzero(rows["bits"].to_numpy()[:, None] >> np.arange(SPOTS) & 1)
    # Equal windows have the same anchor at the same spot and the same bytes.
    spot = (anchor[which] - window).astype(np.uint64)
    code = mix(codes[which, window] + mix(gram[which].view(np.uint64) + spot))
    ids = doc_id[which]
    bits = np.zeros(len(gram), np.int64)
    np.bitwise_or.at(bits, which, (earliest(code, ids) < ids).astype(np.int64) << window)
    out = rows.select(["doc_id", "row", "start"]).append_column("bits", pa.array(bits))
    return out.filter(pa.array(bits != 0)).combine_chunks()


def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that stand in an earlier document, from rows sorted by ``gram`` and ``doc_id``.

    Groups of one anchor are kept whole, and have BUSY_ROWS rows at most. Of a single window only
    the first row is remembered, which has the smallest id.
    """
    held, code, first = None, None, 0
    for batch in batches:
        single = batch.column("anchor").to_numpy() == ONE_WINDOW
        compared = batch.column("around").is_valid().to_numpy(zero_copy_only=False)
        gone = ~single & ~compared
        at = np.flatnonzero(single)
        if len(at):
            gram, ids = batch.column("gram").to_numpy()[at], batch.column("doc_id").to_numpy()[at]
            new = np.concatenate([[gram[0] != code], gram[1:] != gram[:-1]])
            lowest_id = np.concatenate([[first], ids[new]])[np.cumsum(new)]
            gone[at] = lowest_id < ids
            code, first = gram[-1], lowest_id[-1]
        if gone.any():
            yield batch.select(["doc_id", "row", "start", "bits"]).filter(pa.array(gone))
        if not compared.any():
            continue
        part = pa.Table.from_batches([batch.filter(pa.array(compared))])
        held = part if held is None else pa.concat_tables([held, part])
        if held.num_rows >= MOST_ROWS:
            gram = held["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield from repeated(held.slice(0, cut)).to_batches()
                held = held.slice(cut)
    if held is not None and held.num_rows:
        yield from repeated(held).to_batches()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``; ``kept`` has the bytes left.

    A byte is removed if a string of DEPTH bytes that covers it also starts in a document with a
    smaller id. Strings are judged on the input and never cross documents. A NULL text is empty; a
    NULL id counts as larger than all others.
    """
    most = (1 << 63) - 1
    given = texts(docs).withColumn("row", F.xxhash64("text"))
    keyed = given.withColumn("doc_id", F.coalesce("doc_id", F.lit(most)))
    found = surroundings(keyed, shared_anchors(keyed)).repartition("gram").sortWithinPartitions("gram", "doc_id")
    found = found.mapInArrow(resolve, "doc_id long, row long, start long, bits long")
    spans = found.groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "bits")).alias("found"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, marks in zip(batch.column("text").to_pylist(), batch.column("found"), strict=True):
            raw = text.encode()
            if not marks.is_valid:
                rows.append((len(raw), 0, 0, raw))
                continue
            start, bits = (marks.values.field(k).to_numpy() for k in ("start", "bits"))
            which, window = np.nonzero(bits[:, None] >> np.arange(SPOTS) & 1)
            edges = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edges, start[which] + window, 1)
            np.add.at(edges, start[which] + window + DEPTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(raw), int(gone.sum()), n_spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        columns = list(zip(*rows, strict=True))
        return pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    whole = keyed.join(saved(spans, "repeats"), ["doc_id", "row"], "left").select("doc_id", "text", "found")
    done = per_slice(whole, work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("doc_id", F.expr(f"nullif(doc_id, {most}L)"))


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """What is left of every document without the spans that earlier documents have."""
    done = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
