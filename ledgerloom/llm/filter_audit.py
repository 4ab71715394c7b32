"""How corpus filters interact: what each removes at each place of every possible order.

A document's failure mask says which filters it fails. Documents are counted by part of the corpus
and mask, so that a part has 32 counts for five filters, however large it is. A decision diagram of
these counts asks the filters one after the other; the path on which all pass shows what each of
them removes. Swapping two neighbouring levels gives the diagram of another order, and a sequence of
such swaps visits all orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import per_slice, saved, word_blocks

FILTERS = "ABCDE"
FEWEST_WORDS = 50
LEAST_DISTINCT = 65  # per cent of the words
MOST_CAPITALS = 5  # per cent of the characters
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#$%&*|"
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)

Counts = tuple[int, int, int]  # documents, good ones and toxic ones among them


def failures(text: str) -> int:
    """Bits of the filters A to D that a text fails: too short, repetitive, in capitals, with symbols."""
    raw, n, distinct = text.encode(), 0, set()
    for words in word_blocks(raw):
        n += len(words)
        distinct.update(words)
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    failed = (
        n < FEWEST_WORDS,
        100 * len(distinct) < LEAST_DISTINCT * n,
        100 * capitals > MOST_CAPITALS * len(text),
        any(c in text for c in SYMBOLS),
    )
    return sum(f << i for i, f in enumerate(failed))


def failure_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) of every document; ``part`` is its source.

    Filter E fails copies of a text that a smaller id has. A NULL text or source is an empty one; a
    NULL id is larger than all others.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        many = batch.column("text").to_pylist()
        columns = {
            "doc_id": batch.column("doc_id"),
            "part": batch.column("part"),
            "mask": pa.array([failures(t) for t in many], pa.int32()),
            "digest": pa.array([hashlib.sha256(t.encode()).digest() for t in many], pa.binary()),
        }
        return pa.record_batch(columns)

    empty = F.lit("")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", empty).alias("part"),
        F.coalesce("text", empty).alias("text"),
    )
    rows = saved(per_slice(rows, work, "doc_id long, part string, mask int, digest binary"), "filter-audit")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(saved(first.select("digest", "first"), "filter-audit"), "digest", "left")
    copy = F.expr("first IS NOT NULL AND (doc_id IS NULL OR doc_id > first)")
    return rows.select("doc_id", "part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"))


def count_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): the documents of each part by the filters they fail."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    counted = masks.join(marks, "doc_id", "left").groupBy("part", "mask")
    return counted.agg(F.count("*").alias("documents"), total("good"), total("toxic"))


class Diagrams:
    """Decision diagrams with a count at every node; equal parts of diagrams are stored once.

    A node is a number. Below it lie the documents that pass and those that fail its filter. All
    paths ask all filters, in the order of the levels.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.below: list[tuple[int, int] | None] = []
        self.counts: list[Counts] = []

    def node(self, below: tuple[int, int] | None, counts: Counts) -> int:
        key = counts if below is None else below
        if key not in self.known:
            self.known[key] = len(self.counts)
            self.below.append(below)
            self.counts.append(counts)
        return self.known[key]

    def join(self, passed: int, failed: int) -> int:
        a, b = self.counts[passed], self.counts[failed]
        return self.node((passed, failed), (a[0] + b[0], a[1] + b[1], a[2] + b[2]))

    def build(self, counts: dict[int, Counts], filters: int, level: int = 0, mask: int = 0) -> int:
        """The diagram of documents counted by mask, first filter on top."""
        if level == filters:
            return self.node(None, counts.get(mask, (0, 0, 0)))
        parts = (self.build(counts, filters, level + 1, mask | fails << level) for fails in (0, 1))
        return self.join(*parts)

    def swap(self, top: int, level: int) -> int:
        """The same documents with the filters of ``level`` and the next one exchanged."""
        passed, failed = self.below[top]
        if level:
            return self.join(self.swap(passed, level - 1), self.swap(failed, level - 1))
        (both, second), (first, neither) = self.below[passed], self.below[failed]
        return self.join(self.join(both, first), self.join(second, neither))

    def all_pass(self, top: int) -> Iterator[tuple[Counts, Counts]]:
        """What stays and what is removed at each level if all filters before it passed."""
        while (below := self.below[top]) is not None:
            yield self.counts[below[0]], self.counts[below[1]]
            top = below[0]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places of the swaps that lead through all orders of ``n`` things: the last one walks to the front
    and back, and the others move by one swap each time that it has arrived."""
    if n < 2:
        return
    yield from reversed(range(n - 1))
    for k, place in enumerate(neighbour_swaps(n - 1)):
        at_front = k % 2 == 0
        yield place + at_front
        yield from range(n - 1) if at_front else reversed(range(n - 1))


def audit_part(counts: dict[int, Counts], names: str = FILTERS) -> list[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for
    every order of the filters and every step."""
    diagrams, order, steps = Diagrams(), list(names), []
    top = diagrams.build(counts, len(names))
    for place in (None, *neighbour_swaps(len(names))):
        if place is not None:
            top = diagrams.swap(top, place)
            order[place], order[place + 1] = order[place + 1], order[place]
        steps += [("".join(order), k, order[k], *both) for k, both in enumerate(diagrams.all_pass(top))]
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(names)}
    alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(names)}
    share = dict.fromkeys(names, 0)
    for _, _, name, _, gone in steps:
        share[name] += gone[0]
    return [
        (text, k + 1, kept[0], gone[0], failing[name] - gone[0], alone[name], gone[1], gone[2], share[name])
        for text, k, name, kept, gone in steps
    ]


def audit_filters(counted: DataFrame) -> DataFrame:
    """The steps of every order of the filters, for each part of ``counted`` (as from count_masks)."""

    def audit(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        counts = {r["mask"]: (r["documents"], r["good"], r["toxic"]) for r in rows}
        columns = [[rows[0]["part"]] * len(found := audit_part(counts)), *zip(*found, strict=True)]
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        names = [c.split()[0] for c in REPORT.split(", ")]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})

    return counted.groupBy("part").applyInArrow(audit, REPORT)


def document_filter_audit(spark, folder: str) -> DataFrame:
    """What each of the five filters removes from each source, in all 120 orders."""
    masks = failure_masks(spark.read.parquet(f"{folder}/documents.parquet"))
    return audit_filters(count_masks(masks, spark.read.parquet(f"{folder}/labels.parquet")))
