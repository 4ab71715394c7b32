"""Repeated spans against looking up every window in plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerloom.llm import repeated_spans


def slowly(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first[raw[p : p + 50]] = min(i, first.get(raw[p : p + 50], i))
    out = {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        spans = bytes(gone).split(b"\0")
        out[i] = (len(raw), sum(gone), sum(map(bool, spans)), bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


def test_removed_bytes_equal_looking_up_every_window(spark, no_docs):
    rng = random.Random(8)
    words = ["alpha", "beta", "é", "漢字", "of", "the", "x", "\n", "0123456789"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [some(n) for n in (8, 12, 30, 90)] + ["a" * 49, "a" * 50, "a" * 200, "ab" * 70]
    texts: list[str | None] = [None, "", "short", *passages]
    texts += [some(rng.randint(0, 40)) + rng.choice(passages) + some(rng.randint(0, 40)) for _ in range(80)]
    texts += [texts[20], texts[21] + "!", "é" * 60]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeated_spans.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == slowly(rows)
    assert repeated_spans.remove_repeats(no_docs).count() == 0


def test_a_common_phrase_is_spread_over_many_groups(spark):
    """Made-up notices: all share a phrase longer than an anchor, most with other words around it."""
    notice = "All rights reserved by the publisher"
    rows = [(i, f"{i * 7919 % 100_003:06d} {notice} {i // 2 * 104_729 % 1_000_003:07d}") for i in range(30_000)]
    rows += [(30_000 + i, f"{text}{'.' * 30}{i}") for i, text in rows[:3_000:3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    keyed = docs.withColumn("row", F.xxhash64("text"))
    found = repeated_spans.surroundings(keyed, repeated_spans.shared_anchors(keyed))
    assert found.groupBy("gram").count().agg(F.max("count")).first()[0] < 5_000
    done = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_spans.remove_repeats(docs).collect()}
    assert done == slowly(rows)
    assert sum(r[1] > 0 for r in done.values()) == 1_000


def test_odd_rows_all_come_back(odd_docs):
    assert repeated_spans.remove_repeats(odd_docs).count() == odd_docs.count()
