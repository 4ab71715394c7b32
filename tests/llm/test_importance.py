"""Importance resampling against the same steps in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from ledgerloom.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(rows: list[tuple], target: list[str]) -> list[tuple]:
    """(doc_id, n_features, weight, score, rank) of every row."""

    def features(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        return len(words), [crc32(r.encode()) % 10_000 for r in runs]

    docs = [(i, *features(text)) for i, text, *_ in rows]
    corpus = Counter(b for _, _, f in docs for b in f)
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    out = []
    for i, n, found in docs:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    able = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = able[: 25 * len(able) // 100]
    ranks = [(*r[:4], k) for k, r in enumerate(drawn, 1)]
    rest = out.copy()
    for r in drawn:
        rest.remove(r)
    return ranks + [(*r[:4], None) for r in rest]


def key(row) -> tuple:
    return tuple((v is None, v or 0) for v in row)


def test_draws_the_same_documents(spark, odd_rows, odd_docs):
    target = ["The quick brown føx jumps over it", "42 don't a a a", None, ""]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.resample(odd_docs, frame).collect()
    assert sorted(map(tuple, rows), key=key) == sorted(by_hand(odd_rows, [t or "" for t in target]), key=key)


def test_quickselect_finds_every_place(spark):
    rows = spark.range(500).select((F.col("id") * 7919 % 50).alias("a"), F.col("id").alias("b")).repartition(4)
    keys = sorted(map(tuple, rows.collect()))
    for k in (1, 2, 137, 499, 500):
        assert importance.smallest_keys_end(rows, ["a", "b"], k) == keys[k - 1]
    assert importance.smallest_keys_end(rows, ["a", "b"], 0) is None


def test_blocks_of_a_long_text_join_up():
    text = "Alpha béta, gamma-delta 42 " * 120_000
    words = WORD.findall(text.lower())
    found = Counter()
    for _, buckets in importance.feature_buckets(text):
        found.update(buckets.tolist())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    assert found == Counter(crc32(r.encode()) % 10_000 for r in words + pairs)


def test_no_documents(spark, no_docs):
    assert importance.resample(no_docs, no_docs).collect() == []
