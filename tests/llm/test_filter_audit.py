"""The audit of filter orders against applying the filters one after the other in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from ledgerloom.llm import filter_audit


def removed_by_hand(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """(kept, removed, good and toxic among the removed) by part, order and step."""
    first: dict[str, int] = {}
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault(text or "", i)
    parts = defaultdict(list)
    for i, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        low = first[text]
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": low is not None and (i is None or i > low),
        }
        parts[source or ""].append((failed, labels.get(i, (0, 0))))
    steps = {}
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for k, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                lost = (sum(m[1][0] == 1 for m in gone), sum(m[1][1] == 1 for m in gone))
                steps[part, order, k] = (len(left), len(gone), *lost)
    return steps


def test_every_order_as_by_hand(spark, odd_rows, odd_docs):
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 70, 2)] + [(2, 0, 0), (None, 1, 1)]
    marks = {i: (i % 2, i % 3 % 2) for i in range(0, 70, 2)}
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(filter_audit.count_masks(filter_audit.failure_masks(odd_docs), frame)).collect()
    expected = removed_by_hand(odd_rows, marks)
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.good_lost, r.toxic_lost) for r in rows} == expected
    assert len(rows) == len(expected)
    share, most, alone = defaultdict(int), defaultdict(int), {}
    for (part, order, k), (_, gone, *_) in expected.items():
        name = order[k - 1]
        share[part, name] += gone
        most[part, name] = max(most[part, name], gone)  # as the first filter it removes all that fail it
        if k == 5:
            alone[part, name] = gone
    for r in rows:
        key = r.part, r.filter_order[r.step - 1]
        assert (r.shapley, r.redundant, r.unique_fails) == (share[key], most[key] - r.removed, alone[key])


def test_swaps_visit_every_order_once():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filter_audit.neighbour_swaps(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


def test_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counted = filter_audit.count_masks(filter_audit.failure_masks(no_docs), labels)
    assert filter_audit.audit_filters(counted).collect() == []


def test_long_texts_are_read_to_their_end():
    text = "word other " * 300_000
    assert filter_audit.failures(text) == 0b0010
    assert filter_audit.failures(text + "#") == 0b1010
