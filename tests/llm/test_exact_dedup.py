"""Radix deduplication against grouping in plain Python."""

from __future__ import annotations

from collections import defaultdict

from ledgerloom.llm import exact_dedup


def test_copies_are_marked_as_by_hand(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[r.text or ""].append(-1 if r.doc_id is None else r.doc_id)
    rows = exact_dedup.mark_copies(odd_docs).collect()
    assert len(rows) == sum(map(len, groups.values()))
    for r in rows:
        ids = groups[r.text or ""]
        assert (r.group_size, -1 if r.keep_id is None else r.keep_id) == (len(ids), max(ids))
    kept = [r.text or "" for r in rows if r.kept]
    assert sorted(kept) == sorted(groups)


def test_long_texts_that_differ_late(spark):
    base = "x" * 20_000
    texts = [base, base, base + "y", base[:-1] + "z", base[:9000] + "q" + base[9001:], base]
    rows = exact_dedup.mark_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        0: (5, 3, False),
        1: (5, 3, False),
        2: (2, 1, True),
        3: (3, 1, True),
        4: (4, 1, True),
        5: (5, 3, True),
    }


def test_columns_stay_and_clashing_names_do_no_harm(spark, no_docs):
    odd = spark.createDataFrame([(1, "a", 7, 8), (2, "a", 9, 8)], "doc_id long, text string, kept int, row int")
    assert exact_dedup.without_copies(odd).collect() == [(2, "a", 9, 8)]
    assert exact_dedup.mark_copies(odd).columns == ["doc_id", "text", "row", "keep_id", "group_size", "kept"]
    assert exact_dedup.without_copies(no_docs).columns == no_docs.columns
    assert exact_dedup.mark_copies(no_docs).count() == 0
