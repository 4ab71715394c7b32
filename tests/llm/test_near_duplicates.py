"""The near-duplicate join against comparing all pairs."""

from __future__ import annotations

import os
import random
from urllib.parse import urlparse

import numpy as np

from ledgerloom.llm import common, near_duplicates


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def slow_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows() -> list[tuple[int, str | None]]:
    """Families of edited copies of every length, a passage in many texts, odd texts."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "é É", "a b c d e f", "A b c d e f"]
    for size in [*range(3, 16), 20, 40, 80, 200]:
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + size // 40)):
                copy[rng.choice([0, -1, rng.randrange(size)])] = rng.choice(words)
            texts.append(" ".join(copy + [rng.choice(words)] * rng.randint(0, 2)))
    texts += [passage + " " + " ".join(rng.choice(words) for _ in range(rng.choice([5, 30, 90]))) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_comparing_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == slow_groups(rows)


def test_empty_table_and_odd_rows(odd_docs, no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert near_duplicates.near_duplicates(odd_docs).count() == odd_docs.count()


def test_one_row_stays_of_near_copies_with_repeated_or_missing_ids(spark):
    """Made-up near copies that share an id or have none, beside a text of its own and rows without words."""
    words = [f"w{i}" for i in range(60)]
    near = [" ".join([*words, end]) for end in ("a", "b", "c", "d")]
    rows = [(5, near[0], 1), (5, near[1], 2), (None, near[2], 3), (7, near[3], 4), (None, "another text", 5), (9, None, 6), (9, "", 7)]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, number int")).collect()
    assert sorted(r.number for r in kept if r.number > 4) == [5, 6, 7]
    assert [r.doc_id for r in kept if r.number <= 4] == [5]


def test_sketches_differ_in_no_more_places_than_the_sets():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 64, n, np.uint64)) for n in (1, 3, 40, 900)]
    sets.append(np.concatenate([sets[3][30:], sets[2]]))
    sizes = np.array([len(s) for s in sets])
    found = np.array(near_duplicates.sketches(np.concatenate(sets), np.cumsum(sizes) - sizes)).T
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            places = sum(int(v).bit_count() for v in (found[i] ^ found[j]).view(np.uint64))
            own = len(np.setxor1d(x, y))
            assert places <= own and places % 2 == own % 2


def test_fine_sketches_differ_in_no_more_places_than_the_sets():
    rng = np.random.default_rng(6)
    whole = np.unique(rng.integers(0, 1 << 64, 1100, np.uint64))
    sets = [whole[:n] for n in (257, 500, 513, 1000, 1100)] + [whole[90:]]
    for x in sets:
        for y in sets:
            places = near_duplicates.fine_distance(near_duplicates.fine_sketch(x), near_duplicates.fine_sketch(y))
            own = len(np.setxor1d(x, y))
            assert places <= own and places % 2 == own % 2


def test_saved_tables_stay_smaller_than_the_texts(spark, monkeypatch):
    """Made-up texts, each of which shares four fifths of its words with one other: too few for a link."""
    rng = random.Random(4)
    rows = []
    for i in range(300):
        if i % 2 == 0:
            passage = [f"{rng.randrange(10**5):05}" for _ in range(800)]
        rows.append((i, " ".join(passage + [f"{rng.randrange(10**5):05}" for _ in range(200)])))
    written, save = [], near_duplicates.saved

    def noted(df, purpose):
        table = save(df, purpose)
        written.extend(os.path.getsize(urlparse(f).path) for f in table.inputFiles())
        return table

    monkeypatch.setattr(near_duplicates, "saved", noted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    assert near_duplicates.near_duplicates(docs).where("component_id = doc_id").count() == len(rows)
    assert sum(written) < sum(len(text) for _, text in rows)


def test_texts_stay_where_they_are_when_one_of_each_group_is_kept(spark, monkeypatch):
    """Made-up texts of random numbers, every tenth of which has a near copy."""
    rng = random.Random(8)
    texts = [" ".join(f"{rng.randrange(10**5):05}" for _ in range(1000)) for _ in range(200)]
    rows = list(enumerate(texts + [text + " end" for text in texts[::10]]))
    kinds, save = [], near_duplicates.saved

    def noted(df, purpose):
        kinds.extend(kind for _, kind in df.dtypes)
        return save(df, purpose)

    monkeypatch.setattr(near_duplicates, "saved", noted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    kept = near_duplicates.one_of_each_group(docs).collect()
    assert sorted(r.doc_id for r in kept) == list(range(200))
    assert kinds and not any("string" in kind for kind in kinds)


def test_texts_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    """Made-up texts, half of each the same passage; each is in a partition of its own, which hides how common it is."""
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(130)]
    rows = [(i, " ".join(passage + [f"{rng.randrange(10**6)}" for _ in range(125)])) for i in range(40)]
    compared, similar = [], near_duplicates.similar

    def noted(pairs, *more):
        compared.append(pairs.count())
        return similar(pairs, *more)

    monkeypatch.setattr(near_duplicates, "similar", noted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(40, "doc_id")
    assert near_duplicates.near_duplicates(docs).where("component_id = doc_id").count() == len(rows)
    assert 0 < sum(compared) < 3 * len(rows)


def test_edited_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    """Made-up copies of one text with one to six words changed: many are just too far apart for a link."""
    rng = random.Random(1)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    rows = []
    for i in range(600):
        words = list(base)
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(150)] = f"e{rng.randrange(10**7)}"
        rows.append((i, " ".join(words)))
    compared, similar = [], near_duplicates.similar

    def noted(pairs, *more):
        compared.append(pairs.count())
        return similar(pairs, *more)

    monkeypatch.setattr(near_duplicates, "similar", noted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == slow_groups(rows)
    assert sum(compared) < 5 * len(rows)


def test_only_saved_tables_are_removed(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/own")
    own, made = spark.read.parquet(f"{tmp_path}/own"), common.saved(spark.range(5), "test")
    folder = os.path.dirname(urlparse(made.inputFiles()[0]).path)
    common.remove_saved(own.union(made))
    assert own.count() == 5
    assert not os.path.exists(folder)
