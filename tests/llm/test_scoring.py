"""Line quality and toxicity: counts by plain loops, the field by enumeration, and held-out accuracy."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np

from ledgerloom.llm import common, crf, line_quality, toxicity


def test_chain_equals_enumeration():
    rng = np.random.default_rng(2)
    links = crf.Links(((0.4, -1.0), (0.3, 1.2)), -0.7)
    emit = rng.normal(size=9)
    first = np.array([1, 0, 0, 0, 0, 1, 0, 0, 1], bool)

    def score(y):
        total = float(np.dot(emit, y))
        for t in range(len(y)):
            total += links.begin * y[t] if first[t] else links.moves[y[t - 1]][y[t]]
        return total

    all_paths = [(y, score(y)) for y in itertools.product((0, 1), repeat=9)]
    odds, best = crf.log_odds(emit, first, links), crf.log_odds(emit, first, links, best=True)
    for t in range(9):
        ones, zeros = [s for y, s in all_paths if y[t]], [s for y, s in all_paths if not y[t]]
        assert np.isclose(odds[t], np.logaddexp.reduce(ones) - np.logaddexp.reduce(zeros))
        assert np.isclose(best[t], max(ones) - max(zeros))


def test_lanes_of_long_sequences_agree_with_one_loop():
    rng = np.random.default_rng(3)
    emit, first = rng.normal(size=3000), rng.random(3000) < 0.001
    first[0] = True
    moves = np.array(((2.0, -2.0), (-2.0, 2.0)))
    expected, odds = [], 0.0
    for e, f in zip(emit, first, strict=True):
        odds = e + (0.5 if f else np.logaddexp(-2, 2 + odds) - np.logaddexp(2, -2 + odds))
        expected.append(odds)
    assert np.allclose(crf.sweep(emit, first, 0.5, moves, np.logaddexp), expected, atol=1e-6)


def slow_repeats(text: str) -> int:
    words, windows = text.encode().split(), defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    return len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)})


def test_quality_counts_equal_plain_loops(odd_docs, no_docs):
    model = line_quality.fit([("Good text here.\nMore of it.", 1), ("BAD!! BAD!! BAD!!", 0)])
    rows = line_quality.grade_documents(odd_docs, model).collect()
    expected = []
    for r in odd_docs.collect():
        text = r.text or ""
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().split()]
        expected.append((str(r.doc_id), len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), slow_repeats(text)))
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in rows) == sorted(expected)
    assert line_quality.grade_documents(no_docs, model).count() == 0


def test_lines_of_one_text_are_judged_separately(spark):
    """Made-up prose and menus; the labels mark whole texts, some of which hold both."""
    rng = random.Random(5)
    prose = lambda: " ".join(rng.sample("river stone cloud paper green walk open seven light road".split(), 9)) + "."
    menu = lambda: "HOME | SHOP | HOME !!! $$$"
    good = [("\n".join(prose() for _ in range(6)), 1) for _ in range(60)]
    bad = [("\n".join([menu() for _ in range(4)] + [prose() for _ in range(4 * (i % 2))]), 0) for i in range(60)]
    model = line_quality.fit(good + bad)
    texts = [(1, good[0][0]), (2, bad[0][0]), (3, "\n".join([prose() for _ in range(5)] + [menu() for _ in range(5)]))]
    rows = line_quality.grade_documents(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    shares = {r.doc_id: r.content_share for r in rows}
    assert shares[1] == 1 and shares[2] == 0 and 0.4 < shares[3] < 0.7


# Made-up texts: plain words, some with an insult invented for the test.
def made_up(rng: random.Random, toxic: bool) -> str:
    words = [rng.choice("river stone cloud paper green walk open seven light road".split()) for _ in range(40)]
    for _ in range(3 * toxic):
        words[rng.randrange(40)] = rng.choice(["zorgface", "blurghead"])
    return " ".join(words)


def test_toxic_words_are_found_in_new_texts(spark, no_docs):
    rng = random.Random(6)
    train = [(made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(train)
    fresh = [(i, made_up(rng, i % 2 == 0)) for i in range(100)] + [(100, None), (101, "")]
    rows = toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 0 and r.doc_id < 100) for r in rows]
    assert sum(right) >= 100
    by_id = dict(fresh)
    assert {by_id[r.doc_id][s.start : s.end] for r in rows for s in r.spans} == {"zorgface", "blurghead"}
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_repeated_documents_are_sampled_once(spark):
    docs = spark.createDataFrame([(1, "same")] * 500 + [(2, "other"), (3, None)], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    assert common.labelled_rows(docs, labels, "toxic", 10).count() == 2
    assert common.fitted(common.labelled_rows(docs, labels, "toxic", 10), list) == [("other", 0), ("same", 1)]
    assert common.fitted(common.labelled_rows(docs, labels.limit(0), "toxic", 10), list) == []


def test_length_alone_does_not_make_a_text_toxic():
    """Made-up texts of several megabytes, one of them with a few toxic words."""
    rng = random.Random(6)
    model = toxicity.fit([(made_up(rng, i % 2 == 0), int(i % 2 == 0)) for i in range(600)])
    clean = " ".join(made_up(rng, False) for _ in range(20_000))
    many = [clean, f"{clean} {made_up(rng, True)}"]
    odds = toxicity.word_odds(model, many)
    assert len(clean) > 3_000_000
    assert [model.score(t.split(), o) >= 0.5 for t, o in zip(many, odds, strict=True)] == [False, True]


def test_strongest_passage_equals_all_windows():
    rng = np.random.default_rng(4)
    for size in (0, 1, 49, 50, 51, 400):
        odds = rng.normal(-1, 1, size)
        windows = [odds[i : i + toxicity.PASSAGE] for i in range(max(1, size))]
        strongest = max(float(w[w > 0].sum()) for w in windows)
        found = toxicity.strongest_passage([str(i) for i in range(size)], odds)
        assert np.isclose(found, min(strongest, toxicity.MOST) / toxicity.MOST)
    assert toxicity.strongest_passage(["again"] * 60, np.full(60, 1.0)) == 1 / toxicity.MOST


def test_joined_clean_documents_stay_clean(spark, sf001):
    """Real clean texts joined to a long one, with and without one toxic text at the end."""
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    model = toxicity.fit_labelled(docs, labels)
    rows = docs.join(labels, "doc_id").where("text IS NOT NULL").orderBy("doc_id").select("text", "toxic").collect()
    clean = " ".join(r.text for r in rows if not r.toxic)
    insulting = next(r.text for r in rows if r.toxic and "idiot" in r.text)
    many = [clean, f"{clean} {insulting}"]
    scores = [model.score(t.split(), o) for t, o in zip(many, toxicity.word_odds(model, many), strict=True)]
    assert scores[0] < 0.5 <= scores[1]
