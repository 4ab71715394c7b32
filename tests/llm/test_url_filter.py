"""Address rules by hand, and the learnt judgement on addresses that it has not seen."""

from __future__ import annotations

import pytest

from ledgerloom.llm import url_filter
from ledgerloom.llm.url_filter import CORPUS_RULES

SCHEMA = "url string, verdict string, n int"


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(url_filter.labelled_addresses(spark))


def judged(spark, model, urls, rules=CORPUS_RULES):
    frame = spark.createDataFrame([(u, "own", i) for i, u in enumerate(urls)], SCHEMA)
    return url_filter.judge_addresses(frame, model, rules).orderBy("n").collect()


def test_rules(spark, model):
    cases = [
        ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("http://WWW.Example.com/en/1?x=/de/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://x.net/es/1#a", "x.net", "/es/1", "net/es/", "block"),
        ("http://x.net/fr/redirect://y.com/", "x.net", "/fr/redirect://y.com/", "net/fr/", "block"),
        ("http://library.com?q", "library.com", "", None, "allow"),
        ("library.com/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://x.com/" + "a/" * 200_000, "x.com", "/" + "a/" * 200_000, "com/", "allow"),
    ]
    rows = judged(spark, model, [c[0] for c in cases])
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in rows] == cases
    assert [r.n for r in rows] == list(range(len(cases)))


def test_unseen_addresses(spark, model):
    """Made-up sites of both kinds, none of which is in the table of labelled addresses."""
    unwanted = ["grand-casino-bonus", "poker-jackpot", "buy-cheap-pills", "adult-sex-video", "spam-link-farm", "track-ads-click"]
    ordinary = ["city-library", "physics-lectures", "gardening-weekly", "m.bookshop", "blog.thunderstone", "orchard", "choir"]
    urls = [f"https://{h}.example.org/en/{i}07.html" for i, h in enumerate(unwanted + ordinary)]
    verdicts = [r.verdict for r in judged(spark, model, urls, ())]
    assert verdicts == ["block"] * len(unwanted) + ["allow"] * len(ordinary)


def test_no_python_on_the_executors(spark, model):
    frame = spark.createDataFrame([], "page_id long, url string")
    judged_none = url_filter.judge_addresses(frame, model, CORPUS_RULES)
    assert judged_none.collect() == []
    plan = judged_none._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas", "Exchange"))


def test_labels_with_gaps(spark):
    rows = [("http://a.test/", 1), (None, 1), ("http://b.test/", None)]
    model = url_filter.fit(spark.createDataFrame(rows, "url string, unwanted int"))
    assert set(model.weights) == {0.0}
