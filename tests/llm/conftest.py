"""Small tables of odd documents that the tests build themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up rows: NULL and empty texts, repeated rows, copies, special strings, a long text."""
    rng = random.Random(5)
    words = ["the", "Quick", "brown", "føx", "漢字", "jumps,", "over", "it's", "42", "😀", "\t", "  ", "\n", "don't", "a"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", " ", "\n\n", "<|endoftext|>x<|endoftext|>", "aaaa" * 300, "x y " * 9000, texts[3], texts[3], texts[4]]
    texts += [texts[5] + " end", "café", "café", "\x00\x01", "a" * 40 + "b", "a" * 40 + "c"]
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[10], (None, "no id", None, None, None), (10, "another text", "en", "s", 3)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
