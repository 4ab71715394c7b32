"""Toxic spans by a conditional random field over words, and document scores from its marginals.

A document scores by its strongest passage, so that length alone never makes a text toxic.

Labels mark whole documents. A word, or the beginning of words, that stands in more different
surroundings in toxic documents than chance allows is evidence; the words of toxic documents with
evidence are the labelled tokens from which the field is fitted. Counting surroundings instead of
documents keeps a text with thousands of copies from making its own words look toxic.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import crf
from ledgerloom.llm.common import fitted, labelled_rows, per_slice, texts

SAMPLE = 2_000
BEGINNINGS = (4, 5, 6, 7)
SURE = 5.0
PASSAGE = 50  # words
MOST = 10.0  # log-odds; stronger passages say no more
EDGES = re.compile(r"^\W+|\W+$")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def parts(word: str) -> list[str]:
    """The features of a word: itself, and its beginnings, marked by a hyphen."""
    word = EDGES.sub("", word.lower())
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)] if word else []


class Words(dict):
    """Emission of each word as written, worked out when it is first met."""

    def __init__(self, weights: dict[str, float], base: float):
        self.weights, self.base = weights, base

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        found = [self.weights[p] for p in parts(word) if p in self.weights]
        self[word] = score = self.base + (max(found) if found else 0.0)
        return score


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    base: float
    links: crf.Links
    document: tuple[float, float] = (-5.0, 0.0)

    def score(self, words: list[str], odds: np.ndarray) -> float:
        """Probability that a document is toxic, from its words and their log-odds."""
        start, slope = self.document
        return float(1 / (1 + np.exp(-start - slope * strongest_passage(words, odds))))


def strongest_passage(words: list[str], odds: np.ndarray) -> float:
    """The highest sum of log-odds over the toxic words of any PASSAGE words in a row, as a share of MOST.

    A word that is repeated within a passage counts once. Clean words don't count.
    """
    best = total = 0.0
    inside: deque[tuple[int, float]] = deque()
    latest: dict[str, int] = {}
    for at in np.flatnonzero(odds > 0).tolist():
        new = at - latest.get(words[at], -PASSAGE) >= PASSAGE
        latest[words[at]] = at
        while inside and inside[0][0] <= at - PASSAGE:
            total -= inside.popleft()[1]
        inside.append((at, float(odds[at]) if new else 0.0))
        total += inside[-1][1]
        best = max(best, total)
    return min(best, MOST) / MOST


def evidence(docs: list[tuple[str, int]]) -> dict[str, float]:
    """Features with far more surroundings in toxic documents than their share of all text."""
    # Hashes of the surroundings take far less memory than the words themselves.
    seen: tuple[set[int], set[int]] = (set(), set())
    found_words: tuple[Counter, Counter] = (Counter(), Counter())
    for text, toxic in docs:
        words = text.split()
        for around in zip(["", *words], words, [*words[1:], ""], strict=False):
            if (code := hash(around)) not in seen[toxic]:
                seen[toxic].add(code)
                found_words[toxic][around[1]] += 1
    counts = [Counter(), Counter()]
    for toxic in (0, 1):
        for word, n in found_words[toxic].items():
            for part in parts(word):
                counts[toxic][part] += n
    share = (len(seen[1]) + 1) / (len(seen[0]) + len(seen[1]) + 2)
    found = {}
    for part, n in counts[1].items():
        rest = counts[0][part]
        expected = (n + rest) * share
        if n - expected > SURE * np.sqrt(expected * (1 - share)) and n > 30 * rest * share / (1 - share):
            found[part] = float(np.log((n + 0.5) * (1 - share) / ((rest + 0.5) * share)))
    return found


def fit(docs: list[tuple[str, int]]) -> Model:
    """Fit the field on (text, toxic) rows."""
    found = evidence(docs)
    words = Words(found, 0.0)
    strength, first, labels = [], [], []
    for text, toxic in docs:
        own = [words[w] for w in text.split()]
        strength += own
        first += [True] + [False] * (len(own) - 1) if own else []
        labels += [int(toxic and s > 0) for s in own]
    if not any(labels):
        return Model({}, -5.0, crf.Links(((0.0, 0.0), (0.0, 0.0)), 0.0))
    features = np.column_stack([np.ones(len(strength)), strength, np.array(strength) > 0])
    (base, slope, step), links = crf.fit(features, np.array(labels), np.array(first))
    odds = crf.log_odds(features @ np.array([base, slope, step]), np.array(first), links)
    split = [text.split() for text, _ in docs]
    each = np.split(odds, np.cumsum([len(words) for words in split])[:-1])
    passages = np.array([(1.0, strongest_passage(*own)) for own in zip(split, each, strict=True)])
    # Documents are sequences of one position.
    weights, alone = crf.fit(passages, np.array([int(t) for _, t in docs]), np.ones(len(docs), bool), rounds=400)
    document = float(weights[0] + alone.begin), float(weights[1])
    return Model({p: float(slope * s + step) for p, s in found.items()}, float(base), links, document)


def word_odds(model: Model, many: list[str]) -> list[np.ndarray]:
    """Log-odds of being toxic for the words of each text."""
    table = Words(model.weights, model.base)
    emits = [list(map(table.__getitem__, t.split())) for t in many]
    ends = np.cumsum([len(e) for e in emits])
    emit = np.fromiter((x for e in emits for x in e), float, int(ends[-1]))
    starts = np.concatenate([[0], ends[:-1]])
    first = np.zeros(len(emit), bool)
    first[starts[starts < ends]] = True
    return np.split(crf.log_odds(emit, first, model.links), ends[:-1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, spans) of every whole text.

    ``spans`` holds the start, end and probability of each word that is likelier toxic than not, in
    characters, for texts that score 1/2 or more; ``score`` is the probability that the text is
    toxic, from its strongest passage. A NULL text counts as empty.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        many = batch.column("text").to_pylist()
        scores, spans = [], []
        for text, odds in zip(many, word_odds(model, many), strict=True):
            scores.append(model.score(text.split(), odds))
            places = [m.span() for m in re.finditer(r"\S+", text)] if scores[-1] >= 0.5 else []
            p = 1 / (1 + np.exp(-odds))
            spans.append([{"start": s, "end": e, "p": float(x)} for (s, e), x in zip(places, p, strict=False) if x >= 0.5])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return per_slice(texts(docs), work, "doc_id long, score double, spans array<struct<start: long, end: long, p: double>>")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose texts score under 1/2, with all their columns."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        many = [t or "" for t in batch.column("text").to_pylist()]
        clean = [model.score(t.split(), odds) < 0.5 for t, odds in zip(many, word_odds(model, many), strict=True)]
        return batch.filter(pa.array(clean, pa.bool_()))

    return per_slice(docs, work, docs.schema)


def fit_labelled(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents of each class, none of them held out.

    The sample is taken by a hash of the id. Rows with a NULL id, text or label are left out.
    """
    usable = labels.where(~held_out(F.col("doc_id")))
    return fitted(labelled_rows(docs, usable, "toxic", sample), fit)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document, by a field fitted on the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_labelled(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
