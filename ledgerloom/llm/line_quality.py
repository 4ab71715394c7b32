"""Text quality: repetition rules, and lines labelled as content or boilerplate in their context.

A conditional random field labels the lines of a document together (Viterbi decoding), from the
shape of each line and the labels around it. A document stays if most of its words are in content.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm import crf
from ledgerloom.llm.common import fitted, labelled_rows, per_slice, texts

SAMPLE = 1_000
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
LEAST_CONTENT = 0.5


def ranks(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1].astype(np.int64)


def repeated_words(docs: list[list[bytes]]) -> np.ndarray:
    """Whether each word lies in a window of WINDOW words that its document holds twice or more."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    ids = np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, next(fresh)) for d in docs for w in d), np.int64)
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    covered = np.zeros(len(ids) + 1, np.int64)
    if len(ids) >= WINDOW:
        # Equal ranks mean equal windows, exactly: each step adds one word to the window.
        code = ids
        for k in range(1, WINDOW):
            code = ranks(code[:-1] * len(numbers) + ids[k:])
        code = ranks(code * len(docs) + owner[: len(code)])
        inside = owner[WINDOW - 1 :] == owner[: len(code)]
        twice = inside & (np.bincount(code[inside], minlength=int(code.max()) + 1)[code] > 1)
        at = np.flatnonzero(twice)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def lines_of(text: str) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Shape and number of words of each line with a word, and how many of them repeat an earlier line."""
    seen: set[str] = set()
    shapes, sizes, copies = [], [], 0
    for line in text.split("\n"):
        if not line.strip(SPACES):
            continue
        words = line.split() or [line]
        again = line in seen
        copies += again
        seen.add(line)
        n, size = len(words), len(line)
        symbols = sum(map(line.count, SYMBOLS))
        shapes.append(
            (
                1.0,
                min(n, 50) / 50,
                min(1.0, symbols / n),
                float(line.isupper()),
                1 - len(set(words)) / n,
                line.count("!") / n,
                float(line.rstrip().endswith((".", "?", "!", ":", '"'))),
                float(again),
                min(size / n, 20) / 20,
            )
        )
        sizes.append(n)
    return shapes, sizes, copies


@dataclass(frozen=True)
class Model:
    weights: tuple[float, ...]
    links: crf.Links


def fit(docs: list[tuple[str, int]]) -> Model:
    """Fit the field on (text, good) rows.

    Only whole texts are labelled. Lines are first judged alone, by whether such lines stand in bad texts
    rather than good ones; the verdicts on the lines of bad texts are the labels for the field. A bad text
    without such a line counts as boilerplate throughout.
    """
    shapes, labels, first = [], [], []
    for text, good in docs:
        own = lines_of(text)[0]
        shapes += own
        labels += [1 - good] * len(own)
        first += [True] + [False] * (len(own) - 1) if own else []
    if not shapes:
        return Model((0.0,) * 9, crf.Links(((0.0, 0.0), (0.0, 0.0)), -1.0))
    features, bad = np.array(shapes), np.array(labels)
    alone, start = crf.fit(features, bad, np.ones(len(bad), bool), rounds=200)
    boilerplate = (bad == 1) & (features @ alone + start.begin > 0)
    owner = np.cumsum(first) - 1
    boilerplate |= (bad == 1) & (np.bincount(owner, boilerplate) == 0)[owner]
    weights, links = crf.fit(features, boilerplate.astype(int), np.array(first), rounds=200)
    return Model(tuple(weights.tolist()), links)


def grade_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Counts and verdicts for every whole text; a NULL or empty text has no words and fails.

    ``content_share`` is the share of words in lines labelled as content.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        many = batch.column("text").to_pylist()
        words = [t.encode().split() for t in many]  # bytes are split at ASCII white space only
        n_words = np.array([len(w) for w in words])
        ends = np.concatenate([[0], np.cumsum(n_words)])
        repeats = np.diff(np.concatenate([[0], np.cumsum(repeated_words(words))])[ends])
        lines = [lines_of(t) for t in many]
        n_lines = [len(sizes) for _, sizes, _ in lines]
        starts = np.concatenate([[0], np.cumsum(n_lines)])
        shapes = np.array([s for own, _, _ in lines for s in own]).reshape(-1, len(model.weights))
        first = np.zeros(len(shapes), bool)
        first[[s for s, n in zip(starts[:-1].tolist(), n_lines, strict=True) if n]] = True
        content = crf.log_odds(shapes @ np.array(model.weights), first, model.links, best=True) <= 0
        sizes = np.array([n for _, own, _ in lines for n in own], np.int64)
        kept_words = np.diff(np.concatenate([[0], np.cumsum(sizes * content)])[starts])
        all_words = np.diff(np.concatenate([[0], np.cumsum(sizes)])[starts])
        share = kept_words / np.maximum(all_words, 1)
        failed = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED * n_words)
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(n_words, pa.int64()),
                "word_chars": pa.array([len(t) - sum(map(t.count, SPACES)) for t in many], pa.int64()),
                "n_symbols": pa.array([sum(map(t.count, SYMBOLS)) for t in many], pa.int64()),
                "n_dup_lines": pa.array([copies for _, _, copies in lines], pa.int64()),
                "n_repeat_words": pa.array(repeats, pa.int64()),
                "base_failed": pa.array(failed),
                "kept": pa.array(~failed & (share >= LEAST_CONTENT)),
                "content_share": pa.array(share),
            }
        )

    return per_slice(
        texts(docs),
        work,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double",
    )


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every document, by a field fitted on labelled documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return grade_documents(docs, fitted(labelled_rows(docs, labels, "quality", SAMPLE), fit))
