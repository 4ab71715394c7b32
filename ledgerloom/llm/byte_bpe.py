"""Byte-level BPE by speculation: greedy tokens first, exact merging only where they fail.

A word's greedy longest-match tokens are its BPE encoding exactly when no merge would ever join the
edges of two neighbouring tokens. That test runs over all neighbouring pairs of a slice at once; the
words with a failing pair are merged exactly.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerloom.llm.common import per_slice, texts, tokenizer_file

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHE_BYTES = 192 << 20
ENTRY_BYTES = 200  # of a cached word, besides its letters and ids
NEVER = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable bytes stand for
    themselves, the others take the letters from 256 on, in order."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """Encoder and decoder for one vocabulary file of the tokenizers library."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in vocab.items() if t not in added}
        self.bytes_of = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        self.added = added
        self.split_added = (
            regex.compile("(" + "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")")
            if added
            else None
        )
        # The longest vocabulary entry that begins with some one, two or three bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            start = token[:3]
            self.reach[start] = max(self.reach.get(start, 0), len(token))
        self.size = max(self.bytes_of) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # Rank of each mergeable pair (first id * size + second id), and the token each rank makes.
        self.ranks: dict[int, int] = {}
        self.makes: list[int] = []
        # Of each token: the order in which it is made, and the two tokens it is made from.
        self.born = np.full(self.size, -1, np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        for rank, (a, b) in enumerate(pairs):
            x, y = vocab[a], vocab[b]
            made = vocab[a + b]
            self.ranks[x * self.size + y] = rank
            self.makes.append(made)
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = rank, x, y
        keys = np.array(list(self.ranks), np.int64)
        order = np.argsort(keys)
        self.merge_keys = keys[order]
        self.merge_ranks = np.array(list(self.ranks.values()), np.int64)[order]
        self.cache: dict[str, bytes] = {}
        self.cached = 0  # bytes

    def greedy(self, word: bytes) -> list[int]:
        """Longest vocabulary entry first, from left to right."""
        out, at, ids, reach = [], 0, self.ids, self.reach
        while start := word[at : at + 3]:
            end = at + (reach.get(start) or 2)
            while (found := ids.get(word[at:end])) is None:
                end -= 1
            out.append(found)
            at = min(end, len(word))
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves the boundary between tokens a and b alone, for many pairs at once.

        Walks back through the merges that built both tokens; a pair fails if at some time the
        tokens then beside the boundary have a merge that comes before either is used up.
        """
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        x, y = a.copy(), b.copy()
        x_used, y_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
            rank = np.where(self.merge_keys[at] == key, self.merge_ranks[at], NEVER)
            joined = (rank < x_used) & (rank <= y_used) & (rank < NEVER)
            good[live[joined]] = False
            x_born, y_born = self.born[x], self.born[y]
            go = ~joined & ((x_born >= 0) | (y_born >= 0))
            back_y = y_born >= x_born
            y_used = np.where(back_y, y_born, y_used)[go]
            x_used = np.where(back_y, x_used, x_born)[go]
            x, y = np.where(back_y, x, self.right[x])[go], np.where(back_y, self.left[y], y)[go]
            live = live[go]
        return good

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: the earliest merge of the vocabulary first, leftmost of equals."""
        size, rank_of = self.size, self.ranks.get
        ids = [self.ids[word[i : i + 1]] for i in range(len(word))]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r << 32 | i for i in range(n - 1) if (r := rank_of(ids[i] * size + ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            first = heapq.heappop(heap)
            rank, i = first >> 32, first & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n or rank_of(ids[i] * size + ids[j]) != rank:
                continue
            ids[i], ids[j] = self.makes[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of(ids[i] * size + ids[k])) is not None:
                    heapq.heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank_of(ids[h] * size + ids[i])) is not None:
                heapq.heappush(heap, r << 32 | h)
        return [t for t in ids if t >= 0]

    def learn(self, words: set[str]) -> None:
        """Encode words that the cache lacks."""
        new = [w for w in words if w not in self.cache]
        if not new:
            return
        raw = [w.encode() for w in new]
        tokens = [self.greedy(w) for w in raw]
        flat = np.fromiter((t for ts in tokens for t in ts), np.int64)
        owner = np.repeat(np.arange(len(new)), [len(ts) for ts in tokens])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        bad = ~self.compatible(pairs // self.size, pairs % self.size)[back]
        for i in np.unique(owner[inside[bad]]).tolist():
            tokens[i] = self.merged(raw[i])
        self.cache.update((w, np.array(ts, "<u4").tobytes()) for w, ts in zip(new, tokens, strict=True))
        self.cached += sum(map(len, raw)) + 4 * len(flat) + ENTRY_BYTES * len(new)

    def encode(self, many: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        parts = [self.split_added.split(t) if self.split_added else [t] for t in many]
        words = [[w if w in self.added else WORDS.findall(w) for w in p] for p in parts]
        unseen = set().union(*(w for p in words for w in p if isinstance(w, list)))
        if self.cached > CACHE_BYTES:
            self.cache.clear()
            self.cached = 0
        self.learn(unseen)
        get = self.cache.__getitem__
        return [
            b"".join(
                b"".join(map(get, w)) if isinstance(w, list) else np.array([self.added[w]], "<u4").tobytes() for w in p
            )
            for p in words
        ]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def load(file: bytes) -> ByteBPE:
    return ByteBPE(file)


def encode_documents(docs: DataFrame, file: str, folder: str | None = None) -> DataFrame:
    """Token ids of every document: (doc_id, ids binary of little-endian unsigned 32-bit numbers).

    Texts are encoded whole; NULL counts as empty and gives no ids.
    """
    vocabulary = tokenizer_file(docs.sparkSession, file, folder)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = load(vocabulary.value).encode(batch.column("text").to_pylist())
        return pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return per_slice(texts(docs), work, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, file: str, folder: str | None = None) -> DataFrame:
    """Texts of encoded documents: (doc_id, ids, text)."""
    vocabulary = tokenizer_file(encoded.sparkSession, file, folder)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = load(vocabulary.value)
        out = [model.decode(np.frombuffer(x, "<u4").tolist()) for x in batch.column("ids").to_pylist()]
        return pa.record_batch([*batch.columns, pa.array(out, pa.string())], ["doc_id", "ids", "text"])

    return per_slice(encoded.select("doc_id", "ids"), work, "doc_id long, ids binary, text string", "ids")


def round_trip(spark, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text.

    Both run in one step, so that a task needs a single worker with the vocabulary.
    """
    vocabulary = tokenizer_file(spark, "byte_bpe_50k.json")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, rows = load(vocabulary.value), []
        for encoded in model.encode(batch.column("text").to_pylist()):
            ids = np.frombuffer(encoded, "<u4").tolist()
            rows.append((len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids))))
        n, first, second = zip(*rows, strict=True)
        columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(first), pa.array(second)]
        return pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return per_slice(docs, work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
