"""Encoding, counting and packing against the tokenizer libraries and plain loops."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import byte_bpe, packing, token_counts

BYTE_BPE = "byte_bpe_50k.json"


def folder_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_tokenizers_library(odd_docs):
    library = Tokenizer.from_file(folder_file(BYTE_BPE))
    encoded = byte_bpe.encode_documents(odd_docs, BYTE_BPE)
    decoded = byte_bpe.decode_documents(encoded, BYTE_BPE).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in decoded) == sorted(
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)
    )
    assert sorted(r.text for r in decoded) == sorted(texts)


def test_speculation_agrees_on_random_words():
    with open(folder_file(BYTE_BPE), "rb") as f:
        file = f.read()
    rng, model, library = random.Random(3), byte_bpe.ByteBPE(file), Tokenizer.from_str(file.decode())
    texts = ["".join(rng.choice("abcdeinorst éß漢") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    own = [np.frombuffer(x, "<u4").tolist() for x in model.encode(texts)]
    assert own == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_of_chunks_equal_whole_texts(odd_docs):
    model = sentencepiece.SentencePieceProcessor(model_file=folder_file("piece_bpe_32k.model"))
    with open(folder_file("piece_bpe_32k.model"), "rb") as f:
        small = token_counts.PieceCounter(f.read(), chunk=40, overlap=8)
    texts = [r.text or "" for r in odd_docs.collect()]
    whole = [len(ids) for ids in model.encode(texts)]
    short = [(t, n) for t, n in zip(texts, whole, strict=True) if len(t) < 5000]
    assert small.count([t for t, _ in short]) == [n for _, n in short]
    counted = token_counts.count_tokens(odd_docs, "piece_bpe_32k.model", 4096).collect()
    assert sorted(r.n_tokens for r in counted) == sorted(whole)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in counted)


def check_places(rows, capacity: int) -> int:
    """Sequences hold their pieces side by side from 0; returns how many there are."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def test_packed_pieces_rebuild_the_documents(odd_docs):
    library = Tokenizer.from_file(folder_file(BYTE_BPE))
    rows = packing.pack(packing.token_pieces(odd_docs, BYTE_BPE, capacity=64), capacity=64).collect()
    used = sum(r.length for r in rows)
    assert check_places(rows, 64) <= 1.03 * used / 64 + 1
    docs = [r for r in odd_docs.collect() if r.doc_id not in (None, 3, 10)]
    by_doc = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == 64)
        by_doc[r.doc_id].append(r)
    for doc in docs:
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        pieces = by_doc[doc.doc_id]
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)]).tolist()[:-1]
        assert len(pieces) == -(-len(ids) // 64)


def test_later_rounds_merge_what_tasks_left_underfull(spark):
    sizes = spark.range(0, 20, numPartitions=20).select(
        "id", F.when(F.col("id") < 10, 600).otherwise(400).cast("long").alias("length")
    )
    rows = packing.pack(sizes).collect()
    assert len(rows) == 20
    assert check_places(rows, 1024) == 10


def test_nothing_to_pack(no_docs):
    assert packing.pack(packing.token_pieces(no_docs, BYTE_BPE)).count() == 0


def test_crc_of_ids_is_unsigned(spark):
    ids = np.array([5, 2], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(ids)
