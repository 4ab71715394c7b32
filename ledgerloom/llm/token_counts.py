"""Token counts under a SentencePiece model, with huge documents encoded in overlapping chunks.

Two encodings of an overlap are joined at a boundary that both have and that no vocabulary piece can
span. BPE never merges across such a place, so what lies on either side is encoded as in the whole
text. Where an overlap has no such place, the chunk and the overlap grow.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from ledgerloom.llm.common import per_slice, texts, tokenizer_file

CHUNK = 32_768
OVERLAP = 256


class PieceCounter:
    """Counts tokens of one model. Its normaliser must leave texts as they are, except that spaces
    become the space mark; runs of other white space and letter forms are then kept."""

    def __init__(self, file: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i))
        self.inside = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}

    def count(self, many: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in many]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)] if many else []
        return [n if len(t) <= self.chunk else self.count_long(t) for n, t in zip(counts, many, strict=True)]

    def starts(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of text[start:end] begin, as positions in the whole text."""
        part = text[start:end]
        at = {}
        size = 0
        for i, c in enumerate(part):
            at[size] = start + i
            size += len(c.encode())
        at[size] = end
        found, last = [], start
        for piece in self.model.encode(part, return_type="proto").pieces:
            last = at.get(piece.begin, last)  # the bytes of one character begin with it
            found.append(last)
        return found

    def stable(self, text: str, place: int) -> bool:
        """Whether no vocabulary piece holds the two characters around this place."""
        return text[place - 1 : place + 1].replace(" ", "▁") not in self.inside

    def count_long(self, text: str) -> int:
        total = start = counted = 0
        size, overlap = self.chunk, self.overlap
        while True:
            end = min(len(text), start + size)
            tokens = self.starts(text, start, end)
            if end == len(text):
                return total + sum(t >= counted for t in tokens)
            following = max(end - overlap, counted)
            after = self.starts(text, following, min(len(text), end + overlap))
            common = set(tokens) & set(after)
            join = next((p for p in range(end - 1, following, -1) if p in common and self.stable(text, p)), None)
            if join is None:
                size, overlap = 2 * size, 2 * overlap
                continue
            total += sum(counted <= t < join for t in tokens)
            start, counted = following, join
            size, overlap = self.chunk, self.overlap


@lru_cache(2)
def load(file: bytes) -> PieceCounter:
    return PieceCounter(file)


def count_tokens(docs: DataFrame, file: str, limit: int, folder: str | None = None) -> DataFrame:
    """Size of every whole text: (doc_id, n_bytes, n_tokens, over_limit). NULL counts as empty."""
    vocabulary = tokenizer_file(docs.sparkSession, file, folder)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = load(vocabulary.value).count(batch.column("text").to_pylist())
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.binary_length(batch.column("text")).cast(pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "over_limit": pa.array([n > limit for n in counts], pa.bool_()),
            }
        )

    return per_slice(texts(docs), work, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), "piece_bpe_32k.model", 4096)
