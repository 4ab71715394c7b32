"""Finding and masking credentials: all rules in one automaton pass, exact spans around its hits."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.automaton import Automaton, compile_patterns
from ledgerloom.llm.common import per_slice, texts


@dataclass(frozen=True)
class Rule:
    """``needle`` is a part that every secret of this kind has, kept short for a small automaton;
    ``span`` finds the secret, of which ``group`` has at least ``least`` bytes."""

    kind: str
    needle: str
    span: bytes
    group: int = 0
    least: int = 0
    any_case: bool = False


VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGNED = "(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
RULES = (
    Rule("assign", ASSIGNED + VALUE, f"{ASSIGNED}({VALUE}+)".encode(), 2, 6, any_case=True),
    Rule("access", "AKIA[A-Z0-9]", b"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24}", b"[0-9a-f]+", 0, 24),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]", b"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("private_key", "-----BEGIN ([A-Z]{2,7} )?PRIVATE KEY-----", b"-----BEGIN ([A-Z]{2,7} )?PRIVATE KEY-----"),
)
BASE = ("assign", "access", "hex")


@lru_cache(4)
def automaton(rules: tuple[Rule, ...]) -> Automaton:
    return compile_patterns([(r.needle, r.any_case) for r in rules])


class Scanner:
    def __init__(self, rules: tuple[Rule, ...], machine: Automaton):
        self.rules, self.machine = rules, machine
        self.spans = [re.compile(r.span, re.IGNORECASE if r.any_case else 0) for r in rules]

    def scan(self, many: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) in characters for each text, by start and then in the order of the rules."""
        raw = [t.encode() for t in many]
        data = b"\n".join(raw)
        starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
        found: list[list[tuple[str, int, int]]] = [[] for _ in many]
        places, bits = self.machine.scan(data)
        if not len(places):
            return found
        # No secret holds a byte that resets the automaton, so the stretch between two such bytes is
        # searched by itself.
        cuts = np.flatnonzero(self.machine.resets[np.frombuffer(data, np.uint8)])
        cuts = np.concatenate([[-1], cuts, [len(data)]])
        stretch = np.searchsorted(cuts, places - 1) - 1
        hits: dict[int, list[tuple[int, int, int]]] = {}
        for k, rule in enumerate(self.rules):
            for s in np.unique(stretch[bits >> k & 1 == 1]).tolist():
                start, end = int(cuts[s]) + 1, int(cuts[s + 1])
                doc = int(np.searchsorted(starts, start, "right")) - 1
                for m in self.spans[k].finditer(data, start, end):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        hits.setdefault(doc, []).append((m.start() - int(starts[doc]), k, m.end() - int(starts[doc])))
        for doc, rows in hits.items():
            at = chars = 0
            for start, k, end in sorted(rows):  # secrets are ASCII: their length in characters is that in bytes
                chars += len(raw[doc][at:start].decode()) if start >= at else start - at
                at = start
                found[doc].append((self.rules[k].kind, chars, chars + end - start))
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets): the kind, start and end of each secret in every whole text, in characters.

    Spans of one kind don't overlap; those of different kinds may. NULL and empty texts have none.
    """
    machine = automaton(rules)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Scanner(rules, machine).scan(batch.column("text").to_pylist())
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        rows = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found]
        return pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "secrets"])

    return per_slice(texts(docs), work, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; other columns and clean texts stay as they are."""
    machine = automaton(rules)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("text")
        many = batch.column(at).to_pylist()
        out = []
        for text, spans in zip(many, Scanner(rules, machine).scan([t or "" for t in many]), strict=True):
            parts, done = [], 0
            for _, start, end in spans:
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if spans else text)
        return batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return per_slice(docs, work, docs.schema)


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the spans of the base kinds."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    text = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, BASE), F.sha2(text(base), 256).alias("base_sha256"), text("secrets").alias("spans"))
