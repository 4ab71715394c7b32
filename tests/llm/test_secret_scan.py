"""The automaton scan against plain regular expressions. All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from ledgerloom.llm import automaton, secret_scan

ODD = [
    "token = '0123456789abcdef01234567' AKIA" + "B2" * 10,
    "secret=token: abcdefghij password=x api_key: \"a.b-c/d=\"",
    "é漢😀 passwd = hunter22 token=short",
    "f" * 9000,
    "TOKEN" + " " * 5000 + "= abcdef",
    "AKIA" + "A" * 16 + "\n" + "AKIA" + "A" * 15,
    "ghp_" + "aB3" * 12 + " -----BEGIN RSA PRIVATE KEY-----",
    "api_keyapikey=secretsecret=abcdef1",
]


def plain(rule: secret_scan.Rule, text: str) -> list[tuple[str, int, int]]:
    found = re.finditer(rule.span.decode(), text, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
    return [(rule.kind, m.start(), m.end()) for m in found if len(m[rule.group]) >= rule.least]


def expected(text: str) -> list[tuple[str, int, int]]:
    order = [r.kind for r in secret_scan.RULES]
    return sorted((s for r in secret_scan.RULES for s in plain(r, text)), key=lambda s: (s[1], order.index(s[0])))


def test_scan_equals_plain_search():
    rng = random.Random(4)
    parts = ["token", "Secret", "api_key", "=", ":", " ", '"', "abcdef", "0123456789", "AKIA", "ABCDEFGHIJ", "é", "\n", ","]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    scanner = secret_scan.Scanner(secret_scan.RULES, secret_scan.automaton(secret_scan.RULES))
    assert scanner.scan(texts) == [expected(t) for t in texts]


def test_lanes_continue_each_other():
    machine = automaton.compile_patterns([("ab{3}c", False), ("x[0-9]+y|q?z", True)])
    text = ("-" * 2045 + "abbbc" + "X" + "7" * 5000 + "Y..z") * 3
    places, bits = machine.scan(text.encode())
    ends = [(m.end(), 1) for m in re.finditer("abbbc", text)] + [(m.end(), 2) for m in re.finditer("X7+Y|z", text)]
    assert list(zip(places.tolist(), bits.tolist(), strict=True)) == sorted(ends)


def test_masking_keeps_rows_and_columns(spark, odd_docs, no_docs):
    docs = odd_docs.where("text IS NULL OR text NOT LIKE '%aaaaaaaaaaaaaaaaaaaaaaaa%'")
    clean = secret_scan.mask_secrets(docs)
    assert clean.schema == docs.schema
    key = lambda r: tuple(map(str, r))
    assert sorted(clean.collect(), key=key) == sorted(docs.collect(), key=key)
    rows = [(i, t) for i, t in enumerate(ODD)]
    masked = secret_scan.mask_secrets(spark.createDataFrame(rows, "secrets long, text string")).collect()
    assert masked[2].text == "é漢😀 [secret] token=short"
    assert masked[0].text == "[secret]' [secret]"
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_document_report_has_counts_and_digest(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate([*ODD, None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in secret_scan.document_secrets(spark, str(tmp_path)).collect():
        spans = expected(rows[r.doc_id][1] or "")
        text = lambda some: ",".join(f"{k}:{a}:{b}" for k, a, b in some)
        base = [s for s in spans if s[0] in secret_scan.BASE]
        assert r.spans == text(spans)
        assert r.base_sha256 == hashlib.sha256(text(base).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in base) for k in secret_scan.BASE]
