"""Archives are read back as they were written."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode

from ledgerloom.llm import warc

SCHEMA = "page_id long, url string, html string"
# Made-up pages: copies, empty and NULL payloads, an odd address, a long page.
PAGES = [
    (5, "http://a.example/é ü\r\nX: y", "<p>same</p>"),
    (2, "http://b.example/", "<p>same</p>"),
    (3, None, None),
    (4, "http://c.example/?q=1", ""),
    (7, "http://d.example/", "<b>\r\n\r\n漢字</b>" * 20_000),
    (None, "http://e.example/", "<p>no id</p>"),
]


def test_round_trip(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(2), str(tmp_path / "archives"))
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(rows) == len(PAGES)
    refers = {5: 2, 4: 3}
    for page_id, _, html in PAGES:
        data, row = (html or "").encode(), rows[page_id]
        assert (row.record_type, row.refers_to) == ("revisit" if page_id in refers else "response", refers.get(page_id))
        assert (row.payload_bytes, row.payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        assert row.payload == (None if page_id in refers else data)
    some = warc.read_records(index.where("page_id IN (2, 7)")).collect()
    assert sorted(r.page_id for r in some) == [2, 7]
    for file in {r.file for r in index.collect()}:
        with gzip.open(file) as whole:
            assert whole.read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "archives"))
    assert warc.read_records(index).count() == 0
