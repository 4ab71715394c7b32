"""Office jobs against their reference SQL, or a replay of the requests one after the other."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import claims, removal, requisitions
from ledgerloom.sources import backup
from tests.oracle import duck


def rows(folder: str, sql: str) -> list[dict]:
    found = duck(folder).execute(sql)
    names = [c[0] for c in found.description]
    return [dict(zip(names, r, strict=True)) for r in found.fetchall()]


def test_a_rename_frees_the_old_name(spark):
    """Made-up requests that wait for each other's names."""
    claimed = [
        (1, 7, "b", True),  # b is still taken
        (2, 8, "c", True),
        (3, 7, "b", True),  # free since 8 is called c
        (4, None, "a", True),  # free since 7 is called b
        (5, None, "A", True),
        (6, 9, "x", False),  # no such record: takes nothing
        (7, None, "x", True),
        (8, 8, "c", True),  # its own name
        (9, 8, "a", True),  # taken by a new record
    ]
    frame = spark.createDataFrame(claimed, "seq long, record long, key string, able boolean")
    held = spark.createDataFrame([(7, "a"), (8, "b"), (10, "z"), (11, "z")], "record long, key string")
    free = {r.seq: r.free for r in claims.free_keys(frame, held).collect()}
    assert free == {1: False, 2: True, 3: True, 4: True, 5: True, 6: True, 7: True, 8: True, 9: False}


def test_deletions_walk_down_all_levels(spark):
    """A made-up chain: a site has rooms, rooms have keys; a lent key holds its site."""
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    tables = {
        "site": frame([("s1",), ("s2",)], "id string"),
        "room": frame([("r1", "s1"), ("r2", "s1"), ("r3", "s2")], "id string, site string"),
        "key": frame([("k1", "r1"), ("k2", "r3")], "id string, room string"),
        "loan": frame([("l1", "k2")], "id string, key string"),
    }
    links = (
        removal.Link("site", "room", "site", removal.GOES),
        removal.Link("room", "key", "room", removal.GOES),
        removal.Link("key", "loan", "key", removal.HOLDS),
    )
    wanted = frame([("s1",), ("s2",), ("s3",), (None,)], "key string")
    outcomes, rest = removal.remove_records(tables, "site", wanted, links, dict.fromkeys(tables, "id"))
    found = {r.key: (r.outcome, r.removed) for r in outcomes.collect()}
    assert found == {"s1": ("deleted", {"site": 1, "room": 2, "key": 1}), "s2": ("held", None), "s3": ("unknown", None)}
    assert {name: sorted(r.id for r in table.collect()) for name, table in rest.items()} == {"site": ["s2"], "room": ["r3"], "key": ["k2"]}


def test_full_replacement_keeps_settings(spark, sf001):
    records = spark.read.parquet(f"{sf001}/office_records.parquet")
    merged = backup.merge_backup(records, replace=True)
    assert merged.where("kind <> 'setting' AND NOT restored").isEmpty()
    settings = records.where("kind = 'setting' AND label IS NOT NULL").select("label").distinct().count()
    assert merged.where("kind = 'setting'").count() == settings


def test_new_lines_have_amounts_as_the_stored_ones(spark):
    kind = "array<struct<description:string,uom:string,qty:decimal(18,4),rate:decimal(18,4),gst_pct:decimal(7,4)>>"
    sent = [[("bolts", None, Decimal("3"), Decimal("1.235"), Decimal("18")), (None, " kg ", None, Decimal("2"), None)]]
    stored = (
        "array<struct<sl_no:int,description:string,uom:string,qty:decimal(18,4),rate:decimal(18,4),"
        "basic_amt:decimal(18,2),gst_pct:decimal(7,4),gst_amt:decimal(18,2),total_amt:decimal(18,2)>>"
    )
    frame = spark.createDataFrame([(sent[0],)], f"lines {kind}")
    one, two = frame.select(requisitions.new_lines(F.col("lines"), stored).alias("l")).first().l
    cents = lambda x: Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert (one.sl_no, one.uom, one.basic_amt, one.gst_amt, one.total_amt) == (1, "Nos", cents("3.705"), cents("0.6669"), cents("4.375"))
    assert (two.sl_no, two.uom, two.basic_amt, two.total_amt) == (2, "kg", 0, 0)
