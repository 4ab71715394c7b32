"""General-purpose pieces: serials, lifecycles, markup rules, column upgrades."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerloom.operators.positions import greatest_number, next_serials
from ledgerloom.operators.sync import LIFECYCLES, lifecycle_state
from ledgerloom.operators.text import Rule, markup_rewrite


def test_prefixed_serials_continue_past_the_width(spark):
    existing = spark.createDataFrame([("PO-001",), ("PO-999",)], "id string")
    new = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, item string")
    got = next_serials(new, [F.col("seq")], greatest_number(existing, "id"), prefix="PO", width=3)
    assert [r.id for r in got.orderBy("seq").collect()] == ["PO-1000", "PO-1001"]


def test_plain_serials_start_at_one(spark):
    new = spark.createDataFrame([(5,), (3,)], "seq long")
    got = next_serials(new, [F.col("seq")], None)
    assert [(r.seq, r.id) for r in got.orderBy("seq").collect()] == [(3, "1"), (5, "2")]


def test_order_lifecycle_keeps_last_milestones(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    events = spark.createDataFrame(
        [("P1", 1, t[0], "Sent"), ("P1", 2, t[1], "Partially Received"), ("P1", 3, t[2], "received"),
         ("P1", 4, t[3], "Received"), ("P2", 5, t[4], "Bogus")],
        "id string, seq long, event_time timestamp, status string",
    )
    statuses, milestones = LIFECYCLES["order"]
    got = {r.id: r for r in lifecycle_state(events, "id", statuses, milestones).collect()}
    assert got["P1"].status == "Received" and got["P1"].received_at == t[3] and got["P1"].sent_at == t[0]
    assert got["P1"].rejected == 1 and got["P2"].status is None and got["P2"].rejected == 1


def test_markup_rules_in_order(spark):
    pages = spark.createDataFrame(
        [(1, "<html><head><title>x</title></head><SCRIPT>a\nb</script>http://e.test</html>"),
         (2, '<head><meta charset="utf-8"></head>'), (3, None)],
        "page_id long, html string",
    )
    got = {r.page_id: (r.html, r.changed) for r in markup_rewrite(pages).collect()}
    assert got[1] == ('<html><head><meta charset="utf-8"><title>x</title></head>https://e.test</html>', True)
    assert got[2] == ('<head><meta charset="utf-8"></head>', False)
    assert got[3] == (None, False)
    custom = markup_rewrite(pages, (Rule("text", "<head>", "<HEAD>"),))
    assert custom.filter("changed").count() == 2


def test_insert_missing_is_repeatable(spark):
    from ledgerloom.operators.masters import insert_missing

    target = spark.createDataFrame([("A", 1)], "code string, v int")
    rows = spark.createDataFrame([("A", 9, 1), ("B", 2, 2), ("B", 3, 1)], "code string, v int, seq int")
    once = insert_missing(target, rows.drop("seq"), "code")
    assert {r.code for r in once.collect()} == {"A", "B"} and once.filter("code = 'A'").first().v == 1
    ordered = insert_missing(target, rows, "code", order="seq").filter("code = 'B'").first()
    assert ordered.v == 3
    again = insert_missing(once, rows.drop("seq"), "code")
    assert again.count() == once.count()
    seeded = insert_missing(target, rows.drop("seq"), "code", only_if_empty=True)
    assert seeded.count() == 1


def test_indent_rules_list_missing_then_first_failed_check(spark):
    from ledgerloom.operators.quality import validate_records

    # made-up purchasing indents for the test
    rows = [
        (1, "Cement", "Civil", 10.0, "Bags", "2026-01-05", "ana", "High", "Tower"),
        (2, "", "Civil", 0.0, "Bags", "2026-01-05", "ana", "High", "Tower"),
        (3, "Sand", "Civil", 0.0, "Cum", "05-01-2026", "ana", "Urgent", "Tower"),
        (4, "Sand", "Civil", 5.0, "Cum", "05-01-2026", "ana", "Low", None),
        (5, "Sand", "Civil", 5.0, "Cum", "05-01-2026", "ana", "Low", "Tower"),
    ]
    schema = ("seq long, material string, category string, qty double, unit string, date string, "
              "raisedBy string, priority string, project string")
    got = {r.seq: (r.valid, r.missing, r.reason) for r in validate_records(spark.createDataFrame(rows, schema), "indent").collect()}
    assert got[1] == (True, [], None)
    assert got[2] == (False, ["material"], "missing")
    assert got[3] == (False, [], "priority_unknown")
    assert got[4] == (False, ["project"], "missing")
    assert got[5] == (False, [], "date_not_yyyy_mm_dd")
