"""Hand-worked cases: rounding once, NULL keys, cleared fields, the tax split of synced bills."""

from __future__ import annotations

import json
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerloom.functions.money import pct_of
from ledgerloom.operators import changes, lines, sync, trackers
from ledgerloom.sources.attachments import attachment_inventory, safe_name, store_attachments
from ledgerloom.sources.publish import read_published

LINE = "sl_no int, description string, uom string, quantity decimal(18,4), rate decimal(18,4), amount decimal(18,2), "
LINE += "gst_pct decimal(7,4), gst_amt decimal(18,2), total_amt decimal(18,2), heads string"


def test_percentages_are_rounded_once(spark):
    rows = [(D("2010000.00"), D("20000000.01")), (D("10.05"), D("100.00")), (D("-10.05"), D("100.00")), (D("1.00"), D("0.00"))]
    df = spark.createDataFrame(rows, "p decimal(18,2), b decimal(18,2)")
    assert [r.x for r in df.select(pct_of(F.col("p"), F.col("b")).alias("x")).collect()] == [D("10.0"), D("10.1"), D("-10.1"), D("0.0")]


def test_discounted_lines_are_rounded_once(spark):
    line = lambda n, amount: (n, "", "", D(1), D(0), D(amount), D(0), D(0), D(0), "")
    orders = spark.createDataFrame(
        [("PO/1", [line(1, "0.10"), line(2, "999999999.90")])], f"po_number string, lines array<struct<{LINE}>>"
    )
    # 0.10 keeps 0.0949999999905 of itself: under half a cent above 0.09.
    cut = spark.createDataFrame([("PO/1", D("50000000.10"))], "po_number string, discount decimal(18,2)")
    net = {r.sl_no: r.net for r in lines.allocate_discount(orders, cut).collect()}
    assert net[1] == D("0.09")


def test_long_file_names_stay_apart(spark):
    names = [("x" * 250 + ".pdf",), ("x" * 250 + ".png",)]
    assert spark.createDataFrame(names, "n string").select(safe_name(F.col("n"))).distinct().count() == 2


def test_a_cleared_field_is_the_next_old_value(spark):
    bills = spark.createDataFrame(
        [("1", "Acme", "old", False)], "sl string, vendor string, remarks string, is_deleted boolean"
    )
    updates = spark.createDataFrame([], "sl string, qs_remarks string")
    patch = "sl string, seq long, dept string, action string, field string, value string"
    patches = spark.createDataFrame(
        [("1", 1, "qs", "x", "remarks", None), ("1", 2, "qs", "x", "remarks", "new"), ("1", 3, "qs", "x", "inv_month", "1")],
        patch,
    )
    diffs, _ = changes.change_log(bills, updates, patches.where("field = 'remarks'"))
    assert [(r.old_value, r.new_value) for r in diffs.orderBy("seq").collect()] == [("old", None), (None, "new")]
    after, _, applied, skipped = changes.patch_bills(bills, updates, patches)
    assert after.first().remarks == "new"
    assert applied.count() == 2
    assert [(r.field, r.reason) for r in skipped.collect()] == [("inv_month", "field_not_in_table")]


def test_departments_can_clear_a_field(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/material_trackers.parquet")
    row = table.where("vendor_name <> ''").first()
    edits = spark.createDataFrame([(row.id, 1, "admin", "vendor_name", None)], "id long, seq long, dept string, field string, value string")
    after, rejected = trackers.apply_department_edits(table, edits)
    assert after.where(F.col("id") == row.id).first().vendor_name is None
    assert rejected.count() == 0


def test_synced_bills_take_the_tax_split(spark, sf0001):
    bills, sites = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("bills", "sites"))
    feed = spark.read.parquet(f"{sf0001}/sync_events.parquet")
    after, _ = sync.apply_sync(bills, sync.invoice_sync(feed, bills, sites))
    got = {r.source_ref: r for r in after.where("NOT is_deleted AND source_ref <> ''").collect()}
    last: dict[str, dict[str, float]] = {}
    for e in sorted(pq.read_table(f"{sf0001}/sync_events.parquet").to_pylist(), key=lambda e: e["seq"]):
        if e["kind"] == "invoice":
            fields = {c: e["invoice"][f] for c, f in sync.SPLIT_COLUMNS.items() if (e["invoice"][f] or 0) > 0}
            last.setdefault(e["source_id"], {}).update(fields)
    assert any(last.values())
    for source, fields in last.items():
        for column, value in fields.items():
            assert abs(float(got[source][column]) - value) < 0.006, (source, column)


def test_attachments_are_stored_and_listed_one_by_one(spark, tmp_path):
    """Made-up uploads: two files of one bill, one of another, and one that is not base64."""
    rows = [("1", "a.txt", "text/plain", "aGVsbG8="), ("1", "dir/b?.bin", "", "data:image/png;base64,AAEC"), ("2", "a.txt", "", "aGk=")]
    uploads = spark.createDataFrame([*rows, ("2", "bad", "", "*")], "sl string, name string, type string, data string").coalesce(1)
    version = store_attachments(uploads, str(tmp_path))
    stored, rejected = (read_published(spark, version, n) for n in ("attachments", "rejected"))
    assert {(r.sl, r.name): bytes(r.content) for r in stored.collect()} == {
        ("1", "a.txt"): b"hello", ("1", "b_.bin"): b"\0\1\2", ("2", "a.txt"): b"hi",
    }
    listed = sorted(attachment_inventory(stored).collect())
    assert [r[:4] for r in listed] == [("1", "a.txt", "text/plain", 5), ("1", "b_.bin", "image/png", 3), ("2", "a.txt", "", 2)]
    assert all(r.stored_at for r in listed)
    assert [(r.name, r.reason) for r in rejected.collect()] == [("bad", "not_base64")]


def test_patched_numbers_are_read_and_compared_as_numbers(spark):
    """Made-up patches: an amount with its currency, one that only looks different, one read in part."""
    bills = spark.createDataFrame(
        [("1", D("500.00"), "0012", False), ("2", D("100.00"), "x", False)],
        "sl string, total_amount decimal(18,2), inv_number string, is_deleted boolean",
    )
    updates = spark.createDataFrame([], "sl string, payment_status string")
    rows = [("1", 1, "total_amount", "1200 INR"), ("2", 2, "total_amount", "100"), ("1", 3, "inv_number", "12")]
    patches = spark.createDataFrame([(sl, seq, "qs", "Edit", f, v) for sl, seq, f, v in rows], "sl string, seq long, dept string, action string, field string, value string")
    after, *_ = changes.patch_bills(bills, updates, patches)
    assert {r.sl: r.total_amount for r in after.collect()} == {"1": D("1200.00"), "2": D("100.00")}
    diffs, _ = changes.change_log(bills, updates, patches)
    assert {(r.sl, r.field) for r in diffs.collect()} == {("1", "total_amount"), ("1", "inv_number")}
