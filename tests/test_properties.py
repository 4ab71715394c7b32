"""Properties: conservation, equivalences, random movement streams, and where Python runs."""

from __future__ import annotations

import inspect
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators import inventory
from ledgerloom.plans import bills, indents, lines, text
from tests.test_inventory import ITEMS, MOVES, replay


def test_partial_approvals_conserve_quantity(spark, sf001):
    split = indents.partial_approval_split(spark, sf001)
    per_line = split.groupBy("line_id").agg(
        F.sum("qty").alias("total"), F.max("original_qty").alias("orig"), F.count(F.lit(1)).alias("parts")
    )
    bad = per_line.filter((F.col("parts") == 2) & (F.abs(F.col("total") - F.col("orig")) > 1e-9))
    assert bad.count() == 0


def test_fold_conserves_quantity(spark, sf001):
    t_items = spark.read.parquet(f"{sf001}/stock_items.parquet")
    t_moves = spark.read.parquet(f"{sf001}/stock_moves.parquet")
    led = inventory.stock_ledger(t_items, t_moves)
    flows = led.groupBy("item_code").agg((F.sum("qty_in") - F.sum("qty_out")).alias("net"))
    pos = inventory.stock_positions(t_items, t_moves)
    opening = t_items.select("item_code", F.coalesce("current_qty", F.lit(0)).alias("q0"))
    j = pos.join(flows, "item_code", "left").join(opening, "item_code", "left")
    bad = j.filter(F.coalesce("q0", F.lit(0)) + F.coalesce("net", F.lit(0)) != F.col("closing_qty"))
    assert bad.count() == 0


def test_fold_equals_receipt_costing_on_bill_lines(spark, sf001):
    b = spark.read.parquet(f"{sf001}/bills.parquet")
    bl = spark.read.parquet(f"{sf001}/bill_lines.parquet")
    catalogue = spark.read.parquet(f"{sf001}/stock_items.parquet")
    costing = inventory.bill_receipt_costing(b, bl, catalogue)
    po = b.filter(F.col("tracker_type") == "po").select("sl", F.col("sl").cast("long").alias("_n"))
    ranked = bl.join(po, "sl").select(
        (F.col("_n") * 100000 + F.col("id")).alias("seq"), F.lit("bill").alias("kind"), "item_code",
        F.lit("Receipt").alias("txn_type"), F.lit(None).cast("date").alias("txn_date"), "quantity", "rate",
        F.col("sl").alias("ref_id"), F.lit(None).cast("string").alias("indent_no"), "id",
    ).withColumnRenamed("quantity", "qty").withColumn("rate", F.col("rate").cast("decimal(22,8)"))
    led = inventory.stock_ledger(catalogue, ranked.drop("id"))
    by_seq = ranked.select("seq", "id").join(led, "seq")
    got = {r.id: (r.balance_qty, r.balance_value) for r in by_seq.collect()}
    want = {r.id: (r.balance_qty, r.balance_value) for r in costing.collect()}
    assert got == want


movement = st.tuples(
    st.sampled_from(["bill", "receipt", "adjustment", "issue"]),
    st.sampled_from(["A", " A", "B", "C"]),
    st.sampled_from(["Receipt", "GRN", "Damage", "Return"]),
    st.integers(-3, 40),
    st.one_of(st.none(), st.integers(0, 500)),
    st.sampled_from(["", "G1", "G2", "G3"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(movement, min_size=1, max_size=25), st.integers(0, 30), st.integers(0, 3000))
def test_random_streams_match_replay(spark, rows, q0, v0):
    d = Decimal
    items = [("A", "a", "c", d(q0), d(v0), d(v0) / d(q0) if q0 else d(0), True, d(0))]
    moves = [(i, k, code, tt, None, d(q), None if r is None else d(r), ref, None) for i, (k, code, tt, q, r, ref) in enumerate(rows, 1)]
    got = {
        r.seq: (r.item_code, r.qty_in, r.qty_out, r.balance_qty, r.balance_value, r.balance_rate)
        for r in inventory.stock_ledger(spark.createDataFrame(items, ITEMS), spark.createDataFrame(moves, MOVES)).collect()
    }
    item_rows = [dict(zip(["item_code", "item_name", "category", "current_qty", "current_value", "last_rate"], i[:6])) for i in items]
    for row in item_rows:
        row["last_rate"] = Decimal(row["last_rate"]).quantize(Decimal("0.00000001"))
    move_rows = [dict(zip(["seq", "kind", "item_code", "txn_type", "txn_date", "qty", "rate", "ref_id"], m[:8])) for m in moves]
    want, _ = replay(item_rows, move_rows)
    assert set(got) == set(want)
    assert all(tuple(got[s]) == want[s] for s in want)
