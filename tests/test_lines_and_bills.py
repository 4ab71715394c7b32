"""Line and bill jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import amount_in_words, indian_grouping
from ledgerloom.operators import lines as line_ops
from ledgerloom.plans import bills, lines
from tests.oracle import assert_same

CASES = [
    (lines.po_line_amounts, lines.PO_LINE_AMOUNTS_SQL),
    (lines.po_totals, lines.PO_TOTALS_SQL),
    (lines.po_tax_bands, lines.PO_TAX_BANDS_SQL),
    (lines.cost_head_fill, lines.COST_HEAD_FILL_SQL),
    (lines.requisition_line_amounts, lines.REQUISITION_LINE_AMOUNTS_SQL),
    (lines.line_numbering, lines.LINE_NUMBERING_SQL),
    (lines.tracker_line_rollup, lines.TRACKER_LINE_ROLLUP_SQL),
    (bills.bill_line_tax, bills.BILL_LINE_TAX_SQL),
    (bills.invoice_month, bills.INVOICE_MONTH_SQL),
    (bills.bill_register, bills.BILL_REGISTER_SQL),
    (bills.duplicate_invoices, bills.DUPLICATE_INVOICES_SQL),
    (bills.project_scope, bills.PROJECT_SCOPE_SQL),
    (bills.schema_upgrade, bills.SCHEMA_UPGRADE_SQL),
    (bills.vendor_payables, bills.VENDOR_PAYABLES_SQL),
    (bills.bill_tax_reconciliation, bills.BILL_TAX_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


LINE = "struct<sl_no:int,description:string,uom:string,quantity:decimal(18,4),rate:decimal(18,4),amount:decimal(18,2),gst_pct:decimal(7,4),gst_amt:decimal(18,2),total_amt:decimal(18,2),heads:string>"


def _orders(spark, rows):
    return spark.createDataFrame(rows, f"po_number string, po_value decimal(18,2), lines array<{LINE}>")


def _line(sl_no, amount="0", pct="0", heads="", gst_amt="0"):
    d = Decimal
    return (sl_no, "", "Nos", d("0"), d("0"), d(amount), d(pct), d(gst_amt), d("0"), heads)


def test_heads_carry_down(spark):
    o = _orders(spark, [("P", Decimal("0"), [_line(1), _line(2, heads="A"), _line(3), _line(4, heads="B")])])
    got = [(r.sl_no, r.head) for r in line_ops.cost_head_fill(o).collect()]
    assert got == [(1, ""), (2, "A"), (3, "A"), (4, "B")]


def test_tax_band_halves(spark):
    o = _orders(spark, [("P", Decimal("0"), [_line(1, "100", "18", gst_amt="101")])])
    b = line_ops.po_tax_bands(o).collect()[0]
    assert (b.tax, b.cgst, b.sgst) == (Decimal("101.00"), 51, 50)


def test_discount_allocation_worked_case(spark):
    o = _orders(spark, [("P", Decimal("0"), [_line(1, "11200", "14.5"), _line(2, "2700", "14.5"), _line(3, "600", "14.5")])])
    disc = spark.createDataFrame([("P", Decimal("5300"))], "po_number string, discount decimal(18,2)")
    got = sorted((r.sl_no, r.net, r.tax) for r in line_ops.allocate_discount(o, disc).collect())
    assert [(n, t) for _, n, t in got] == [
        (Decimal("7106.21"), Decimal("1030.40")),
        (Decimal("1713.10"), Decimal("248.40")),
        (Decimal("380.69"), Decimal("55.20")),
    ]


def test_amendment_chain(spark):
    o = spark.createDataFrame([("P", Decimal("1000"), 2)], "po_number string, po_value decimal(18,2), amendment_count int")
    rev = spark.createDataFrame([("P", 1, Decimal("1200")), ("P", 2, Decimal("900"))],
                                "po_number string, seq long, revised_value decimal(18,2)")
    got = sorted(tuple(r)[1:] for r in line_ops.amendment_chain(o, rev).collect())
    assert got == [(3, Decimal("1000.00"), Decimal("1200.00"), Decimal("900.00")),
                   (4, Decimal("1200.00"), Decimal("900.00"), Decimal("900.00"))]


def test_amount_in_words_and_grouping(spark):
    df = spark.createDataFrame([(12345678,), (0,), (-5,), (20_000_000_000,), (15_00_00_00_001,)], "n long")
    got = df.select(indian_grouping(F.col("n")).alias("g"), amount_in_words(F.col("n")).alias("w")).collect()
    assert got[0].g == "1,23,45,678"
    assert got[0].w == "One Crore Twenty Three Lakh Forty Five Thousand Six Hundred Seventy Eight Only."
    assert got[1].w == "Zero Only." and got[2].w is None and got[3].w is None
    assert got[4].w == "Fifteen Hundred Crore One Only."
