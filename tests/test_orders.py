"""Order roll-ups against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerloom.operators import orders as ops
from ledgerloom.plans import orders as plans
from tests.oracle import assert_same

CASES = [
    (plans.three_way_match, plans.THREE_WAY_MATCH_SQL),
    (plans.match_exceptions, plans.MATCH_EXCEPTIONS_SQL),
    (plans.po_utilisation, plans.PO_UTILISATION_SQL),
    (plans.po_detail, plans.PO_DETAIL_SQL),
    (plans.deletion_blockers, plans.DELETION_BLOCKERS_SQL),
    (plans.vendor_enrichment, plans.VENDOR_ENRICHMENT_SQL),
    (plans.project_dashboard, plans.PROJECT_DASHBOARD_SQL),
    (plans.duplicate_receipts, plans.DUPLICATE_RECEIPTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ORDER_SCHEMA = "po_number string, vendor string, po_value decimal(18,2), project_id long, amendment_count int, tracker_type string"
BILL_SCHEMA = "sl string, po_number string, total_amount decimal(18,2), is_deleted boolean, project_id long"
GRN_SCHEMA = "id long, po_number string, grn_value decimal(18,2), grn_date date"


def _frames(spark, orders, bills, grns):
    return (
        spark.createDataFrame(orders, ORDER_SCHEMA),
        spark.createDataFrame(bills, BILL_SCHEMA),
        spark.createDataFrame(grns, GRN_SCHEMA),
    )


def test_grades_at_the_tolerance_edges(spark):
    d = Decimal
    orders = [(f"P{i}", "V", d("1000"), 1, 0, "po") for i in range(3)] + [("Z", "V", d("0"), 1, 0, "po")]
    bills = [
        ("1", "P0", d("1020"), False, 1),
        ("2", "P1", d("1050"), False, 1),
        ("3", "P2", d("1050.01"), False, 1),
        ("4", "Z", d("500"), False, 1),
        ("5", "P0", d("999"), True, 1),  # deleted: never counts
        ("6", "NOPE", d("5"), False, 1),  # names no order: no row
    ]
    grns = [(i, f"P{i}", d("1000"), None) for i in range(3)]
    o, b, g = _frames(spark, orders, bills, grns)
    got = {r.po_number: r for r in ops.three_way_match(o, b, g, 2).collect()}
    assert [got[p].inv_vs_po for p in ("P0", "P1", "P2")] == ["pass", "warn", "fail"]
    assert got["Z"].inv_vs_po == "pass" and got["Z"].inv_vs_po_pct == 0.0
    assert set(got) == {"P0", "P1", "P2", "Z"}


def test_no_receipts_fails_overall(spark):
    d = Decimal
    o, b, g = _frames(spark, [("P", "V", d("1000"), 1, 0, "po")], [("1", "P", d("1000"), False, 1)], [])
    r = ops.three_way_match(o, b, g, 2).collect()[0]
    assert (r.inv_vs_po, r.inv_vs_grn, r.grn_vs_po, r.overall) == ("pass", "pass", "fail", "fail")


def test_utilisation_ignores_deleted_bills(spark):
    d = Decimal
    o, b, _ = _frames(
        spark,
        [("P", "V", d("1000"), 1, 0, "po")],
        [("1", "P", d("300"), False, 1), ("2", "P", d("200"), False, 1), ("3", "P", d("100"), True, 1)],
        [],
    )
    u = spark.createDataFrame([], "sl string, certified_net decimal(18,2)")
    r = ops.po_utilisation(o, b, u).collect()[0]
    assert (r.billed_to_date, r.invoice_count, r.balance_uncommitted, r.utilisation_pct) == (
        d("500.00"), 2, d("500.00"), d("50.0"))
