"""Indent, tracker, master-data and text jobs against their reference SQL."""

from __future__ import annotations

import pytest

from ledgerloom.operators import indents as operators
from ledgerloom.plans import indents, text


def test_fulfilment_balances(spark):
    """One indent: a line approved and partly issued, an issue never approved, an item without a code."""
    approvals = spark.createDataFrame(
        [("I1", "A", 10.0, 8.0), ("I1", None, 3.0, 0.0), ("I1", None, 1.0, 1.0)],
        "indent_no string, item_code string, requested_qty double, approved_qty double",
    )
    issues = spark.createDataFrame(
        [("I1", "A", 5), ("I1", "B", 2), ("", "A", 9), (None, "A", 9)], "indent_no string, item_code string, qty_issued int"
    )
    state = spark.createDataFrame([("I1", "PO Raised", "P1")], "indent_no string, status string, po_number string")
    rows = operators.fulfilment(approvals, issues, state).collect()
    got = {r.item_code: tuple(int(x) for x in r[2:7]) for r in rows}
    assert got == {"A": (10, 8, 5, 3, 0), "B": (0, 0, 2, 0, 2), None: (4, 1, 0, 1, 0)}
    assert {(r.status, r.po_number) for r in rows} == {("PO Raised", "P1")}


def test_fulfilment_conserves_quantity(spark, sf0001):
    rows = indents.requisition_fulfilment(spark, sf0001).collect()
    assert sum(r.approved + r.unapproved_issue for r in rows) == sum(r.issued + r.to_issue for r in rows)
    assert sum(r.issued for r in rows) > 0
