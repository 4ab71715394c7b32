"""Change-feed jobs against reference SQL, and the sync against a one-by-one replay."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st


def money(x) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


SPLIT = {"cgst_pct": "cgstPct", "cgst_amt": "cgstAmt", "sgst_pct": "sgstPct", "sgst_amt": "sgstAmt",
         "igst_pct": "igstPct", "igst_amt": "igstAmt"}


def replay_sync(bills: list[dict], events: list[dict], sites: list[dict], after: dict | None = None) -> dict:
    """Apply invoice events one at a time, as the tracker does on each push; ``after`` receives the next bills."""
    bills = {b["sl"]: dict(b) for b in bills}
    seen: set = set()
    out = {}

    def project(name):
        if name:
            hits = [s["id"] for s in sites if name.lower() in s["name"].lower() or name.lower() in s["code"].lower()]
            if hits:
                return min(hits)
        ho = [s["id"] for s in sites if s["code"] == "HO"]
        return min(ho) if ho else min([s["id"] for s in sites if s["is_active"]], default=0)

    for e in sorted(events, key=lambda e: e["seq"]):
        if e["kind"] != "invoice" or e["seq"] in seen:
            continue
        seen.add(e["seq"])
        d = e["invoice"]
        remarks = d["remarks"] or (
            f"[Sync {d['status'] or 'Pending'}] {d['material'] or ''}" + (f" | {d['notes']}" if d["notes"] else "")
        ).strip()
        basic = money(d["basicAmount"] or d["amount"] or 0)
        total = money(d["totalAmount"] or d["amount"] or 0)
        live = [b for b in bills.values() if not b["is_deleted"] and b["source_ref"] == d["id"]]
        if live:
            b = min(live, key=lambda b: int(b["sl"]))
            b["vendor"] = d["vendorName"] or b["vendor"]
            b["po_number"] = d["poNumber"] or d["poId"] or b["po_number"]
            b["inv_number"] = d["invNumber"] or d["id"]
            b["basic_amount"] = basic if basic > 0 else b["basic_amount"]
            b["total_amount"] = total if total > 0 else b["total_amount"]
            b["remarks"] = remarks
            b.update({c: money(d[f]) for c, f in SPLIT.items() if (d[f] or 0) > 0})
            out[d["id"]] = (b["sl"], out.get(d["id"], (None, "updated"))[1], b)
        else:
            sl = str(max(int(s) for s in bills) + 1)
            b = {"sl": sl, "vendor": d["vendorName"] or "Unknown", "po_number": d["poNumber"] or d["poId"] or "",
                 "inv_number": d["invNumber"] or d["id"], "basic_amount": basic, "total_amount": total,
                 "remarks": remarks, "project_id": project(d["projectName"]), "is_deleted": False, "source_ref": d["id"],
                 **{c: money(d[f] or 0) for c, f in SPLIT.items()}}
            bills[sl] = b
            out[d["id"]] = (sl, "inserted", b)
    if after is not None:
        after.update(bills)
    return {k: (sl, action, b["vendor"], b["po_number"], b["inv_number"], b["basic_amount"], b["total_amount"],
                b["remarks"], b["project_id"]) for k, (sl, action, b) in out.items()}


INVOICE_FIELDS = [
    "id", "poId", "poNumber", "grnId", "vendorName", "material", "amount", "basicAmount", "gstAmount",
    "totalAmount", "cgstPct", "cgstAmt", "sgstPct", "sgstAmt", "igstPct", "igstAmt", "invNumber", "invDate",
    "projectName", "status", "notes", "remarks", "trackerType", "createdAt",
]


def _event(seq, inv_id, vendor, po, amount, basic, status, notes, project):
    """A feed row; the invoices are made up for the test."""
    invoice = dict.fromkeys(INVOICE_FIELDS)
    invoice.update(id=inv_id, vendorName=vendor, poNumber=po, amount=amount, basicAmount=basic,
                   status=status, notes=notes, projectName=project, material="Cement", invNumber=None)
    return {"seq": seq, "event_time": None, "kind": "invoice", "source_id": inv_id, "invoice": invoice, "receipt": None}


feed_event = st.tuples(
    st.sampled_from(["INV-A", "INV-B", "INV-C"]),
    st.sampled_from([None, "", "Acme", "Bolt"]),
    st.sampled_from([None, "", "PO/1"]),
    st.sampled_from([None, 0.0, 100.0, 250.5]),
    st.sampled_from([None, 0.0, 80.0]),
    st.sampled_from([None, "Pending", "Paid"]),
    st.sampled_from([None, "", "late"]),
    st.sampled_from([None, "", "Tower", "zz"]),
)


def test_synced_invoices_do_not_read_the_feed_again(spark, sf0001):
    from ledgerloom.operators import sync as ops
    from ledgerloom.sources.tables import Tables

    t = Tables(spark, sf0001)
    synced = ops.invoice_sync(t.sync_events, t.bills, t.sites)
    assert not [f for f in synced.inputFiles() if "sync_events" in f]
