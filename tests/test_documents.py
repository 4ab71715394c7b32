"""Print records and nested bills against plain-Python versions over the whole tables."""

from __future__ import annotations

from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from ledgerloom.plans import bills, text, trackers

ONES = ["", "One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight", "Nine", "Ten", "Eleven", "Twelve",
        "Thirteen", "Fourteen", "Fifteen", "Sixteen", "Seventeen", "Eighteen", "Nineteen"]
TENS = ["", "", "Twenty", "Thirty", "Forty", "Fifty", "Sixty", "Seventy", "Eighty", "Ninety"]


def words(n: int):
    if n < 0 or n >= 2000 * 10**7:
        return None
    if n == 0:
        return "Zero Only."

    def small(x):
        if x < 20:
            return ONES[x]
        if x < 100:
            return TENS[x // 10] + (" " + ONES[x % 10] if x % 10 else "")
        return ONES[x // 100] + " Hundred" + (" " + small(x % 100) if x % 100 else "")

    parts = []
    for unit, label in ((10**7, " Crore"), (10**5, " Lakh"), (1000, " Thousand")):
        if n >= unit:
            parts.append(small(n // unit) + label)
            n %= unit
    if n:
        parts.append(small(n))
    return " ".join(parts) + " Only."


def grouped(n: int) -> str:
    s = str(abs(n))
    if len(s) > 3:
        head, tail = s[:-3], s[-3:]
        pairs = []
        while len(head) > 2:
            pairs.insert(0, head[-2:])
            head = head[:-2]
        s = ",".join([head] + pairs + [tail])
    return ("-" if n < 0 else "") + s


def r2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_po_print_records(spark, sf001):
    orders = pq.read_table(f"{sf001}/purchase_orders.parquet").to_pylist()
    got = {r.po_number: r for r in text.po_print_records(spark, sf001).collect()}
    assert len(got) == len(orders)
    for o in orders:
        a_sum = t_sum = Decimal(0)
        for line in o["lines"]:
            a = line["amount"] if line["amount"] else (line["quantity"] or 0) * (line["rate"] or 0)
            g = line["gst_amt"] if line["gst_amt"] else r2(Decimal(a) * (line["gst_pct"] or 0) / 100)
            a_sum += a
            t_sum += g
        subtotal, tax = r2(a_sum), r2(t_sum)
        total = int((subtotal + tax + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR))
        site = (o["site_code"] or "").strip()
        want = (
            "WORK ORDER" if o["tracker_type"] == "wo" else "PURCHASE ORDER",
            o["site_code"] if site else o["description"],
            subtotal, tax, total, grouped(total), words(total),
        )
        r = got[o["po_number"]]
        assert (r.title, r.project, r.subtotal, r.tax, r.grand_total, r.grouped, r.words) == want, o["po_number"]


def test_requisition_print_records(spark, sf001):
    rows = pq.read_table(f"{sf001}/material_trackers.parquet").to_pylist()
    got = {r.id: r for r in trackers.requisition_print_records(spark, sf001).collect()}
    live = [t for t in rows if t["is_deleted"] is False]
    assert set(got) == {t["id"] for t in live}
    for t in live:
        r = got[t["id"]]
        ordered = [x for _, x in sorted(enumerate(t["lines"]), key=lambda p: (p[1]["sl_no"], p[0]))]
        assert [x.sl_no for x in r.lines] == [x["sl_no"] for x in ordered]
        assert r.basic_sum == sum((x["basic_amt"] or 0 for x in t["lines"]), Decimal(0))
        assert r.total_sum == sum((x["total_amt"] or 0 for x in t["lines"]), Decimal(0))


def test_nest_lines(spark, sf001):
    lines = pq.read_table(f"{sf001}/bill_lines.parquet").to_pylist()
    by_bill: dict = {}
    for line in lines:
        by_bill.setdefault(line["sl"], []).append(line["id"])
    got = {r.sl: [x.id for x in r.lines] for r in bills.nest_lines(spark, sf001).collect()}
    sls = {b["sl"] for b in pq.read_table(f"{sf001}/bills.parquet").to_pylist()}
    assert set(got) == sls
    assert all(got[sl] == sorted(by_bill.get(sl, [])) for sl in sls)
