"""Stock fold against a plain-Python replay, plus the hand-worked cases."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom.operators import inventory as ops

WS = " \t\n\r\x0b\x0c\xa0"


def r(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def replay(items: list[dict], moves: list[dict]) -> tuple[dict, dict]:
    """Brute-force fold, one movement at a time, in plain decimals."""
    state = {
        i["item_code"]: [i["current_qty"] or Decimal(0), i["current_value"] or Decimal(0), i["last_rate"] or Decimal(0)]
        for i in items
    }
    seen_refs: set = set()
    ledger = {}
    for m in sorted(moves, key=lambda m: m["seq"]):
        kind, q = m["kind"], m["qty"] or Decimal(0)
        if kind in ("bill", "receipt"):
            code = (m["item_code"] or "").strip(WS)
            ref = m["ref_id"]
            first_time = True
            if kind == "receipt" and ref is not None and ref.strip(WS) != "":
                first_time = ref not in seen_refs
                seen_refs.add(ref)
            if code == "" or (kind == "bill" and q == 0) or (kind == "receipt" and q <= 0) or not first_time:
                continue
            p = m["rate"] or Decimal(0)
            st = state.setdefault(code, [Decimal(0), Decimal(0), Decimal(0)])
            st[0] += q
            st[1] += r(q * p, 2)
            st[2] = r(st[1] / st[0], 4 if kind == "bill" else 8) if st[0] > 0 else p
            ledger[m["seq"]] = (code, q, Decimal(0), st[0], st[1], st[2])
        elif kind in ("adjustment", "issue"):
            code = m["item_code"]
            if code not in state:
                continue
            st = state[code]
            if kind == "adjustment":
                p = m["rate"] if m["rate"] is not None else st[2]
                inward = m["txn_type"] in ("Receipt", "GRN", "Opening", "Return")
                v = r(q * p, 2)
                st[0] += q if inward else -q
                st[1] = max(Decimal(0), st[1] + v if inward else st[1] - v)
                st[2] = r(st[1] / st[0], 8) if st[0] > 0 else p
                ledger[m["seq"]] = (code, q if inward else Decimal(0), Decimal(0) if inward else q, st[0], st[1], st[2])
            else:
                take = min(q, st[0])
                if take <= 0:
                    continue
                v = r(take * st[2], 2)
                st[0] -= take
                st[1] = max(Decimal(0), st[1] - v)
                ledger[m["seq"]] = (code, Decimal(0), take, st[0], st[1], st[2])
    return ledger, state


@pytest.fixture(scope="module")
def replayed(sf001):
    items = pq.read_table(f"{sf001}/stock_items.parquet").to_pylist()
    moves = pq.read_table(f"{sf001}/stock_moves.parquet").to_pylist()
    return replay(items, moves)


ITEMS = "item_code string, item_name string, category string, current_qty decimal(18,4), current_value decimal(18,2), last_rate decimal(22,8), is_active boolean, reorder_qty decimal(18,4)"
MOVES = "seq long, kind string, item_code string, txn_type string, txn_date date, qty decimal(18,4), rate decimal(22,8), ref_id string, indent_no string"


def test_receive_issue_and_overdraw(spark):
    d = Decimal
    items = spark.createDataFrame([], ITEMS)
    moves = spark.createDataFrame(
        [
            (1, "receipt", "X", "GRN", None, d("10"), d("100"), "G1", None),
            (2, "receipt", "X", "GRN", None, d("10"), d("200"), "G2", None),
            (3, "issue", "X", "Issue", None, d("5"), None, "", "I1"),
            (4, "issue", "X", "Issue", None, d("20"), None, "", "I1"),
            (5, "receipt", "X", "GRN", None, d("10"), d("300"), "G1", None),  # replay of G1: ignored
        ],
        MOVES,
    )
    got = [(r.balance_qty, r.balance_value, r.qty_out) for r in ops.stock_ledger(items, moves).orderBy("seq").collect()]
    assert got == [(d("10"), d("1000"), 0), (d("20"), d("3000"), 0), (d("15"), d("2250"), d("5")), (d("0"), d("0"), d("15"))]


def test_adjustment_can_go_negative(spark):
    d = Decimal
    items = spark.createDataFrame([("X", "x", "c", d("10"), d("1000"), d("100"), True, d("0"))], ITEMS)
    moves = spark.createDataFrame([(1, "adjustment", "X", "Damage", None, d("15"), None, "", None)], MOVES)
    row = ops.stock_ledger(items, moves).collect()[0]
    assert (row.balance_qty, row.balance_value, row.balance_rate) == (d("-5"), d("0"), d("100"))


def test_new_item_from_receipt(spark):
    d = Decimal
    items = spark.createDataFrame([], ITEMS)
    moves = spark.createDataFrame([(1, "receipt", " NEW ", "GRN", None, d("100"), d("500"), "G1", None)], MOVES)
    pos = ops.stock_positions(items, moves).collect()[0]
    assert (pos.item_code, pos.closing_qty, pos.closing_value, pos.closing_rate, pos.created) == ("NEW", d("100"), d("50000"), d("500"), True)


def test_two_runs_equal_one(spark, sf001):
    """Folding the second half from the first half's closing equals one fold of everything."""
    items = spark.read.parquet(f"{sf001}/stock_items.parquet")
    moves = spark.read.parquet(f"{sf001}/stock_moves.parquet")
    cut = moves.approxQuantile("seq", [0.5], 0.0)[0]
    first, second = moves.filter(moves.seq <= cut), moves.filter(moves.seq > cut)
    # receipts applied by the first run count as replays in the second
    seen = first.filter(first.kind == "receipt").select("ref_id")
    middle = ops.stock_positions(items, first)
    both = ops.stock_positions(ops.closing_as_opening(middle), second, seen_receipts=seen)
    whole = ops.stock_positions(items, moves)
    key = ["item_code", "closing_qty", "closing_value", "closing_rate"]
    assert sorted(map(tuple, both.select(*key).collect())) == sorted(map(tuple, whole.select(*key).collect()))


def test_reports_from_one_published_fold(spark, sf001):
    """Reports built on a fold computed once equal those that fold on their own."""
    items = spark.read.parquet(f"{sf001}/stock_items.parquet")
    moves = spark.read.parquet(f"{sf001}/stock_moves.parquet")
    folded = ops.stock_fold(items, moves).checkpoint(eager=True)
    for own, shared in (
        (ops.stock_valuation_close(items, moves), ops.stock_valuation_close(items, moves, folded=folded)),
        (ops.stock_card(items, moves), ops.stock_card(items, moves, folded=folded)),
    ):
        assert sorted(map(tuple, own.collect()), key=repr) == sorted(map(tuple, shared.collect()), key=repr)
