"""Perpetual moving-average stock valuation and the registers built on it.

State per item is quantity Q, value V and average rate R. Four movement kinds
change it, in arrival order (``seq``):

* bill line / synced receipt: Q += q, V += r2(q x p), R = V/Q (bills to 4
  places, receipts to 8) when Q > 0, else p; unknown items are created.
* adjustment: p = given rate or R; inward for Receipt, GRN, Opening, Return,
  outward otherwise; V never goes below 0; R = V/Q when Q > 0, else p.
* issue: q = min(asked, Q), skipped when not positive; V -= r2(q x R),
  never below 0; R unchanged.

Everything that does not depend on the running state (trimming codes,
dropping blank codes, zero quantities and replayed receipts) is decided in
Spark before the fold. The fold itself is sequential per item by nature: an
issue's value depends on the average left by every earlier movement. It runs
as one streaming pass per partition (hash-partitioned by item, sorted by
``seq``) over Arrow batches, carrying only the current item's state, so a
very busy item streams through its task without ever being held in memory.
Arithmetic is exact: quantities, values and rates travel as scaled integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, PCT, QTY, RATE, nz, round2
from ledgerloom.functions.text import is_blank, strip
from ledgerloom.operators.running import running_totals
from ledgerloom.session import new_work_dir

INWARD_ADJUSTMENTS = ("Receipt", "GRN", "Opening", "Return")

Q_SCALE, V_SCALE, R_SCALE = 10**4, 10**2, 10**8

# The fold returns quantities, values and rates as scaled integers (x 10^4,
# x 10^2, x 10^8); they become decimals on the JVM side, exactly.
FOLD_OUTPUT = (
    "record string, seq long, item_code string, kind string, txn_date date, indent_no string, "
    "qty_in long, qty_out long, rate long, value_in long, value_out long, balance_qty long, "
    "balance_value long, balance_rate long, reason string, applied long, created boolean"
)
_FOLD_INT = {"seq", "qty_in", "qty_out", "rate", "value_in", "value_out", "balance_qty", "balance_value", "balance_rate", "applied"}
_FOLD_SCALE = {
    "qty_in": (4, QTY), "qty_out": (4, QTY), "balance_qty": (4, QTY),
    "value_in": (2, MONEY), "value_out": (2, MONEY), "balance_value": (2, MONEY),
    "rate": (8, RATE), "balance_rate": (8, RATE),
}


def _scaled(c: Column, scale: int) -> Column:
    return (c * scale).cast("long")


def _rdiv(n: int, d: int) -> int:
    """n / d rounded half away from zero (d > 0)."""
    if n < 0:
        return -((-n * 2 + d) // (2 * d))
    return (n * 2 + d) // (2 * d)


def prepare_movements(
    opening: DataFrame, moves: DataFrame, seen_receipts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split movements into fold input and rows rejected before the fold.

    Returns (fold_input, rejected). Fold input carries one opening row per
    catalogue item followed by that item's applicable movements.
    ``seen_receipts`` (a ``ref_id`` column) lists receipts already applied by
    an earlier run; they count as replays here.
    """
    kind = F.col("kind")
    goods = kind.isin("bill", "receipt")
    code = F.when(goods, strip(F.col("item_code"))).otherwise(F.col("item_code"))
    m = moves.select(
        "seq", "kind", "txn_type", "txn_date", "qty", "rate", "ref_id", "indent_no",
        code.alias("code"),
    )
    receipts = m.filter((F.col("kind") == "receipt") & ~is_blank(F.col("ref_id")))
    firsts = receipts.select("ref_id", "seq")
    if seen_receipts is not None:
        firsts = firsts.unionByName(
            seen_receipts.filter(~is_blank(F.col("ref_id"))).select(
                "ref_id", F.lit(-(2**63)).cast("long").alias("seq")
            )
        )
    first = firsts.groupBy("ref_id").agg(F.min("seq").alias("_first_seq"))
    # Only receipts with an id can be replays; all other movements stay out of the join.
    named = (F.col("kind") == "receipt") & ~is_blank(F.col("ref_id"))
    others = m.filter(~F.coalesce(named, F.lit(False))).withColumn("_first_seq", F.lit(None).cast("long"))
    m = m.filter(named).join(first, "ref_id", "left").unionByName(others)
    q = nz(F.col("qty"))
    reason = (
        F.when(~kind.isin("bill", "receipt", "adjustment", "issue"), F.lit("unknown_kind"))
        .when(goods & is_blank(F.col("code")), F.lit("blank_code"))
        .when((kind == "bill") & (q == 0), F.lit("zero_quantity"))
        .when((kind == "receipt") & (q <= 0), F.lit("zero_quantity"))
        .when((kind == "receipt") & (F.col("seq") > F.col("_first_seq")), F.lit("replayed_receipt"))
    )
    m = m.withColumn("reason", reason)
    rejected = m.filter(F.col("reason").isNotNull()).select(
        "seq", F.col("code").alias("item_code"), "kind", "reason"
    )
    applicable = m.filter(F.col("reason").isNull()).select(
        F.col("code"),
        F.lit(1).alias("_o"),
        "seq",
        "kind",
        ((kind != "adjustment") | F.col("txn_type").isin(*INWARD_ADJUSTMENTS)).alias("inward"),
        _scaled(q, Q_SCALE).alias("q"),
        F.col("rate").isNotNull().alias("has_p"),
        _scaled(nz(F.col("rate")), R_SCALE).alias("p"),
        F.lit(0).cast("long").alias("v0"),
        "txn_date",
        "indent_no",
    )
    open_rows = opening.select(
        F.col("item_code").alias("code"),
        F.lit(0).alias("_o"),
        F.lit(-1).cast("long").alias("seq"),
        F.lit("open").alias("kind"),
        F.lit(True).alias("inward"),
        _scaled(nz(F.col("current_qty")), Q_SCALE).alias("q"),
        F.lit(True).alias("has_p"),
        _scaled(nz(F.col("last_rate")), R_SCALE).alias("p"),
        _scaled(nz(F.col("current_value")), V_SCALE).alias("v0"),
        F.lit(None).cast("date").alias("txn_date"),
        F.lit(None).cast("string").alias("indent_no"),
    )
    return open_rows.unionByName(applicable), rejected


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply movements per item in order; rows arrive sorted by (code, _o, seq).

    All amounts are Python integers (quantities x 10^4, values x 10^2, rates
    x 10^8), so every step is exact; rounding is half away from zero.
    """
    cur = None
    Q = V = R = 0
    exists = created = False
    applied = 0
    out: list[tuple] = []
    cents = 10**10  # quantity x rate carries 10^12; values keep 10^2

    def close() -> None:
        if cur is not None and exists:
            out.append(("close", 0, cur, None, None, None, 0, 0, 0, 0, 0, Q, V, R, None, applied, created))

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("code", "seq", "kind", "inward", "q", "has_p", "p", "v0", "txn_date", "indent_no")]
        for code, seq, kind, inward, q, has_p, p, v0, txn_date, indent_no in zip(*cols):
            if code != cur:
                close()
                cur, Q, V, R, exists, created, applied = code, 0, 0, 0, False, False, 0
            if kind == "issue":
                if not exists:
                    out.append(("skip", seq, code, kind, None, None, 0, 0, 0, 0, 0, 0, 0, 0, "absent_item", 0, False))
                    continue
                take = q if q < Q else Q
                if take <= 0:
                    out.append(("skip", seq, code, kind, None, None, 0, 0, 0, 0, 0, 0, 0, 0, "no_stock", 0, False))
                    continue
                n = take * R
                value = (2 * n + cents) // (2 * cents) if n >= 0 else -((-2 * n + cents) // (2 * cents))
                Q -= take
                V = V - value if V > value else 0
                applied += 1
                out.append(("ledger", seq, code, kind, txn_date, indent_no, 0, take, R, 0, value, Q, V, R, None, 0, False))
            elif kind == "bill" or kind == "receipt":
                if not exists:
                    exists = created = True
                n = q * p
                value = (2 * n + cents) // (2 * cents) if n >= 0 else -((-2 * n + cents) // (2 * cents))
                Q += q
                V += value
                if Q > 0:
                    R = _rdiv(V * 10**6, Q) * 10**4 if kind == "bill" else _rdiv(V * cents, Q)
                else:
                    R = p
                applied += 1
                out.append(("ledger", seq, code, kind, txn_date, indent_no, q, 0, p, value, 0, Q, V, R, None, 0, False))
            elif kind == "open":
                Q, V, R, exists = q, v0, p, True
            elif not exists:
                out.append(("skip", seq, code, kind, None, None, 0, 0, 0, 0, 0, 0, 0, 0, "absent_item", 0, False))
            else:  # adjustment
                rate = p if has_p else R
                n = q * rate
                value = (2 * n + cents) // (2 * cents) if n >= 0 else -((-2 * n + cents) // (2 * cents))
                if inward:
                    Q += q
                    V = V + value if V + value > 0 else 0
                    row = (q, 0, value, 0)
                else:
                    Q -= q
                    V = V - value if V - value > 0 else 0
                    row = (0, q, 0, value)
                R = _rdiv(V * cents, Q) if Q > 0 else rate
                applied += 1
                out.append(("ledger", seq, code, kind, txn_date, indent_no, row[0], row[1], rate, row[2], row[3],
                            Q, V, R, None, 0, False))
        if out:
            yield _frame(out)
            out = []
    close()
    if out:
        yield _frame(out)


_FOLD_COLUMNS = [f.split(" ")[0] for f in FOLD_OUTPUT.split(", ")]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    """Rows to a frame; integer columns are plain int64 (fields that do not apply are 0)."""
    cols = list(zip(*rows))
    return pd.DataFrame(
        {
            name: np.array(values, dtype=np.int64) if name in _FOLD_INT else list(values)
            for name, values in zip(_FOLD_COLUMNS, cols)
        }
    )


# Which record types carry each field; elsewhere the field is NULL.
_FIELD_RECORDS = {
    "seq": ("ledger", "skip"),
    "qty_in": ("ledger",), "qty_out": ("ledger",), "rate": ("ledger",),
    "value_in": ("ledger",), "value_out": ("ledger",),
    "balance_qty": ("ledger", "close"), "balance_value": ("ledger", "close"), "balance_rate": ("ledger", "close"),
    "applied": ("close",), "created": ("close",),
}


def _field(c: str) -> Column:
    value = _unscale(c) if c in _FOLD_SCALE else F.col(c)
    if c in _FIELD_RECORDS:
        value = F.when(F.col("record").isin(*_FIELD_RECORDS[c]), value)
    return value.alias(c)


def _unscale(c: str) -> Column:
    places, dtype = _FOLD_SCALE[c]
    return (F.col(c).cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-places))).cast(dtype)


def busy_items(moves: DataFrame, n: int) -> list[str]:
    """Item codes holding more than half a partition's fair share of movements.

    Counting reads only the kind and code columns; at most n candidates (the
    busiest) reach the driver, so what is collected is bounded by the
    partition count, never by the data.
    """
    kind = F.col("kind")
    code = F.when(kind.isin("bill", "receipt"), strip(F.col("item_code"))).otherwise(F.col("item_code"))
    counts = moves.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.orderBy(F.col("_rows").desc(), F.col("code")).limit(n).collect()
    total = sum(r["_rows"] for r in top) if len(top) < n else moves.count()
    return [r["code"] for r in top if r["_rows"] * 2 * n > total][: n // 2]


def isolate_busy_items(rows: DataFrame, n: int, busy: list[str]) -> DataFrame:
    """Partition fold input by item, giving each busy item a partition of its own.

    Busy items go to partitions 0..b-1, every other item is hashed over the
    remaining partitions, so ordinary items never queue behind a busy one.
    Placement goes through Spark's own partitioning hash with a small slot
    table (one value per partition), so it is exact and deterministic.
    """
    if n < 4 or not busy:
        return rows.repartition(n, "code")
    spark = rows.sparkSession
    b = len(busy)
    ranked = spark.createDataFrame([(c, i) for i, c in enumerate(busy)], "code string, _idx int")
    # For every partition p, one long value that Spark's hash partitioning sends to p.
    slots = (
        spark.range(0, n * 64)
        .select(F.col("id").alias("_slot"), F.pmod(F.hash(F.col("id")), F.lit(n)).alias("_part"))
        .groupBy("_part")
        .agg(F.min("_slot").alias("_slot"))
    )
    light = F.lit(b) + F.pmod(F.hash(F.col("code")), F.lit(n - b))
    placed = rows.join(F.broadcast(ranked), "code", "left").withColumn("_part", F.coalesce(F.col("_idx"), light))
    return placed.join(F.broadcast(slots), "_part").repartition(n, "_slot").drop("_idx", "_part", "_slot")


def stock_fold(
    opening: DataFrame, moves: DataFrame, partitions: int | None = None, seen_receipts: DataFrame | None = None
) -> DataFrame:
    """Ledger rows, in-fold skips and closing balances in one DataFrame.

    ``record`` is 'ledger', 'skip' or 'close'; rows rejected before the fold
    are added as 'skip' rows with their reason.
    """
    spark = moves.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fold_input, rejected = prepare_movements(opening, moves, seen_receipts)
    ordered = isolate_busy_items(fold_input, n, busy_items(moves, n)).sortWithinPartitions("code", "_o", "seq")
    folded = ordered.mapInPandas(_fold, FOLD_OUTPUT).select(*[_field(c) for c in _FOLD_COLUMNS])
    pre = rejected.select(
        F.lit("skip").alias("record"), "seq", "item_code", "kind",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("txn_date", "date"), ("indent_no", "string"), ("qty_in", QTY.simpleString()),
            ("qty_out", QTY.simpleString()), ("rate", RATE.simpleString()), ("value_in", MONEY.simpleString()),
            ("value_out", MONEY.simpleString()), ("balance_qty", QTY.simpleString()),
            ("balance_value", MONEY.simpleString()), ("balance_rate", RATE.simpleString()))],
        "reason",
        F.lit(None).cast("long").alias("applied"),
        F.lit(None).cast("boolean").alias("created"),
    )
    return folded.unionByName(pre)


LEDGER_COLUMNS = [
    "seq", "item_code", "qty_in", "qty_out", "rate", "value_in", "value_out",
    "balance_qty", "balance_value", "balance_rate",
]


def ledger_rows(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("record") == "ledger")


def stock_ledger(opening: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per applied movement with the balances after it."""
    return ledger_rows(stock_fold(opening, moves)).select(*LEDGER_COLUMNS)


def stock_positions(
    opening: DataFrame, moves: DataFrame, seen_receipts: DataFrame | None = None, folded: DataFrame | None = None
) -> DataFrame:
    """Closing quantity, value and rate of every catalogue or created item."""
    if folded is None:
        folded = stock_fold(opening, moves, seen_receipts=seen_receipts)
    c = folded.filter(F.col("record") == "close")
    return c.select(
        "item_code",
        F.col("balance_qty").alias("closing_qty"),
        F.col("balance_value").alias("closing_value"),
        F.col("balance_rate").alias("closing_rate"),
        "applied",
        "created",
    )


def closing_as_opening(positions: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Closing positions shaped as the opening of the next fold.

    Folding new movements from the previous closing gives the same balances
    as folding the whole history, so a daily run folds only that day's
    movements, however long an item's history has grown. Catalogue columns
    (name, category, reorder level...) are kept when a catalogue is given.
    """
    opening = positions.select(
        "item_code",
        F.col("closing_qty").alias("current_qty"),
        F.col("closing_value").alias("current_value"),
        F.col("closing_rate").alias("last_rate"),
    )
    if catalogue is None:
        return opening
    rest = [c for c in catalogue.columns if c not in ("current_qty", "current_value", "last_rate")]
    return opening.join(catalogue.select(*rest), "item_code", "left")


def stock_card(opening: DataFrame, moves: DataFrame, k: int = 100, folded: DataFrame | None = None) -> DataFrame:
    """The latest k ledger movements per item by movement date, with the item record.

    Top-k per item is a window with a row-number limit, which Spark trims
    per partition before the shuffle, so a busy item sends only k rows.
    ``folded`` may pass an already computed :func:`stock_fold` of the same input.
    """
    led = ledger_rows(stock_fold(opening, moves) if folded is None else folded)
    w = Window.partitionBy("item_code").orderBy(F.col("txn_date").desc_nulls_last(), F.col("seq").desc())
    top = led.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    items = opening.select("item_code", "item_name", "category")
    return top.join(items, "item_code", "left").select(
        "item_code", F.col("position").cast("int").alias("position"), "seq", "txn_date",
        "qty_in", "qty_out", "balance_qty", "balance_value", "item_name", "category",
    )


def indent_issues(
    opening: DataFrame, moves: DataFrame, indent_log: DataFrame, folded: DataFrame | None = None
) -> DataFrame:
    """Quantity and value issued per (indent, item), with the quantity requested."""
    led = ledger_rows(stock_fold(opening, moves) if folded is None else folded).filter(F.col("kind") == "issue")
    issued = led.groupBy("indent_no", "item_code").agg(
        F.sum("qty_out").cast(QTY).alias("qty_issued"),
        F.sum("value_out").cast(MONEY).alias("value_issued"),
        F.count(F.lit(1)).alias("issues"),
    )
    asked = (
        indent_log.filter(F.col("action") == "raise")
        .select("indent_no", F.explode("items").alias("i"))
        .groupBy("indent_no", F.col("i.item_code").alias("item_code"))
        .agg(F.sum("i.qty").alias("requested"))
    )
    return issued.join(asked, ["indent_no", "item_code"], "left").select(
        "indent_no", "item_code", "qty_issued", "value_issued", "issues", "requested"
    )


def stock_valuation_close(opening: DataFrame, moves: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """Per category: items, closing value, negative items, items at reorder level."""
    pos = stock_positions(opening, moves, folded=folded)
    cat = opening.select("item_code", "category", "is_active", "reorder_qty")
    j = pos.join(cat, "item_code", "left")
    below = (
        (F.col("is_active") == F.lit(True))
        & (F.col("reorder_qty") > 0)
        & (F.col("closing_qty") <= F.col("reorder_qty"))
    )
    return j.groupBy(F.coalesce(F.col("category"), F.lit("")).alias("category")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("closing_value").cast(MONEY).alias("closing_value"),
        F.count_if(F.col("closing_qty") < 0).alias("negative_items"),
        F.count_if(F.coalesce(below, F.lit(False))).alias("below_reorder"),
    )


def reorder_alerts(stock: DataFrame) -> DataFrame:
    """Active items at or below their reorder level, most depleted first."""
    from ledgerloom.operators.positions import with_position

    s = stock.filter(
        (F.col("is_active") == F.lit(True))
        & (F.col("reorder_qty") > 0)
        & (F.col("current_qty") <= F.col("reorder_qty"))
    ).withColumn("ratio", F.col("current_qty").cast("double") / F.col("reorder_qty").cast("double"))
    ranked = with_position(s, [F.col("ratio").asc(), F.col("item_code").asc()])
    return ranked.select("item_code", "item_name", "current_qty", "reorder_qty", "ratio", "position")


def goods_lines(bills: DataFrame, lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines of goods bills that move stock: those with an item code and a quantity."""
    po_bills = bills.filter(F.col("tracker_type") == "po").select("sl", F.col("sl").try_cast("decimal(38,0)").alias("_n"))
    return (
        lines.join(po_bills, "sl")
        .filter(~is_blank(F.col("item_code")) & (nz(F.col("quantity")) != 0))
        .select(
            "id", "sl", "_n", strip(F.col("item_code")).alias("item_code"),
            nz(F.col("quantity")).alias("q"), nz(F.col("rate")).alias("rate"),
            round2(nz(F.col("quantity")) * nz(F.col("rate"))).alias("value_in"),
            *extra,
        )
    )


def refresh_catalogue(bills: DataFrame, lines: DataFrame, stock: DataFrame) -> DataFrame:
    """The stock catalogue after goods bills are posted, with ``action``: created, updated or kept.

    Name, category, unit and tax rate are those of the latest line that gives
    them, else the stored ones. Receipts only add, so closing balances are
    sums per item; partial aggregation absorbs a busy item.
    """
    posted = goods_lines(bills, lines, ("item_name", "category", "unit", "gst_pct"))

    def latest(value: Column, given: Column, name: str) -> Column:
        return F.max(F.when(given, F.struct("_n", "id", value.alias("v"))))["v"].alias(name)

    name = strip(F.col("item_name"))
    per_item = posted.groupBy(F.col("item_code").alias("_code")).agg(
        F.sum("q").alias("_q"), F.sum("value_in").alias("_v"),
        latest(F.col("rate"), F.lit(True), "_rate"),
        latest(name, name != "", "_name"),
        latest(F.col("category"), F.col("category") != "", "_category"),
        latest(F.col("unit"), F.col("unit") != "", "_unit"),
        latest(F.col("gst_pct"), F.col("gst_pct") != 0, "_gst"),
    )
    j = stock.join(per_item, F.col("item_code") == F.col("_code"), "full")
    moved = F.col("_code").isNotNull()
    q = (nz(F.col("current_qty")) + F.col("_q")).cast(QTY)
    v = (nz(F.col("current_value")) + F.col("_v")).cast(MONEY)
    rate = F.when(q > 0, F.round(v / q, 4)).otherwise(F.col("_rate")).cast(RATE)
    stored_name = F.when(F.col("item_name") != "", F.col("item_name"))
    columns = {
        "item_name": F.coalesce("_name", stored_name, "_code"),
        "category": F.coalesce("_category", "category", F.lit("")),
        "unit": F.coalesce("_unit", "unit", F.lit("")),
        "gst_pct": F.coalesce("_gst", "gst_pct", F.lit(0)).cast(PCT),
        "current_qty": q,
        "current_value": v,
        "last_rate": rate,
    }
    return j.select(
        F.coalesce("item_code", "_code").alias("item_code"),
        *[F.when(moved, new).otherwise(F.col(c)).alias(c) for c, new in columns.items()],
        F.when(F.col("item_code").isNull(), F.lit("created")).when(moved, F.lit("updated")).otherwise(F.lit("kept")).alias("action"),
    )


def bill_receipt_costing(
    bills: DataFrame, lines: DataFrame, stock: DataFrame, serials_per_chunk: int = 100_000
) -> DataFrame:
    """Post goods-bill lines to stock with running quantity, value and average.

    Only receipts, so balances are running sums: computed exactly in
    parallel with chunked running totals, however busy an item is.
    """
    # Written once, since the chunks' totals and the running sums each read the lines and would join them again.
    out = new_work_dir(lines.sparkSession, "goods-lines")
    goods_lines(bills, lines).write.parquet(out)
    start = stock.select("item_code", F.col("current_qty").alias("q0"), F.col("current_value").alias("v0"))
    j = running_totals(
        lines.sparkSession.read.parquet(out),
        "item_code",
        F.floor(F.col("_n") / serials_per_chunk),
        [F.col("_n"), F.col("id")],
        {"run_q": F.col("q"), "run_v": F.col("value_in")},
        start,
    )
    bq = (nz(F.col("q0")) + F.col("run_q")).cast(QTY)
    bv = (nz(F.col("v0")) + F.col("run_v")).cast(MONEY)
    return j.select(
        "id", "sl", "item_code", "value_in",
        bq.alias("balance_qty"), bv.alias("balance_value"),
        F.when(bq > 0, F.round(bv / bq, 4)).otherwise(F.col("rate")).cast(RATE).alias("avg_rate"),
    )


def receipt_ledger(movements: DataFrame, stock: DataFrame, seqs_per_chunk: int = 1_000_000) -> DataFrame:
    """Running balances of feed receipts per item, in seq order, from the catalogue.

    Only receipts move these balances, so they are running sums, computed in
    parallel chunks however busy an item is. ``movements`` comes from the
    receipt feed: (source_id, seq, item_code, txn_date, qty, rate, value).
    """
    m = movements.select(
        "source_id", "seq", "item_code", "txn_date", "rate",
        F.col("qty").cast(QTY).alias("qty"), F.col("value").cast(MONEY).alias("value"),
    )
    start = stock.select("item_code", F.col("current_qty").alias("_q0"), F.col("current_value").alias("_v0"))
    j = running_totals(
        m, "item_code", F.floor(F.col("seq") / seqs_per_chunk), [F.col("seq")],
        {"_rq": F.col("qty"), "_rv": F.col("value")}, start,
    )
    bq = (nz(F.col("_q0")) + F.col("_rq")).cast(QTY)
    bv = (nz(F.col("_v0")) + F.col("_rv")).cast(MONEY)
    return j.select(
        "source_id", "seq", "item_code", "txn_date", "qty", "value",
        bq.alias("balance_qty"), bv.alias("balance_value"),
        F.when(bq > 0, F.round(bv / bq, 8)).otherwise(F.col("rate")).cast(RATE).alias("balance_rate"),
    )


def stock_movement_rejects(opening: DataFrame, moves: DataFrame) -> DataFrame:
    """Every movement the fold did not apply, with the reason."""
    skipped = stock_fold(opening, moves).filter(F.col("record") == "skip")
    return skipped.select("seq", "item_code", "kind", "reason")
