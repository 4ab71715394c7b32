"""Order-level roll-ups: three-way match, utilisation, detail and blockers.

Bills and receipts are aggregated per ``po_number`` *before* they meet the
orders, so a busy order (a head-office rate contract billed by every site)
is reduced map-side by partial aggregation and never multiplies rows in a
join. Every roll-up below shares that shape: one shuffle per child table on
``po_number`` and a join of one-row-per-order aggregates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, dec, nz, pct_of, zero

PASS, WARN, FAIL = "pass", "warn", "fail"


def live(bills: DataFrame) -> DataFrame:
    """Bills not soft-deleted (``is_deleted`` exactly false)."""
    return bills.filter(F.col("is_deleted") == F.lit(False))


def billed_by_order(bills: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Per order over live bills: billed total, invoice count, certified net.

    Bills of every project count; the order key is compared exactly.
    """
    b = live(bills).select("sl", "po_number", "total_amount")
    aggs = [
        F.sum(nz(F.col("total_amount"))).alias("billed"),
        F.count(F.lit(1)).alias("invoice_count"),
    ]
    if updates is not None:
        b = b.join(updates.select("sl", "certified_net"), "sl", "left")
        aggs.append(F.sum(nz(F.col("certified_net"))).alias("certified"))
    return b.groupBy("po_number").agg(*aggs)


def received_by_order(grns: DataFrame) -> DataFrame:
    """Per order: received value, receipt count and latest receipt date."""
    return grns.groupBy("po_number").agg(
        F.sum(nz(F.col("grn_value"))).alias("received"),
        F.count(F.lit(1)).alias("receipt_count"),
        F.max("grn_date").alias("last_receipt_date"),
    )


def order_rollup(
    orders: DataFrame,
    bills: DataFrame,
    grns: DataFrame | None = None,
    updates: DataFrame | None = None,
    order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per order with its bill (and optionally receipt) aggregates.

    Missing aggregates become 0. ``value`` is ``po_value`` with NULL as 0.
    """
    cols = ["po_number", "po_value", *[c for c in order_columns if c not in ("po_number", "po_value")]]
    out = orders.select(*cols).join(billed_by_order(bills, updates), "po_number", "left")
    fills = {
        "value": nz(F.col("po_value")).cast(MONEY),
        "billed": nz(F.col("billed")).cast(MONEY),
        "invoice_count": F.coalesce(F.col("invoice_count"), F.lit(0)).cast("bigint"),
    }
    if updates is not None:
        fills["certified"] = nz(F.col("certified")).cast(MONEY)
    if grns is not None:
        out = out.join(received_by_order(grns), "po_number", "left")
        fills["received"] = nz(F.col("received")).cast(MONEY)
        fills["receipt_count"] = F.coalesce(F.col("receipt_count"), F.lit(0)).cast("bigint")
    return out.withColumns(fills)


def match_pct(a: Column, b: Column) -> Column:
    """|a - b| / |b| x 100 as a double, 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(
        F.abs(a - b).cast("double") / F.abs(b).cast("double") * F.lit(100.0)
    )


def match_grade(a: Column, b: Column, tol: Decimal) -> Column:
    """pass / warn / fail, compared exactly by cross-multiplying decimals."""
    diff100 = F.abs(a - b) * 100
    base = F.abs(b)
    return (
        F.when(b == 0, F.lit(PASS))
        .when(diff100 <= dec(tol) * base, F.lit(PASS))
        .when(diff100 <= dec(tol * Decimal("2.5")) * base, F.lit(WARN))
        .otherwise(F.lit(FAIL))
    )


def worst(*grades: Column) -> Column:
    arr = F.array(*grades)
    return (
        F.when(F.array_contains(arr, FAIL), F.lit(FAIL))
        .when(F.array_contains(arr, WARN), F.lit(WARN))
        .otherwise(F.lit(PASS))
    )


def with_match(rolled: DataFrame, tol: Decimal | float | int = 2) -> DataFrame:
    """Add the three pairwise checks and the overall grade to a roll-up."""
    tol = Decimal(str(tol))
    billed, received, value = F.col("billed"), F.col("received"), F.col("value")
    pairs = {
        "inv_vs_po": (billed, value),
        "inv_vs_grn": (billed, received),
        "grn_vs_po": (received, value),
    }
    cols = {}
    for name, (a, b) in pairs.items():
        cols[f"{name}_pct"] = match_pct(a, b)
        cols[name] = match_grade(a, b, tol)
    out = rolled.withColumns(cols)
    return out.withColumn("overall", worst(*[F.col(n) for n in pairs]))


def three_way_match(
    orders: DataFrame, bills: DataFrame, grns: DataFrame, tol: Decimal | float | int = 2
) -> DataFrame:
    """Grade every order: billed vs value, billed vs received, received vs value.

    Deleted bills are left out; bills and receipts naming no order give no row;
    a zero base passes. Under-billing fails like over-billing.
    """
    m = with_match(order_rollup(orders, bills, grns), tol)
    return m.select(
        "po_number",
        F.col("value").alias("po_value"),
        "billed",
        "received",
        "inv_vs_po_pct",
        "inv_vs_grn_pct",
        "grn_vs_po_pct",
        "inv_vs_po",
        "inv_vs_grn",
        "grn_vs_po",
        "overall",
    )


def match_exceptions(
    orders: DataFrame, bills: DataFrame, grns: DataFrame, tol: Decimal | float | int = 2
) -> DataFrame:
    """Orders whose overall match grade is warn or fail, for follow-up."""
    m = with_match(order_rollup(orders, bills, grns, order_columns=("vendor", "project_id")), tol)
    return m.filter(F.col("overall") != PASS).select(
        "po_number",
        "vendor",
        "project_id",
        "overall",
        F.col("value").alias("po_value"),
        "billed",
        "received",
        "invoice_count",
        "receipt_count",
        (F.col("billed") - F.col("value")).cast(MONEY).alias("gap"),
    )


def regrade(
    orders: DataFrame, bills: DataFrame, next_bills: DataFrame, grns: DataFrame, tol: Decimal | float | int = 2
) -> DataFrame:
    """Grade every order with the bills before and after a change, and say whether the grade moved.

    Receipts and order values are the same both times, so they are rolled up once.
    """
    before = with_match(order_rollup(orders, bills, grns), tol).select(
        "po_number", "value", "received",
        F.col("billed").alias("billed_before"),
        F.col("invoice_count").alias("invoices_before"),
        F.col("overall").alias("overall_before"),
    )
    after = before.join(billed_by_order(next_bills), "po_number", "left").withColumn("billed", nz(F.col("billed")).cast(MONEY))
    return with_match(after, tol).select(
        "po_number", "billed_before", F.col("billed").alias("billed_after"),
        "invoices_before", F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoices_after"),
        "overall_before", F.col("overall").alias("overall_after"),
        (F.col("overall_before") != F.col("overall")).alias("changed"),
    )


def po_utilisation(orders: DataFrame, bills: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order: billed and certified to date, invoice count, balance, % used."""
    r = order_rollup(orders, bills, updates=updates, order_columns=("project_id", "tracker_type"))
    return r.select(
        "po_number",
        "project_id",
        "tracker_type",
        F.col("value").alias("po_value"),
        F.col("billed").alias("billed_to_date"),
        F.col("certified").alias("certified_to_date"),
        "invoice_count",
        (F.col("value") - F.col("billed")).cast(MONEY).alias("balance_uncommitted"),
        pct_of(F.col("billed"), F.col("value")).alias("utilisation_pct"),
    )


def po_detail(orders: DataFrame, bills: DataFrame, updates: DataFrame, grns: DataFrame) -> DataFrame:
    """Per order: live invoices and receipts rolled up, balance and shares."""
    r = order_rollup(orders, bills, grns, updates, order_columns=("amendment_count",))
    return r.select(
        "po_number",
        F.col("value").alias("po_value"),
        "amendment_count",
        "invoice_count",
        "billed",
        "certified",
        "receipt_count",
        "received",
        "last_receipt_date",
        (F.col("value") - F.col("billed")).cast(MONEY).alias("balance"),
        pct_of(F.col("billed"), F.col("value")).alias("billed_pct_of_value"),
        pct_of(F.col("billed"), F.col("received")).alias("billed_pct_of_received"),
    )


def deletion_blockers(orders: DataFrame, bills: DataFrame, grns: DataFrame) -> DataFrame:
    """For every order, the dependants that hold it and whether it may go."""
    r = order_rollup(orders, bills, grns, order_columns=("amendment_count",))
    amendments = F.coalesce(F.col("amendment_count"), F.lit(0)).cast("int")
    return r.select(
        "po_number",
        F.col("invoice_count").alias("live_bills"),
        F.col("receipt_count").alias("receipts"),
        amendments.alias("amendments"),
        ((F.col("invoice_count") == 0) & (F.col("receipt_count") == 0) & (amendments == 0)).alias(
            "can_delete"
        ),
    )


def vendor_enrichment(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Attach at most one vendor by lower-cased name (not trimmed).

    Inactive vendors match; among several, the lowest id wins. The vendor
    side is reduced to one row per name first, so the join cannot multiply
    orders and Spark may broadcast it when its measured size allows.
    """
    best = vendors.groupBy(F.lower(F.col("name")).alias("_vkey")).agg(
        F.min_by(F.struct("id", "gstin", "city", "vendor_type"), F.col("id")).alias("_v")
    )
    return (
        orders.select("po_number", "vendor")
        .join(best, F.lower(F.col("vendor")) == F.col("_vkey"), "left")
        .select(
            "po_number",
            "vendor",
            F.col("_v.id").alias("vendor_id"),
            F.col("_v.gstin").alias("gstin"),
            F.col("_v.city").alias("city"),
            F.col("_v.vendor_type").alias("vendor_type"),
        )
    )


def project_dashboard(
    orders: DataFrame, bills: DataFrame, updates: DataFrame, grns: DataFrame, tol: Decimal | float | int = 2
) -> DataFrame:
    """Per project: orders and value, failing orders, live bills, certified, unpaid.

    Orders group by the order's project and bills by the bill's own project;
    NULL is its own group. Both sides are aggregated before a null-safe full
    outer join, so the join sees one row per project on each side.
    """
    m = with_match(order_rollup(orders, bills, grns, order_columns=("project_id",)), tol)
    by_orders = m.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").alias("order_value"),
        F.count_if(F.col("overall") == FAIL).alias("failing_orders"),
    )
    b = live(bills).select("sl", "project_id", "total_amount").join(
        updates.select("sl", "certified_net", "balance_to_pay"), "sl", "left"
    )
    by_bills = b.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("live_bills"),
        F.sum(nz(F.col("total_amount"))).alias("billed"),
        F.sum(nz(F.col("certified_net"))).alias("certified"),
        F.sum(nz(F.col("balance_to_pay"))).alias("balance_to_pay"),
    )
    o, bb = by_orders.alias("o"), by_bills.alias("b")
    j = o.join(bb, F.col("o.project_id").eqNullSafe(F.col("b.project_id")), "full")

    def count0(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        F.coalesce(F.col("o.project_id"), F.col("b.project_id")).alias("project_id"),
        count0("orders").alias("orders"),
        F.coalesce(F.col("order_value"), zero()).cast(MONEY).alias("order_value"),
        count0("failing_orders").alias("failing_orders"),
        count0("live_bills").alias("live_bills"),
        F.coalesce(F.col("billed"), zero()).cast(MONEY).alias("billed"),
        F.coalesce(F.col("certified"), zero()).cast(MONEY).alias("certified"),
        F.coalesce(F.col("balance_to_pay"), zero()).cast(MONEY).alias("balance_to_pay"),
    )


def duplicate_receipts(grns: DataFrame) -> DataFrame:
    """Receipts that repeat the order, date and value of an earlier receipt under a new id.

    The first receipt (lowest id) of each (po_number, grn_date, grn_value) is
    the original; every later one is listed with the original's id. Keys are
    compared as stored; NULL dates and values never match.
    """
    keyed = grns.filter(F.col("grn_date").isNotNull() & F.col("grn_value").isNotNull()).select(
        "id", "po_number", "grn_date", "grn_value"
    )
    first = keyed.groupBy("po_number", "grn_date", "grn_value").agg(F.min("id").alias("duplicate_of"))
    return (
        keyed.join(first, ["po_number", "grn_date", "grn_value"])
        .filter(F.col("id") != F.col("duplicate_of"))
        .select("id", "po_number", "grn_date", "grn_value", "duplicate_of")
    )


def order_trace(
    orders: DataFrame, requests: DataFrame, grns: DataFrame, bills: DataFrame, updates: DataFrame
) -> DataFrame:
    """Every order from requisition to payment: dates, amounts, lead times and the furthest stage.

    ``requests`` has one row per requisition: (po_number, requested_date).
    Each source is reduced to one row per order before the joins. Stages may
    be skipped: an order paid without a receipt counts as paid.
    """
    asked = requests.groupBy("po_number").agg(
        F.count(F.lit(1)).alias("indents"), F.min("requested_date").alias("requested_date")
    )
    received = grns.groupBy("po_number").agg(
        F.sum(nz(F.col("grn_value"))).alias("received"), F.min("grn_date").alias("first_receipt"), F.lit(True).alias("_received")
    )
    records = updates.select("sl", "certified_net", "paid_amount", "qs_certified_date", "payment_date")
    billed = live(bills).select("sl", "po_number", "total_amount").join(records, "sl", "left").groupBy("po_number").agg(
        F.sum(nz(F.col("total_amount"))).alias("billed"),
        F.sum(nz(F.col("certified_net"))).alias("certified"),
        F.sum(nz(F.col("paid_amount"))).alias("paid"),
        F.max("qs_certified_date").alias("certified_date"),
        F.max("payment_date").alias("paid_date"),
        F.lit(True).alias("_billed"),
    )
    j = orders.select("po_number", "po_date")
    for part in (asked, received, billed):
        j = j.join(part, "po_number", "left")
    stage = (
        F.when(F.col("paid_date").isNotNull(), F.lit("Paid"))
        .when(F.col("certified_date").isNotNull(), F.lit("Certified"))
        .when(F.col("_billed"), F.lit("Billed"))
        .when(F.col("_received"), F.lit("Received"))
        .otherwise(F.lit("Ordered"))
    )
    return j.select(
        "po_number", F.coalesce("indents", F.lit(0)).cast("bigint").alias("indents"),
        "requested_date", "po_date", "first_receipt", "certified_date", "paid_date",
        *[nz(F.col(c)).cast(MONEY).alias(c) for c in ("received", "billed", "certified", "paid")],
        stage.alias("stage"),
        F.date_diff("po_date", "requested_date").alias("order_days"),
        F.date_diff("first_receipt", "po_date").alias("receipt_days"),
    )
