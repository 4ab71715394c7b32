"""Document lines: resolving amounts, totals, tax bands, heads and changes.

Order and requisition lines are stored nested in their header row. Every
per-document calculation here (totals, bands, carried-down heads) therefore
runs inside the row with higher-order functions: no shuffle, no regrouping,
and the work per row is bounded by that document's own line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerloom.functions.money import MONEY, PCT, cents, dec, nz, pick, round2, rounded_ratio, zero
from ledgerloom.functions.text import filled, strip

WIDE = DecimalType(30, 8)
SUM = DecimalType(38, 8)


def pct_amount(base: Column, pct: Column) -> Column:
    """``base x pct / 100`` rounded half away from zero to 2 places, exactly.

    Rounding x/100 to 2 places equals rounding x to a whole number and moving
    the point, so the product is never cut short by decimal precision limits.
    """
    return (F.round(base.cast(WIDE) * pct.cast(PCT), 0) / 100).cast(MONEY)


def resolve_po_line(line: Column) -> Column:
    """Amount, tax and total of one order line; zero or NULL means recompute.

    ``a`` stays unrounded (quantity x rate); tax is rounded to 2 places.
    """
    a = pick(line["amount"], nz(line["quantity"]) * nz(line["rate"])).cast(WIDE)
    gst = pick(line["gst_amt"], pct_amount(a, nz(line["gst_pct"]))).cast(MONEY)
    total = pick(line["total_amt"], a + gst).cast(WIDE)
    return F.struct(
        line["sl_no"].alias("sl_no"),
        a.alias("a"),
        line["gst_pct"].alias("gst_pct"),
        gst.alias("gst"),
        total.alias("total"),
    )


def resolved_lines(lines: Column) -> Column:
    return F.transform(lines, resolve_po_line)


def _sum(arr: Column, field: str) -> Column:
    return F.aggregate(arr, zero().cast(SUM), lambda acc, x: (acc + nz(x[field])).cast(SUM))


def po_line_amounts(orders: DataFrame) -> DataFrame:
    """One row per order line with its resolved amount, tax and total."""
    x = orders.select("po_number", F.explode(resolved_lines(F.col("lines"))).alias("l"))
    return x.select(
        "po_number",
        F.col("l.sl_no").alias("sl_no"),
        round2(F.col("l.a")).alias("amount"),
        F.col("l.gst_pct").alias("gst_pct"),
        F.col("l.gst").alias("gst_amt"),
        round2(F.col("l.total")).alias("total_amt"),
    )


def with_po_totals(orders: DataFrame) -> DataFrame:
    """Add line_count, subtotal, tax, grand_total and creation_value."""
    r = resolved_lines(F.col("lines"))
    subtotal = round2(_sum(r, "a"))
    tax = round2(_sum(r, "gst"))
    line_total = round2(_sum(r, "total"))
    return orders.withColumns(
        {
            "line_count": F.size(F.col("lines")).cast("bigint"),
            "subtotal": subtotal,
            "tax": tax,
            "grand_total": (subtotal + tax).cast(MONEY),
            "creation_value": F.when(line_total == 0, F.col("po_value")).otherwise(line_total).cast(MONEY),
        }
    )


def po_totals(orders: DataFrame) -> DataFrame:
    """Per order: line count, subtotal, tax, grand total, value on creation."""
    return with_po_totals(orders).select(
        "po_number", "line_count", "subtotal", "tax", "grand_total", "creation_value"
    )


def tax_bands(lines: Column) -> Column:
    """Array of (gst_pct, tax, cgst, sgst, first_line, last_line), lowest rate first.

    The central half is tax / 2 rounded to whole rupees with halves upward,
    and the state half is what remains, rounded the same way.
    """
    r = resolved_lines(lines)
    rates = F.array_sort(F.array_distinct(F.filter(F.transform(r, lambda x: x["gst_pct"]), lambda p: p > 0)))

    def band(rate: Column) -> Column:
        at = F.filter(r, lambda x: x["gst_pct"] == rate)
        tax = F.aggregate(at, zero().cast(SUM), lambda acc, x: (acc + x["gst"]).cast(SUM)).cast(MONEY)
        cgst = F.floor(tax / 2 + dec("0.5")).cast("bigint")
        sgst = F.floor(tax - cgst + dec("0.5")).cast("bigint")
        numbers = F.transform(at, lambda x: x["sl_no"])
        return F.struct(
            rate.alias("gst_pct"),
            tax.alias("tax"),
            cgst.alias("cgst"),
            sgst.alias("sgst"),
            F.array_min(numbers).alias("first_line"),
            F.array_max(numbers).alias("last_line"),
        )

    return F.transform(rates, band)


def po_tax_bands(orders: DataFrame) -> DataFrame:
    """One row per order and positive tax rate with whole-rupee halves."""
    x = orders.select("po_number", F.explode(tax_bands(F.col("lines"))).alias("b"))
    return x.select("po_number", "b.*")


def _in_line_order(lines: Column, fields: list[str]) -> Column:
    """Lines sorted by sl_no, ties kept in array order."""
    indexed = F.transform(
        lines, lambda x, i: F.struct(x["sl_no"].alias("sl_no"), i.alias("_i"), *[x[f].alias(f) for f in fields])
    )
    return F.array_sort(indexed)


def filled_heads(lines: Column) -> Column:
    """(sl_no, head) per line in sl_no order, each blank head carrying the one above."""
    ordered = _in_line_order(lines, ["heads"])
    init = F.struct(
        F.lit("").alias("cur"),
        F.array().cast("array<struct<sl_no:int,head:string>>").alias("out"),
    )

    def step(acc: Column, x: Column) -> Column:
        head = F.when(filled(x["heads"]), x["heads"]).otherwise(acc["cur"])
        return F.struct(
            head.alias("cur"),
            F.concat(acc["out"], F.array(F.struct(x["sl_no"].alias("sl_no"), head.alias("head")))).alias("out"),
        )

    return F.aggregate(ordered, init, step)["out"]


def cost_head_fill(orders: DataFrame) -> DataFrame:
    """Carry each line's cost head down over the blank lines below it."""
    x = orders.select("po_number", F.explode(filled_heads(F.col("lines"))).alias("h"))
    return x.select("po_number", "h.sl_no", "h.head")


def replace_lines(orders: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace every line of the named orders; an empty array clears them.

    ``replacements`` has one row per named order: ``po_number`` and ``lines``.
    Parents are passed apart from lines so an order can be cleared.
    """
    new = replacements.select("po_number", F.col("lines").alias("_new_lines"))
    return (
        orders.join(new, "po_number", "left")
        .withColumn("lines", F.when(F.col("_new_lines").isNotNull(), F.col("_new_lines")).otherwise(F.col("lines")))
        .drop("_new_lines")
    )


def allocate_discount(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Spread a lump discount over an order's lines pro rata.

    ``discounts`` holds (po_number, discount). Each line amount (resolved and
    rounded to 2 places) is scaled by 1 - discount / gross; tax is taken on
    the rounded net. Orders whose gross is not positive give no rows.
    """
    j = orders.select("po_number", "lines").join(discounts, "po_number")
    r = F.transform(
        resolved_lines(F.col("lines")), lambda x: F.struct(x["sl_no"].alias("sl_no"), round2(x["a"]).alias("amount"), x["gst_pct"].alias("gst_pct"))
    )
    gross = F.aggregate(r, zero().cast(SUM), lambda acc, x: (acc + x["amount"]).cast(SUM))
    x = j.select("po_number", "discount", gross.alias("gross"), F.explode(r).alias("l")).filter(F.col("gross") > 0)
    left = cents(F.col("gross") - F.col("discount"))
    net = (rounded_ratio(cents(F.col("l.amount")) * left, cents(F.col("gross"))) / 100).cast(MONEY)
    tax = pct_amount(net, nz(F.col("l.gst_pct")))
    return x.select(
        "po_number",
        F.col("l.sl_no").alias("sl_no"),
        net.alias("net"),
        tax.alias("tax"),
        (net + tax).cast(MONEY).alias("total"),
    )


def amendment_chain(orders: DataFrame, revisions: DataFrame) -> DataFrame:
    """Number revisions after the amendment count and chain their values.

    ``revisions`` holds (po_number, seq, revised_value) in arrival order. Each
    original value is the previous revision's, starting from the order value;
    the last revision becomes the new order value. Windows are per order, so
    each holds one order's revisions only.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("po_number").orderBy("seq")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    j = revisions.join(orders.select("po_number", "po_value", "amendment_count"), "po_number")
    return j.select(
        "po_number",
        (F.coalesce(F.col("amendment_count"), F.lit(0)) + F.row_number().over(w)).cast("int").alias("amendment_no"),
        F.coalesce(F.lag("revised_value").over(w), nz(F.col("po_value"))).cast(MONEY).alias("original_value"),
        F.col("revised_value").cast(MONEY).alias("revised_value"),
        F.last("revised_value").over(whole).cast(MONEY).alias("new_po_value"),
    )


def numbered_lines(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per element of ``lines`` with its 1-based position in the array."""
    x = df.select(key, F.posexplode("lines").alias("_pos", "l"))
    return x.select(key, (F.col("_pos") + 1).cast("int").alias("position"), *[F.col(f"l.{f}").alias(f) for f in fields])


def requisition_line_amounts(trackers: DataFrame) -> DataFrame:
    """Basic, tax and total of every requisition line; unit defaults to Nos.

    Tax is taken on the unrounded basic, total on the unrounded basic plus the
    rounded tax; each output is rounded to 2 places.
    """
    x = trackers.select("id", F.explode("lines").alias("l"))
    b = pick(F.col("l.basic_amt"), nz(F.col("l.qty")) * nz(F.col("l.rate"))).cast(WIDE)
    gst = pick(F.col("l.gst_amt"), pct_amount(b, nz(F.col("l.gst_pct")))).cast(WIDE)
    total = pick(F.col("l.total_amt"), b + round2(gst))
    uom = strip(F.col("l.uom"))
    return x.select(
        "id",
        F.col("l.sl_no").alias("sl_no"),
        F.when(uom.isNull() | (uom == ""), F.lit("Nos")).otherwise(uom).alias("uom"),
        round2(b).alias("basic_amt"),
        round2(gst).alias("gst_amt"),
        round2(total).alias("total_amt"),
    )


def line_numbering(trackers: DataFrame) -> DataFrame:
    """Each requisition line numbered 1..n in stored order, with its sl_no."""
    return numbered_lines(trackers, "id", ["sl_no"])


def tracker_line_rollup(trackers: DataFrame) -> DataFrame:
    """Line count and non-NULL descriptions joined by ' | ' in sl_no order."""
    ordered = _in_line_order(F.col("lines"), ["description"])
    texts = F.filter(F.transform(ordered, lambda x: x["description"]), lambda d: d.isNotNull())
    return trackers.select(
        "id",
        F.size("lines").cast("int").alias("line_count"),
        F.when(F.size(texts) > 0, F.array_join(texts, " | ")).alias("descriptions"),
    )
