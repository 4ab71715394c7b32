"""Purchasing: awarding quotations and carrying receipts through to stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, PCT, QTY, RATE, rounded_ratio
from ledgerloom.functions.text import fold_key, is_blank, serial_number, strip
from ledgerloom.operators.lines import WIDE
from ledgerloom.operators.orders import live


def award_quotations(
    selections: DataFrame, quotes: DataFrame, indents: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply quote selections.

    ``selections``: (seq, quote_id); ``quotes``: (id, indent_id, vendor_id,
    vendor_name, unit_rate, gst_pct); ``indents``: (id, qty, status). The last
    selection per indent is its only selected quote, and the indent becomes
    'PO Raised' with that vendor. Every quote ever selected yields one
    'Issued' order with total = qty x rate x (1 + gst / 100); an unknown
    indent gives quantity 0. Earlier orders are not withdrawn when another
    quote is chosen. Returns (quotes with ``selected``, indents, orders).
    """
    s = selections.join(quotes.select(F.col("id").alias("quote_id"), "indent_id"), "quote_id")
    last = s.groupBy("indent_id").agg(F.max(F.struct("seq", "quote_id"))["quote_id"].alias("_chosen"))
    marked = quotes.join(last, "indent_id", "left").withColumn(
        "selected", F.coalesce(F.col("id") == F.col("_chosen"), F.lit(False))
    ).drop("_chosen")
    chosen = marked.filter("selected").select(
        F.col("indent_id").alias("id"), F.col("vendor_name").alias("_vendor")
    )
    next_indents = indents.join(chosen, "id", "left").withColumns(
        {
            "status": F.when(F.col("_vendor").isNotNull(), F.lit("PO Raised")).otherwise(F.col("status")),
            "vendor": F.col("_vendor"),
        }
    ).drop("_vendor")
    ever = s.groupBy("quote_id").agg(F.min("seq").alias("first_selected"))
    q = quotes.join(ever, quotes["id"] == ever["quote_id"]).join(
        indents.select(F.col("id").alias("indent_id"), F.col("qty").alias("_qty")), "indent_id", "left"
    )
    qty = F.coalesce(F.col("_qty"), F.lit(0)).cast(QTY)
    total = qty * F.col("unit_rate").cast(RATE) * (1 + F.col("gst_pct") / 100)
    orders = q.select(
        F.concat(F.lit("PO-"), F.col("id")).alias("id"),
        F.col("id").alias("source_quotation_id"),
        "indent_id",
        "vendor_id",
        "vendor_name",
        qty.alias("qty"),
        F.round(total, 2).cast(MONEY).alias("total"),
        F.lit("Issued").alias("status"),
        "first_selected",
    )
    return marked, next_indents, orders


def vendor_prices(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """What each vendor has charged for each item, ranked from the lowest average rate.

    Case and padding don't split a vendor. The average weighs each rate by its
    quantity and is rounded once: sums are kept in whole ten-thousandths.
    Vendors with equal averages share a rank.
    """
    bought = lines.filter((F.col("quantity") > 0) & (F.col("rate") > 0) & ~is_blank(F.col("item_code")))
    vendors = live(bills).select("sl", fold_key(F.col("vendor")).alias("vendor"), serial_number(F.col("sl")).alias("_n"))

    def whole(c: str) -> Column:
        return (F.col(c) * 10_000).cast("decimal(18,0)")

    priced = bought.join(vendors, "sl").groupBy(strip(F.col("item_code")).alias("item_code"), "vendor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast(QTY).alias("quantity"),
        F.sum(whole("quantity") * whole("rate")).alias("_spent"),
        F.sum(whole("quantity")).alias("_bought"),
        F.max(F.struct("_n", "id", "rate"))["rate"].alias("last_rate"),
    )
    average = (rounded_ratio(F.col("_spent"), F.col("_bought")) / 10_000).cast(QTY)
    cheapest = Window.partitionBy("item_code").orderBy("avg_rate")
    return priced.withColumn("avg_rate", average).select(
        "item_code", "vendor", "lines", "quantity", "avg_rate", "last_rate",
        F.rank().over(cheapest).cast("bigint").alias("price_rank"),
    )


def requested_lines(log: DataFrame) -> DataFrame:
    """(indent_no, line_id, qty) of every line in the first raise of an indent; of repeated lines, the first."""
    first = log.where("action = 'raise'").groupBy("indent_no").agg(F.min_by("items", "seq").alias("items"))
    rows = first.select("indent_no", F.posexplode("items").alias("place", "item"))
    chosen = rows.groupBy("indent_no", F.col("item.line_id").alias("line_id")).agg(F.min(F.struct("place", "item.qty")).alias("first"))
    return chosen.select("indent_no", "line_id", F.coalesce(F.col("first.qty").cast(QTY), F.lit(0)).cast(QTY).alias("qty"))


def review_quotations(quotations: DataFrame, picks: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each awarded quotation beside the others for its line, and the invalid ones with their reason.

    ``picks``: (seq, quotation_id); of the valid quotations picked for a line, the last one has it.
    Amounts include tax and are rounded once.
    """
    lines = requested_lines(log).withColumn("requested", F.lit(True))
    reason = (
        F.when(F.col("requested").isNull(), "unknown_line")
        .when(~F.coalesce(F.col("unit_rate") > 0, F.lit(False)), "no_rate")
        .when(~F.coalesce(F.col("gst_pct") >= 0, F.lit(False)), "no_tax_rate")
        .when(~F.coalesce(F.col("delivery_days") >= 0, F.lit(False)), "no_delivery_time")
    )
    judged = quotations.join(lines, ["indent_no", "line_id"], "left").withColumn("reason", reason)
    # Rounding to whole numbers before the point moves keeps the product exact.
    amount = F.round((F.col("qty") * F.col("unit_rate")).cast(WIDE) * (100 + F.col("gst_pct")).cast(PCT), 0) / 100
    valid = judged.where("reason IS NULL").select("indent_no", "line_id", "id", "vendor_id", amount.cast(MONEY).alias("amount"))
    last = picks.groupBy(F.col("quotation_id").alias("id")).agg(F.max("seq").alias("picked"))
    award = F.max_by(F.struct("id", "vendor_id", "amount"), "picked")  # NULL where none was picked
    review = valid.join(last, "id", "left").groupBy("indent_no", "line_id").agg(
        F.count("*").alias("quotes"), award.alias("award"), F.min("amount").alias("lowest")
    )
    extra = (F.col("award.amount") - F.col("lowest")).cast(MONEY)
    return review.where("award IS NOT NULL").select(
        "indent_no", "line_id", "quotes", F.col("award.id").alias("quotation_id"), "award.vendor_id",
        F.col("award.amount").alias("awarded"), "lowest", extra.alias("extra_cost"),
    ), judged.where("reason IS NOT NULL").select(*quotations.columns, "reason")
