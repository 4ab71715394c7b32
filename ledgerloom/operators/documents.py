"""Print-ready order records: title, vendor, totals, grouped and worded totals.

Each record carries its ordered lines and tax bands nested, so a renderer
needs nothing else; records are written as JSON documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import dec
from ledgerloom.functions.numbers import amount_in_words, indian_grouping
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.lines import filled_heads, resolved_lines, tax_bands, with_po_totals
from ledgerloom.operators.orders import vendor_enrichment


def po_documents(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """One print record per order, with nested lines and tax bands."""
    totals = with_po_totals(orders)
    grand = F.floor(F.col("subtotal") + F.col("tax") + dec("0.5")).cast("bigint")
    heads = filled_heads(F.col("lines"))
    lines = F.transform(
        F.arrays_zip(resolved_lines(F.col("lines")).alias("r"), F.col("lines").alias("l")),
        lambda z: F.struct(
            z["l"]["sl_no"].alias("sl_no"), z["l"]["description"].alias("description"),
            z["l"]["uom"].alias("uom"), z["l"]["quantity"].alias("quantity"), z["l"]["rate"].alias("rate"),
            z["r"]["a"].cast("decimal(18,2)").alias("amount"), z["r"]["gst_pct"].alias("gst_pct"),
            z["r"]["gst"].alias("gst_amt"),
        ),
    )
    base = totals.select(
        "po_number",
        F.when(F.col("tracker_type") == "wo", F.lit("WORK ORDER")).otherwise(F.lit("PURCHASE ORDER")).alias("title"),
        "vendor",
        F.when(is_blank(F.col("site_code")), F.col("description")).otherwise(F.col("site_code")).alias("project"),
        "subtotal",
        "tax",
        grand.alias("grand_total"),
        F.array_sort(lines).alias("_print_lines"),
        heads.alias("heads"),
        tax_bands(F.col("lines")).alias("tax_bands"),
    )
    v = vendor_enrichment(orders, vendors).select("po_number", "gstin", "city")
    return base.join(v, "po_number", "left").select(
        "po_number", "title", "vendor", "gstin", "city", "project", "subtotal", "tax", "grand_total",
        indian_grouping(F.col("grand_total")).alias("grouped"),
        amount_in_words(F.col("grand_total")).alias("words"),
        F.col("_print_lines").alias("lines"), "heads", "tax_bands",
    )
