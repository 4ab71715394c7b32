"""Runnable jobs over document lines: order and requisition amounts, bands, heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import lines as ops
from ledgerloom.plans.sqltext import strip_sql
from ledgerloom.sources.tables import Tables


def po_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.po_line_amounts(Tables(spark, folder).purchase_orders)


def po_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.po_totals(Tables(spark, folder).purchase_orders)


def po_tax_bands(spark: SparkSession, folder: str) -> DataFrame:
    return ops.po_tax_bands(Tables(spark, folder).purchase_orders)


def cost_head_fill(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cost_head_fill(Tables(spark, folder).purchase_orders)


def requisition_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.requisition_line_amounts(Tables(spark, folder).material_trackers)


def line_numbering(spark: SparkSession, folder: str) -> DataFrame:
    return ops.line_numbering(Tables(spark, folder).material_trackers)


def tracker_line_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tracker_line_rollup(Tables(spark, folder).material_trackers)


# Resolved order lines in plain SQL: a = amount or quantity x rate (unrounded),
# tax = amount x rate / 100 rounded to cents, total = supplied or a + tax.
_PO_LINES = """
l AS (SELECT po_number, unnest(lines) AS l FROM purchase_orders),
r AS (
  SELECT po_number, l.sl_no AS sl_no, l.gst_pct AS gst_pct,
    CASE WHEN coalesce(l.amount, 0) <> 0 THEN CAST(l.amount AS DECIMAL(30,8))
         ELSE CAST(coalesce(l.quantity, 0) * coalesce(l.rate, 0) AS DECIMAL(30,8)) END AS a,
    l.gst_amt AS g0, l.total_amt AS t0
  FROM l),
r2 AS (
  SELECT *, CASE WHEN coalesce(g0, 0) <> 0 THEN g0
    ELSE CAST(CAST(round(a * CAST(coalesce(gst_pct, 0) AS DECIMAL(7,4)), 0) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(18,2)) END AS gst
  FROM r),
r3 AS (
  SELECT *, CASE WHEN coalesce(t0, 0) <> 0 THEN CAST(t0 AS DECIMAL(30,8)) ELSE a + gst END AS total FROM r2)
"""

PO_LINE_AMOUNTS_SQL = (
    "WITH"
    + _PO_LINES
    + """
SELECT po_number, sl_no, CAST(round(a, 2) AS DECIMAL(18,2)) AS amount, gst_pct, gst AS gst_amt,
       CAST(round(total, 2) AS DECIMAL(18,2)) AS total_amt
FROM r3
"""
)

PO_TOTALS_SQL = (
    "WITH"
    + _PO_LINES
    + """,
s AS (SELECT po_number, count(*) AS n, sum(a) AS sa, sum(gst) AS sg, sum(total) AS st FROM r3 GROUP BY po_number)
SELECT o.po_number, coalesce(s.n, 0) AS line_count,
  CAST(round(coalesce(s.sa, 0), 2) AS DECIMAL(18,2)) AS subtotal,
  CAST(coalesce(s.sg, 0) AS DECIMAL(18,2)) AS tax,
  CAST(round(coalesce(s.sa, 0), 2) + coalesce(s.sg, 0) AS DECIMAL(18,2)) AS grand_total,
  CAST(CASE WHEN round(coalesce(s.st, 0), 2) = 0 THEN o.po_value ELSE round(s.st, 2) END AS DECIMAL(18,2)) AS creation_value
FROM purchase_orders o LEFT JOIN s ON s.po_number = o.po_number
"""
)

PO_TAX_BANDS_SQL = (
    "WITH"
    + _PO_LINES
    + """,
b AS (
  SELECT po_number, gst_pct, CAST(sum(gst) AS DECIMAL(18,2)) AS tax, min(sl_no) AS first_line, max(sl_no) AS last_line
  FROM r3 WHERE gst_pct > 0 GROUP BY po_number, gst_pct)
SELECT po_number, gst_pct, tax,
  CAST(floor(tax / 2 + 0.5) AS BIGINT) AS cgst,
  CAST(floor(tax - floor(tax / 2 + 0.5) + 0.5) AS BIGINT) AS sgst,
  first_line, last_line
FROM b
"""
)

COST_HEAD_FILL_SQL = f"""
WITH l AS (
  SELECT po_number, unnest(lines) AS l, generate_subscripts(lines, 1) AS i FROM purchase_orders),
f AS (
  SELECT po_number, l.sl_no AS sl_no, i,
    CASE WHEN {strip_sql("coalesce(l.heads, '')")} <> '' THEN l.heads END AS h
  FROM l)
SELECT po_number, sl_no,
  coalesce(last_value(h IGNORE NULLS) OVER (PARTITION BY po_number ORDER BY sl_no, i
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS head
FROM f
"""

REQUISITION_LINE_AMOUNTS_SQL = f"""
WITH l AS (SELECT id, unnest(lines) AS l FROM material_trackers),
r AS (
  SELECT id, l.sl_no AS sl_no, l.uom AS uom0, l.gst_pct AS p, l.gst_amt AS g0, l.total_amt AS t0,
    CASE WHEN coalesce(l.basic_amt, 0) <> 0 THEN CAST(l.basic_amt AS DECIMAL(30,8))
         ELSE CAST(coalesce(l.qty, 0) * coalesce(l.rate, 0) AS DECIMAL(30,8)) END AS b
  FROM l),
r2 AS (
  SELECT *, CASE WHEN coalesce(g0, 0) <> 0 THEN g0
    ELSE CAST(CAST(round(b * CAST(coalesce(p, 0) AS DECIMAL(7,4)), 0) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(18,2)) END AS g
  FROM r)
SELECT id, sl_no,
  CASE WHEN coalesce({strip_sql('uom0')}, '') = '' THEN 'Nos'
       ELSE {strip_sql('uom0')} END AS uom,
  CAST(round(b, 2) AS DECIMAL(18,2)) AS basic_amt,
  CAST(round(g, 2) AS DECIMAL(18,2)) AS gst_amt,
  CAST(round(CASE WHEN coalesce(t0, 0) <> 0 THEN t0 ELSE b + round(g, 2) END, 2) AS DECIMAL(18,2)) AS total_amt
FROM r2
"""

LINE_NUMBERING_SQL = """
SELECT id, CAST(generate_subscripts(lines, 1) AS INTEGER) AS position, unnest(lines).sl_no AS sl_no
FROM material_trackers
"""

TRACKER_LINE_ROLLUP_SQL = """
WITH l AS (SELECT id, unnest(lines) AS l, generate_subscripts(lines, 1) AS i FROM material_trackers),
d AS (
  SELECT id, string_agg(l.description, ' | ' ORDER BY l.sl_no, i) AS descriptions
  FROM l WHERE l.description IS NOT NULL GROUP BY id)
SELECT t.id, CAST(len(t.lines) AS INTEGER) AS line_count, d.descriptions
FROM material_trackers t LEFT JOIN d ON d.id = t.id
"""
