"""Runnable text-repair jobs and order print records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import documents, text
from ledgerloom.session import new_work_dir
from ledgerloom.sources.tables import Tables


def encoding_repair(spark: SparkSession, folder: str) -> DataFrame:
    return text.encoding_repair_lines(Tables(spark, folder).purchase_orders)


def markup_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    return text.markup_rewrite(Tables(spark, folder).pages)


def po_print_records(spark: SparkSession, folder: str) -> DataFrame:
    """Order print records written as JSON documents; the flat fields are returned."""
    t = Tables(spark, folder)
    records = documents.po_documents(t.purchase_orders, t.vendor_master)
    out = new_work_dir(spark, "po-records")
    records.write.json(out)
    back = spark.read.schema(records.schema).json(out)
    return back.select(
        "po_number", "title", "vendor", "gstin", "city", "project", "subtotal", "tax", "grand_total", "grouped", "words"
    )


def _repairs_sql(expr: str) -> str:
    out = expr
    for bad, good in text.ENCODING_REPAIRS:
        out = f"replace({out}, '{bad}', '{good}')"
    return f"replace({out}, '{text.REPLACEMENT_CHARACTER}', '')"


ENCODING_REPAIR_SQL = f"""
WITH l AS (SELECT po_number, unnest(lines) AS l FROM purchase_orders),
r AS (SELECT po_number, l.sl_no AS sl_no, l.description AS d, {_repairs_sql('l.description')} AS fixed FROM l)
SELECT po_number, sl_no, fixed AS description, coalesce(fixed <> d, false) AS changed FROM r
"""

MARKUP_REWRITE_SQL = """
WITH a AS (SELECT page_id, html,
  replace(regexp_replace(html, '(?is)<script.*?</script>', '', 'g'), 'http://', 'https://') AS s FROM pages),
b AS (SELECT page_id, html,
  CASE WHEN instr(s, '<meta charset="utf-8">') > 0 OR instr(s, '<head>') = 0 THEN s
       ELSE substr(s, 1, instr(s, '<head>') + 5) || '<meta charset="utf-8">' || substr(s, instr(s, '<head>') + 6) END AS fixed
  FROM a)
SELECT page_id, fixed AS html, coalesce(fixed <> html, false) AS changed FROM b
"""
