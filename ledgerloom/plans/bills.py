"""Runnable bill jobs: line tax, months, register, duplicates, scoping, upgrades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import bills as ops
from ledgerloom.plans.sqltext import strip_sql
from ledgerloom.sources.tables import Tables

SCOPE_PROJECT = 3
SCOPE_TYPE = "po"
DEFAULT_PROJECT_CODE = "HO"


def bill_line_tax(spark: SparkSession, folder: str) -> DataFrame:
    return ops.bill_line_tax(Tables(spark, folder).bill_lines)


def invoice_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.invoice_month(Tables(spark, folder).bills)


def bill_register(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.bill_register(t.bills, t.bill_updates)


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_invoices(Tables(spark, folder).bills)


def nest_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.nest_lines(t.bills, t.bill_lines)


def project_scope(spark: SparkSession, folder: str) -> DataFrame:
    scoped = ops.scope_rows(Tables(spark, folder).bills, SCOPE_PROJECT, SCOPE_TYPE)
    return scoped.select("sl", "vendor", "po_number", "tracker_type", "total_amount")


def schema_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.schema_upgrade(t.bills, t.sites, DEFAULT_PROJECT_CODE)


def vendor_payables(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.vendor_payables(t.bills, t.bill_updates)


def bill_tax_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.bill_tax_reconciliation(t.bills, t.bill_lines)



BILL_LINE_TAX_SQL = """
WITH s AS (
  SELECT id, sl, cgst_amt, sgst_amt, igst_amt, gst_amount, total_amount, cgst_pct AS c0, sgst_pct AS s0, igst_pct AS i0,
    coalesce(gst_mode = 'interstate', false) AS inter, CAST(coalesce(gst_pct, 0) AS DECIMAL(7,4)) AS p,
    CASE WHEN coalesce(basic_amount, 0) <> 0 THEN basic_amount
         ELSE CAST(round(coalesce(quantity, 0) * coalesce(rate, 0), 2) AS DECIMAL(18,2)) END AS basic
  FROM bill_lines),
p AS (
  SELECT *,
    CAST(CASE WHEN coalesce(c0, 0) <> 0 THEN c0 WHEN inter THEN 0 ELSE round(p * 0.5, 2) END AS DECIMAL(7,4)) AS cp,
    CAST(CASE WHEN coalesce(s0, 0) <> 0 THEN s0 WHEN inter THEN 0 ELSE round(p * 0.5, 2) END AS DECIMAL(7,4)) AS sp,
    CAST(CASE WHEN coalesce(i0, 0) <> 0 THEN i0 WHEN inter THEN p ELSE 0 END AS DECIMAL(7,4)) AS ip
  FROM s),
a AS (
  SELECT *,
    CASE WHEN coalesce(cgst_amt, 0) <> 0 THEN cgst_amt ELSE CAST(CAST(round(CAST(basic AS DECIMAL(30,8)) * cp, 0) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(18,2)) END AS ca,
    CASE WHEN coalesce(sgst_amt, 0) <> 0 THEN sgst_amt ELSE CAST(CAST(round(CAST(basic AS DECIMAL(30,8)) * sp, 0) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(18,2)) END AS sa,
    CASE WHEN coalesce(igst_amt, 0) <> 0 THEN igst_amt ELSE CAST(CAST(round(CAST(basic AS DECIMAL(30,8)) * ip, 0) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(18,2)) END AS ia
  FROM p),
g AS (
  SELECT *, CAST(CASE WHEN coalesce(gst_amount, 0) <> 0 THEN gst_amount ELSE ca + sa + ia END AS DECIMAL(18,2)) AS gst FROM a)
SELECT id, sl, basic, CASE WHEN inter THEN 'interstate' ELSE 'intrastate' END AS mode, cp AS cgst_pct, sp AS sgst_pct, ip AS igst_pct,
  ca AS cgst_amt, sa AS sgst_amt, ia AS igst_amt, gst AS gst_amount,
  CAST(CASE WHEN coalesce(total_amount, 0) <> 0 THEN total_amount ELSE basic + gst END AS DECIMAL(18,2)) AS total_amount
FROM g
"""

INVOICE_MONTH_SQL = """
SELECT sl,
  CASE WHEN length(inv_date) >= 7 AND substr(inv_date, 5, 1) = '-' THEN substr(inv_date, 1, 7)
       WHEN length(inv_date) >= 7 AND substr(inv_date, 3, 1) = '-' AND len(string_split(inv_date, '-')) = 3
            AND length(string_split(inv_date, '-')[3]) = 4
         THEN string_split(inv_date, '-')[3] || '-' || string_split(inv_date, '-')[2]
       ELSE inv_month END AS month
FROM bills
"""

BILL_REGISTER_SQL = (
    "WITH m AS ("
    + INVOICE_MONTH_SQL
    + """)
SELECT b.sl, row_number() OVER (ORDER BY TRY_CAST(b.sl AS DECIMAL(38,0)) NULLS LAST, b.sl) AS position,
  b.vendor, b.po_number, b.inv_number, m.month, b.total_amount, b.project_id,
  u.qs_certified_date, u.certified_net, u.payment_status, u.balance_to_pay
FROM bills b JOIN m ON m.sl = b.sl LEFT JOIN bill_updates u ON u.sl = b.sl
WHERE b.is_deleted = false
"""
)

DUPLICATE_INVOICES_SQL = f"""
WITH c AS (
  SELECT sl, vendor, inv_number, TRY_CAST(sl AS DECIMAL(38,0)) AS n,
    lower({strip_sql('vendor')}) AS kv,
    lower({strip_sql('inv_number')}) AS kn
  FROM bills WHERE is_deleted = false AND coalesce({strip_sql('inv_number')}, '') <> ''),
f AS (SELECT kv, kn, arg_min_null(sl, (n, sl)) AS first_sl FROM c GROUP BY kv, kn)
SELECT c.sl, c.vendor, c.inv_number, f.first_sl AS duplicate_of
FROM c JOIN f ON f.kv = c.kv AND f.kn = c.kn WHERE c.sl <> f.first_sl
"""

PROJECT_SCOPE_SQL = """
SELECT sl, vendor, po_number, tracker_type, total_amount FROM bills
WHERE is_deleted = false AND project_id = 3 AND tracker_type = 'po'
"""

SCHEMA_UPGRADE_SQL = """
SELECT sl, CASE WHEN tracker_type IS NULL OR tracker_type = '' THEN 'po' ELSE tracker_type END AS tracker_type,
  CASE WHEN project_id IS NULL OR project_id = 0 THEN (SELECT min(id) FROM sites WHERE code = 'HO') ELSE project_id END AS project_id
FROM bills
"""

VENDOR_PAYABLES_SQL = f"""
SELECT lower({strip_sql('b.vendor')}) AS vendor_key, min(b.vendor) AS vendor, count(*) AS live_bills,
  count(*) FILTER (WHERE lower({strip_sql("coalesce(u.payment_status, '')")}) <> 'paid') AS unpaid_bills,
  CAST(sum(coalesce(b.total_amount, 0)) AS DECIMAL(18,2)) AS billed,
  CAST(sum(coalesce(u.certified_net, 0)) AS DECIMAL(18,2)) AS certified,
  CAST(sum(coalesce(u.paid_amount, 0)) AS DECIMAL(18,2)) AS paid,
  CAST(sum(coalesce(u.balance_to_pay, 0)) AS DECIMAL(18,2)) AS balance_to_pay
FROM bills b LEFT JOIN bill_updates u ON u.sl = b.sl
WHERE b.is_deleted = false
GROUP BY lower({strip_sql('b.vendor')})
"""

BILL_TAX_RECONCILIATION_SQL = (
    "WITH t AS ("
    + BILL_LINE_TAX_SQL
    + """),
l AS (SELECT sl, count(*) AS n, CAST(sum(basic) AS DECIMAL(18,2)) AS lb, CAST(sum(gst_amount) AS DECIMAL(18,2)) AS lt FROM t GROUP BY sl)
SELECT b.sl, coalesce(l.n, 0) AS line_count, CAST(coalesce(b.basic_amount, 0) AS DECIMAL(18,2)) AS header_basic, l.lb AS lines_basic,
  CAST(coalesce(b.gst_amount, 0) AS DECIMAL(18,2)) AS header_tax, l.lt AS lines_tax,
  CASE WHEN l.n IS NULL THEN 'no_lines' WHEN coalesce(b.basic_amount, 0) <> l.lb THEN 'basic_differs'
       WHEN coalesce(b.gst_amount, 0) <> l.lt THEN 'tax_differs' ELSE 'ok' END AS status
FROM bills b LEFT JOIN l ON l.sl = b.sl WHERE b.is_deleted = false
"""
)
