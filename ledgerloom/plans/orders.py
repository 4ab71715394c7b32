"""Runnable order-side jobs over a folder of tables.

Each job reads the tables it needs from ``folder`` and returns a DataFrame.
The ``*_SQL`` constants state the same result in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import indents
from ledgerloom.operators import orders as ops
from ledgerloom.operators.intake import post_orders
from ledgerloom.operators.purchasing import vendor_prices
from ledgerloom.plans.lines import PO_TOTALS_SQL
from ledgerloom.plans.sqltext import strip_sql
from ledgerloom.session import new_work_dir
from ledgerloom.sources.publish import publish, read_published
from ledgerloom.sources.tables import Tables

MATCH_TOLERANCE = 2


def three_way_match(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.three_way_match(t.purchase_orders, t.bills, t.grn_entries, MATCH_TOLERANCE)


def match_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.match_exceptions(t.purchase_orders, t.bills, t.grn_entries, MATCH_TOLERANCE)


def po_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.po_utilisation(t.purchase_orders, t.bills, t.bill_updates)


def po_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.po_detail(t.purchase_orders, t.bills, t.bill_updates, t.grn_entries)


def deletion_blockers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.deletion_blockers(t.purchase_orders, t.bills, t.grn_entries)


def vendor_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.vendor_enrichment(t.purchase_orders, t.vendor_master)


def project_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.project_dashboard(
        t.purchase_orders, t.bills, t.bill_updates, t.grn_entries, MATCH_TOLERANCE
    )


def duplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_receipts(Tables(spark, folder).grn_entries)


def procure_to_pay_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every order followed from its requisitions to payment."""
    t = Tables(spark, folder)
    raised = indents.first_raises(t.indent_log).select("indent_no", F.col("action_date").alias("requested_date"))
    requests = indents.approval_state(t.indent_log).join(raised, "indent_no").select("po_number", "requested_date")
    return ops.order_trace(t.purchase_orders, requests, t.grn_entries, t.bills, t.bill_updates)


def order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Post every order into an empty register; accepted and rejected orders are published apart."""
    outcomes, accepted, rejected = post_orders(Tables(spark, folder).purchase_orders)
    tables = {"outcomes": outcomes, "orders": accepted, "rejected": rejected}
    version, _ = publish(tables, new_work_dir(spark, "order-intake"))
    return read_published(spark, version, "outcomes")


def vendor_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What each vendor has charged for each stock item, cheapest first."""
    t = Tables(spark, folder)
    return vendor_prices(t.bills, t.bill_lines)


_ROLLUP_CTES = """
billed AS (
  SELECT po_number, sum(coalesce(total_amount, 0)) AS billed, count(*) AS invoice_count
  FROM bills WHERE is_deleted = false GROUP BY po_number),
received AS (
  SELECT po_number, sum(coalesce(grn_value, 0)) AS received, count(*) AS receipt_count
  FROM grn_entries GROUP BY po_number),
r AS (
  SELECT o.po_number, o.vendor, o.project_id,
         CAST(coalesce(o.po_value, 0) AS DECIMAL(18,2)) AS v,
         CAST(coalesce(b.billed, 0) AS DECIMAL(18,2)) AS billed,
         CAST(coalesce(g.received, 0) AS DECIMAL(18,2)) AS received,
         coalesce(b.invoice_count, 0) AS invoice_count,
         coalesce(g.receipt_count, 0) AS receipt_count
  FROM purchase_orders o
  LEFT JOIN billed b ON b.po_number = o.po_number
  LEFT JOIN received g ON g.po_number = o.po_number),
graded AS (
  SELECT *,
    CASE WHEN v = 0 OR abs(billed - v) * 100 <= 2 * abs(v) THEN 'pass'
         WHEN abs(billed - v) * 100 <= 5 * abs(v) THEN 'warn' ELSE 'fail' END AS inv_vs_po,
    CASE WHEN received = 0 OR abs(billed - received) * 100 <= 2 * abs(received) THEN 'pass'
         WHEN abs(billed - received) * 100 <= 5 * abs(received) THEN 'warn' ELSE 'fail' END AS inv_vs_grn,
    CASE WHEN v = 0 OR abs(received - v) * 100 <= 2 * abs(v) THEN 'pass'
         WHEN abs(received - v) * 100 <= 5 * abs(v) THEN 'warn' ELSE 'fail' END AS grn_vs_po
  FROM r),
m AS (
  SELECT *,
    CASE WHEN 'fail' IN (inv_vs_po, inv_vs_grn, grn_vs_po) THEN 'fail'
         WHEN 'warn' IN (inv_vs_po, inv_vs_grn, grn_vs_po) THEN 'warn' ELSE 'pass' END AS overall
  FROM graded)
"""

THREE_WAY_MATCH_SQL = (
    "WITH"
    + _ROLLUP_CTES
    + """
SELECT po_number, v AS po_value, billed, received,
  CASE WHEN v = 0 THEN 0.0 ELSE abs(billed - v)::DOUBLE / abs(v)::DOUBLE * 100 END AS inv_vs_po_pct,
  CASE WHEN received = 0 THEN 0.0 ELSE abs(billed - received)::DOUBLE / abs(received)::DOUBLE * 100 END AS inv_vs_grn_pct,
  CASE WHEN v = 0 THEN 0.0 ELSE abs(received - v)::DOUBLE / abs(v)::DOUBLE * 100 END AS grn_vs_po_pct,
  inv_vs_po, inv_vs_grn, grn_vs_po, overall
FROM m
"""
)

MATCH_EXCEPTIONS_SQL = (
    "WITH"
    + _ROLLUP_CTES
    + """
SELECT po_number, vendor, project_id, overall, v AS po_value, billed, received,
       invoice_count, receipt_count, CAST(billed - v AS DECIMAL(18,2)) AS gap
FROM m WHERE overall <> 'pass'
"""
)

PO_UTILISATION_SQL = """
WITH lb AS (
  SELECT b.po_number, b.total_amount, u.certified_net
  FROM bills b LEFT JOIN bill_updates u ON u.sl = b.sl
  WHERE b.is_deleted = false),
agg AS (
  SELECT po_number, sum(coalesce(total_amount, 0)) AS billed,
         sum(coalesce(certified_net, 0)) AS certified, count(*) AS n
  FROM lb GROUP BY po_number)
SELECT o.po_number, o.project_id, o.tracker_type,
  CAST(coalesce(o.po_value, 0) AS DECIMAL(18,2)) AS po_value,
  CAST(coalesce(a.billed, 0) AS DECIMAL(18,2)) AS billed_to_date,
  CAST(coalesce(a.certified, 0) AS DECIMAL(18,2)) AS certified_to_date,
  coalesce(a.n, 0) AS invoice_count,
  CAST(coalesce(o.po_value, 0) - coalesce(a.billed, 0) AS DECIMAL(18,2)) AS balance_uncommitted,
  CAST(CASE WHEN coalesce(o.po_value, 0) > 0
       THEN round(CAST(coalesce(a.billed, 0) AS DECIMAL(38,10)) * 100 / o.po_value, 1)
       ELSE 0 END AS DECIMAL(20,1)) AS utilisation_pct
FROM purchase_orders o LEFT JOIN agg a ON a.po_number = o.po_number
"""

PO_DETAIL_SQL = """
WITH lb AS (
  SELECT b.po_number, b.total_amount, u.certified_net
  FROM bills b LEFT JOIN bill_updates u ON u.sl = b.sl
  WHERE b.is_deleted = false),
agg AS (
  SELECT po_number, sum(coalesce(total_amount, 0)) AS billed,
         sum(coalesce(certified_net, 0)) AS certified, count(*) AS n
  FROM lb GROUP BY po_number),
g AS (
  SELECT po_number, sum(coalesce(grn_value, 0)) AS received, count(*) AS n, max(grn_date) AS last_date
  FROM grn_entries GROUP BY po_number),
r AS (
  SELECT o.po_number, CAST(coalesce(o.po_value, 0) AS DECIMAL(18,2)) AS v, o.amendment_count,
    coalesce(a.n, 0) AS invoice_count, CAST(coalesce(a.billed, 0) AS DECIMAL(18,2)) AS billed,
    CAST(coalesce(a.certified, 0) AS DECIMAL(18,2)) AS certified,
    coalesce(g.n, 0) AS receipt_count, CAST(coalesce(g.received, 0) AS DECIMAL(18,2)) AS received,
    g.last_date AS last_receipt_date
  FROM purchase_orders o LEFT JOIN agg a ON a.po_number = o.po_number
  LEFT JOIN g ON g.po_number = o.po_number)
SELECT po_number, v AS po_value, amendment_count, invoice_count, billed, certified,
  receipt_count, received, last_receipt_date, CAST(v - billed AS DECIMAL(18,2)) AS balance,
  CAST(CASE WHEN v > 0 THEN round(CAST(billed AS DECIMAL(38,10)) * 100 / v, 1) ELSE 0 END AS DECIMAL(20,1)) AS billed_pct_of_value,
  CAST(CASE WHEN received > 0 THEN round(CAST(billed AS DECIMAL(38,10)) * 100 / received, 1) ELSE 0 END AS DECIMAL(20,1)) AS billed_pct_of_received
FROM r
"""

DELETION_BLOCKERS_SQL = """
WITH b AS (SELECT po_number, count(*) AS n FROM bills WHERE is_deleted = false GROUP BY po_number),
g AS (SELECT po_number, count(*) AS n FROM grn_entries GROUP BY po_number)
SELECT o.po_number, coalesce(b.n, 0) AS live_bills, coalesce(g.n, 0) AS receipts,
  CAST(coalesce(o.amendment_count, 0) AS INTEGER) AS amendments,
  (coalesce(b.n, 0) = 0 AND coalesce(g.n, 0) = 0 AND coalesce(o.amendment_count, 0) = 0) AS can_delete
FROM purchase_orders o LEFT JOIN b ON b.po_number = o.po_number LEFT JOIN g ON g.po_number = o.po_number
"""

VENDOR_ENRICHMENT_SQL = """
WITH v AS (
  SELECT lower(name) AS k, arg_min_null(id, id) AS id, arg_min_null(gstin, id) AS gstin,
         arg_min_null(city, id) AS city, arg_min_null(vendor_type, id) AS vendor_type
  FROM vendor_master GROUP BY lower(name))
SELECT o.po_number, o.vendor, v.id AS vendor_id, v.gstin, v.city, v.vendor_type
FROM purchase_orders o LEFT JOIN v ON v.k = lower(o.vendor)
"""

PROJECT_DASHBOARD_SQL = (
    "WITH"
    + _ROLLUP_CTES
    + """,
po AS (
  SELECT project_id, count(*) AS orders, sum(v) AS order_value,
         count(*) FILTER (WHERE overall = 'fail') AS failing_orders
  FROM m GROUP BY project_id),
lb AS (
  SELECT b.project_id, count(*) AS live_bills, sum(coalesce(b.total_amount, 0)) AS billed,
         sum(coalesce(u.certified_net, 0)) AS certified, sum(coalesce(u.balance_to_pay, 0)) AS balance_to_pay
  FROM bills b LEFT JOIN bill_updates u ON u.sl = b.sl
  WHERE b.is_deleted = false GROUP BY b.project_id)
SELECT coalesce(po.project_id, lb.project_id) AS project_id,
  coalesce(po.orders, 0) AS orders, CAST(coalesce(po.order_value, 0) AS DECIMAL(18,2)) AS order_value,
  coalesce(po.failing_orders, 0) AS failing_orders, coalesce(lb.live_bills, 0) AS live_bills,
  CAST(coalesce(lb.billed, 0) AS DECIMAL(18,2)) AS billed,
  CAST(coalesce(lb.certified, 0) AS DECIMAL(18,2)) AS certified,
  CAST(coalesce(lb.balance_to_pay, 0) AS DECIMAL(18,2)) AS balance_to_pay
FROM po FULL OUTER JOIN lb ON po.project_id IS NOT DISTINCT FROM lb.project_id
"""
)

DUPLICATE_RECEIPTS_SQL = """
WITH k AS (SELECT id, po_number, grn_date, grn_value FROM grn_entries WHERE grn_date IS NOT NULL AND grn_value IS NOT NULL),
f AS (SELECT po_number, grn_date, grn_value, min(id) AS duplicate_of FROM k GROUP BY po_number, grn_date, grn_value)
SELECT k.id, k.po_number, k.grn_date, k.grn_value, f.duplicate_of
FROM k JOIN f ON f.po_number = k.po_number AND f.grn_date = k.grn_date AND f.grn_value = k.grn_value
WHERE k.id <> f.duplicate_of
"""

PROCURE_TO_PAY_TRACE_SQL = """
WITH k AS (SELECT indent_no, arg_min_null(action_date, seq) AS d FROM indent_log WHERE action = 'raise' GROUP BY indent_no),
p AS (
  SELECT indent_no, arg_max_null(po_number, seq) AS po_number FROM indent_log WHERE action = 'raise_po' GROUP BY indent_no),
i AS (SELECT po_number, count(*) AS indents, min(d) AS requested_date FROM k JOIN p USING (indent_no) GROUP BY po_number),
g AS (SELECT po_number, min(grn_date) AS first_receipt, sum(grn_value) AS received FROM grn_entries GROUP BY po_number),
b AS (
  SELECT po_number, sum(total_amount) AS billed, sum(certified_net) AS certified, sum(paid_amount) AS paid,
    max(qs_certified_date) AS certified_date, max(payment_date) AS paid_date
  FROM bills LEFT JOIN bill_updates USING (sl) WHERE is_deleted = false GROUP BY po_number)
SELECT o.po_number, coalesce(indents, 0) AS indents, requested_date, po_date, first_receipt, certified_date, paid_date,
  CAST(coalesce(received, 0) AS DECIMAL(18,2)) AS received, CAST(coalesce(billed, 0) AS DECIMAL(18,2)) AS billed,
  CAST(coalesce(certified, 0) AS DECIMAL(18,2)) AS certified, CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS paid,
  CASE WHEN paid_date IS NOT NULL THEN 'Paid' WHEN certified_date IS NOT NULL THEN 'Certified'
    WHEN b.po_number IS NOT NULL THEN 'Billed' WHEN g.po_number IS NOT NULL THEN 'Received' ELSE 'Ordered' END AS stage,
  po_date - requested_date AS order_days, first_receipt - po_date AS receipt_days
FROM purchase_orders o LEFT JOIN i USING (po_number) LEFT JOIN g ON g.po_number = o.po_number LEFT JOIN b ON b.po_number = o.po_number
"""

VENDOR_PRICE_COMPARISON_SQL = f"""
WITH l AS (
  SELECT {strip_sql('l.item_code')} AS item_code, lower({strip_sql('b.vendor')}) AS vendor, l.quantity AS q, l.rate AS r,
    (TRY_CAST(b.sl AS DECIMAL(38,0)), l.id) AS place
  FROM bill_lines l JOIN bills b ON b.sl = l.sl
  WHERE b.is_deleted = false AND l.quantity > 0 AND l.rate > 0),
g AS (
  SELECT item_code, vendor, count(*) AS lines, CAST(sum(q) AS DECIMAL(18,4)) AS quantity,
    sum(CAST(q * 10000 AS HUGEINT) * CAST(r * 10000 AS HUGEINT)) AS s, sum(CAST(q * 10000 AS HUGEINT)) AS n, arg_max(r, place) AS last_rate
  FROM l WHERE item_code <> '' GROUP BY item_code, vendor),
a AS (SELECT *, CAST((2 * s + n) // (2 * n) AS DECIMAL(38,4)) / 10000 AS avg_rate FROM g)
SELECT item_code, vendor, lines, quantity, CAST(avg_rate AS DECIMAL(18,4)) AS avg_rate, last_rate,
  rank() OVER (PARTITION BY item_code ORDER BY avg_rate) AS price_rank
FROM a
"""

ORDER_INTAKE_SQL = f"""
SELECT o.po_number, coalesce(o.po_number, '') <> '' AND coalesce(o.vendor, '') <> '' AS accepted, o.vendor,
  CASE WHEN tracker_type = 'wo' THEN 'wo' ELSE 'po' END AS tracker_type, coalesce(nullif(status, ''), 'Active') AS status,
  coalesce(description, '') AS description, coalesce(site_code, '') AS site_code,
  coalesce(t.line_count, 0) AS line_count, coalesce(t.creation_value, 0) AS po_value
FROM purchase_orders o JOIN ({PO_TOTALS_SQL}) t ON t.po_number = o.po_number
"""
