"""Runnable indent jobs over the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import indents as ops
from ledgerloom.operators.inventory import indent_issues
from ledgerloom.plans.sqltext import strip_sql
from ledgerloom.session import new_work_dir
from ledgerloom.sources.publish import publish, read_published
from ledgerloom.sources.tables import Tables


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.key_conflicts(Tables(spark, folder).indent_log)


def indent_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Approval state per indent, published with the approved lines and the rejected actions."""
    log = Tables(spark, folder).indent_log
    root = new_work_dir(spark, "indent-approvals")
    first, _ = publish({"state": ops.approval_state(log)}, root)
    state = read_published(spark, first, "state")
    version, _ = publish(
        {
            "approvals": state.drop("checked_items"),
            "lines": ops.indent_lines_with_approval(log, state),
            "rejected": ops.rejected_actions(log),
        },
        root,
    )
    return read_published(spark, version, "approvals")


def indent_intake(spark: SparkSession, folder: str) -> DataFrame:
    return ops.indent_intake(Tables(spark, folder).indent_log)


def indent_register(spark: SparkSession, folder: str) -> DataFrame:
    return ops.indent_register(Tables(spark, folder).indent_log)


def partial_approval_split(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_partial_approvals(Tables(spark, folder).indent_log)


def indent_line_approvals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.line_approvals(Tables(spark, folder).indent_log)


def indent_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.decision_state(Tables(spark, folder).indent_log)


def requisition_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Requested, approved and issued quantity of every requisitioned item."""
    t = Tables(spark, folder)
    log = t.indent_log
    return ops.fulfilment(ops.line_approvals(log), indent_issues(t.stock_items, t.stock_moves, log), ops.approval_state(log))


KEY_CONFLICTS_SQL = """
WITH r AS (SELECT seq, indent_no FROM indent_log WHERE action = 'raise')
SELECT seq, indent_no, seq = min(seq) OVER (PARTITION BY indent_no) AS accepted,
       min(seq) OVER (PARTITION BY indent_no) AS first_seq
FROM r
"""

INDENT_APPROVALS_SQL = """
WITH k AS (SELECT DISTINCT indent_no FROM indent_log WHERE action = 'raise'),
a AS (
  SELECT l.* FROM indent_log l JOIN k USING (indent_no)
  WHERE action IN ('stores_check', 'qs_approve', 'pm_approve', 'md_approve', 'raise_po', 'reject')),
s AS (
  SELECT indent_no,
    arg_max_null(CASE action WHEN 'stores_check' THEN 'Stores Checked' WHEN 'qs_approve' THEN 'QS Approved'
      WHEN 'pm_approve' THEN 'PM Approved' WHEN 'md_approve' THEN 'MD Approved'
      WHEN 'raise_po' THEN 'PO Raised' ELSE 'Rejected' END, seq) AS status,
    arg_max_null(po_number, seq) FILTER (WHERE action = 'raise_po') AS po_number,
    arg_max_null(actor, seq) FILTER (WHERE action = 'stores_check') AS stores_by,
    arg_max_null(action_date, seq) FILTER (WHERE action = 'stores_check') AS stores_date,
    arg_max_null(actor, seq) FILTER (WHERE action = 'qs_approve') AS qs_by,
    arg_max_null(action_date, seq) FILTER (WHERE action = 'qs_approve') AS qs_date,
    arg_max_null(actor, seq) FILTER (WHERE action = 'pm_approve') AS pm_by,
    arg_max_null(action_date, seq) FILTER (WHERE action = 'pm_approve') AS pm_date,
    arg_max_null(actor, seq) FILTER (WHERE action = 'md_approve') AS md_by,
    arg_max_null(action_date, seq) FILTER (WHERE action = 'md_approve') AS md_date,
    arg_max_null(items, seq) FILTER (WHERE action = 'stores_check') AS checked
  FROM a GROUP BY indent_no)
SELECT k.indent_no, coalesce(s.status, 'Pending Stores') AS status, s.po_number,
  s.stores_by, s.stores_date, s.qs_by, s.qs_date, s.pm_by, s.pm_date, s.md_by, s.md_date,
  CAST(coalesce(len(list_distinct(list_transform(s.checked, lambda x: x.line_id))), 0) AS INTEGER) AS approved_lines
FROM k LEFT JOIN s USING (indent_no)
"""

_FIRST_RAISE = """
f AS (
  SELECT indent_no, seq, actor, action_date, project_id, items FROM (
    SELECT *, row_number() OVER (PARTITION BY indent_no ORDER BY seq) AS k FROM indent_log WHERE action = 'raise')
  WHERE k = 1)
"""

INDENT_INTAKE_SQL = (
    "WITH"
    + _FIRST_RAISE
    + """,
x AS (SELECT f.*, unnest(items) AS i, generate_subscripts(items, 1) AS n FROM f)
SELECT indent_no, CAST(n AS INTEGER) AS line_no, i.line_id AS line_id, i.item_code AS item_code,
  CASE WHEN i.item_name IS NULL OR trim(i.item_name) = '' THEN i.item_code ELSE i.item_name END AS item_name,
  i.qty AS qty, i.est_rate AS est_rate, i.qty * i.est_rate AS est_value, 'Pending Stores' AS status,
  project_id, actor AS raised_by, action_date AS raised_date
FROM x
"""
)

INDENT_REGISTER_SQL = (
    "WITH"
    + _FIRST_RAISE
    + ", ap AS ("
    + INDENT_APPROVALS_SQL
    + """)
SELECT f.indent_no, f.project_id, f.actor AS raised_by, f.action_date AS raised_date,
  CAST(coalesce(len(f.items), 0) AS INTEGER) AS item_count, ap.status,
  row_number() OVER (ORDER BY f.seq DESC) AS position
FROM f JOIN ap USING (indent_no)
"""
)

PARTIAL_APPROVAL_SPLIT_SQL = (
    "WITH"
    + _FIRST_RAISE
    + """,
req AS (
  SELECT indent_no, i.line_id AS line_id, arg_min_null(i.qty, n) AS requested FROM (
    SELECT indent_no, unnest(items) AS i, generate_subscripts(items, 1) AS n FROM f) GROUP BY indent_no, i.line_id),
k AS (SELECT DISTINCT indent_no FROM indent_log WHERE action = 'raise'),
lc AS (
  SELECT indent_no, arg_max_null(items, seq) AS items FROM indent_log JOIN k USING (indent_no)
  WHERE action = 'stores_check' GROUP BY indent_no),
app AS (
  SELECT indent_no, c.line_id AS line_id, arg_min_null(c.qty, n) AS approved FROM (
    SELECT indent_no, unnest(items) AS c, generate_subscripts(items, 1) AS n FROM lc) GROUP BY indent_no, c.line_id),
j AS (
  SELECT * FROM req JOIN app USING (indent_no, line_id) WHERE requested IS NOT NULL AND approved IS NOT NULL)
SELECT indent_no, line_id, 'approved' AS part,
  CASE WHEN approved > 0 AND approved < requested THEN approved ELSE requested END AS qty,
  CASE WHEN approved > 0 AND approved < requested THEN requested END AS original_qty,
  'Approved' AS status, '' AS notes
FROM j
UNION ALL
SELECT indent_no, line_id, 'balance', requested - approved, NULL, 'Pending', '[Balance from ' || indent_no || ']'
FROM j WHERE approved > 0 AND approved < requested
"""
)

INDENT_LINE_APPROVALS_SQL = (
    "WITH"
    + _FIRST_RAISE
    + """,
r AS (SELECT indent_no, unnest(items) AS i, generate_subscripts(items, 1) AS n FROM f),
c AS (
  SELECT indent_no, seq, actor, action_date, unnest(items) AS i, generate_subscripts(items, 1) AS n
  FROM indent_log WHERE action = 'stores_check'),
l AS (
  SELECT indent_no, i.line_id AS line_id, actor, action_date, i.qty AS qty,
    row_number() OVER (PARTITION BY indent_no, i.line_id ORDER BY seq DESC, n DESC) AS k
  FROM c WHERE i.line_id IS NOT NULL)
SELECT r.indent_no, CAST(r.n AS INTEGER) AS line_no, r.i.line_id AS line_id, r.i.item_code AS item_code, r.i.qty AS requested_qty,
  coalesce(l.qty, 0) AS approved_qty, l.k IS NOT NULL AS checked, l.actor AS checked_by, l.action_date AS checked_date
FROM r LEFT JOIN l ON l.k = 1 AND l.indent_no = r.indent_no AND l.line_id = r.i.line_id
"""
)

INDENT_DECISIONS_SQL = f"""
WITH k AS (SELECT DISTINCT indent_no FROM indent_log WHERE action = 'raise'),
d AS (
  SELECT indent_no, seq, action, created_at AS t,
    CASE WHEN coalesce({strip_sql('actor')}, '') = '' THEN 'Administrator' ELSE {strip_sql('actor')} END AS who,
    {strip_sql("coalesce(nullif(remarks, ''), 'Rejected by purchase manager.')")} AS why
  FROM indent_log WHERE action IN ('pm_approve', 'md_approve', 'reject', 'raise_po')),
v AS (
  SELECT indent_no, arg_max(action, seq) AS last,
    arg_max(action, seq) FILTER (WHERE action IN ('md_approve', 'reject')) AS verdict,
    arg_max_null(who, seq) FILTER (WHERE action IN ('md_approve', 'reject')) AS who,
    arg_max_null(t, seq) FILTER (WHERE action IN ('md_approve', 'reject')) AS t,
    arg_max_null(why, seq) FILTER (WHERE action = 'reject') AS why,
    arg_max_null(who, seq) FILTER (WHERE action = 'pm_approve') AS escalated_by,
    arg_max_null(t, seq) FILTER (WHERE action = 'pm_approve') AS escalated_on,
    arg_max_null(t, seq) FILTER (WHERE action = 'raise_po') AS po_on
  FROM d GROUP BY indent_no)
SELECT k.indent_no,
  CASE last WHEN 'pm_approve' THEN 'Escalated' WHEN 'md_approve' THEN 'Approved' WHEN 'reject' THEN 'Rejected'
    WHEN 'raise_po' THEN 'PO Raised' ELSE 'Pending' END AS status,
  CASE WHEN verdict = 'md_approve' THEN who END AS approved_by, CASE WHEN verdict = 'md_approve' THEN t END AS approved_on,
  CASE WHEN verdict = 'reject' THEN who END AS rejected_by, CASE WHEN verdict = 'reject' THEN t END AS rejected_on,
  CASE WHEN verdict = 'reject' THEN why END AS reject_reason, escalated_by, escalated_on, po_on
FROM k LEFT JOIN v USING (indent_no)
"""
