"""Runnable requisition-tracker jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import trackers as ops
from ledgerloom.plans.sqltext import strip_sql
from ledgerloom.session import new_work_dir
from ledgerloom.sources.publish import publish, read_published
from ledgerloom.sources.tables import Tables

SEARCH_TEXT = "cement"


def tracker_stage(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tracker_stage(Tables(spark, folder).material_trackers)


def tracker_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tracker_summary(Tables(spark, folder).material_trackers)


def tracker_search(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tracker_search(Tables(spark, folder).material_trackers, SEARCH_TEXT)


def requisition_print_records(spark: SparkSession, folder: str) -> DataFrame:
    """Print records of live requisitions, written as JSON documents."""
    records = ops.requisition_records(Tables(spark, folder).material_trackers)
    out = new_work_dir(spark, "requisition-records")
    records.write.json(out)
    return spark.read.schema(records.schema).json(out)


def tracker_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tracker rows; accepted and rejected ones are published apart."""
    rows = ops.normalize_trackers(Tables(spark, folder).material_trackers)
    tables = {"accepted": rows.filter("accepted"), "rejected": rows.filter("NOT accepted")}
    version, _ = publish(tables, new_work_dir(spark, "tracker-normalisation"))
    return read_published(spark, version, "accepted").unionByName(read_published(spark, version, "rejected"))


def _filled(expr: str) -> str:
    return f"coalesce({strip_sql(expr)}, '') <> ''"


TRACKER_STAGE_SQL = f"""
WITH s AS (
  SELECT id, workflow_status,
    CASE
      WHEN {_filled('certified_invoice_handed_to_accounts')} THEN 'With Accounts'
      WHEN {_filled('invoice_received_by_ho')} OR coalesce(qty_certified_by_qs, 0) <> 0
           OR coalesce(basic_amount, 0) <> 0 THEN 'Invoice Under Review'
      WHEN invoice_sent_to_ho_date IS NOT NULL THEN 'Invoice Forwarded to HO'
      WHEN {_filled('invoice_number')} OR invoice_date IS NOT NULL OR coalesce(invoice_qty, 0) <> 0
           OR coalesce(material_received_qty, 0) <> 0 THEN 'Material Received'
      WHEN {_filled('po_no')} OR po_date IS NOT NULL THEN 'PO Raised'
      WHEN qs_cert_date IS NOT NULL OR pm_cert_date IS NOT NULL THEN 'MR Certified'
      WHEN {_filled('mr_no')} OR mr_date IS NOT NULL THEN 'MR Raised'
      ELSE 'Draft' END AS stage
  FROM material_trackers)
SELECT id, stage, workflow_status IS DISTINCT FROM stage AS changed FROM s
"""

TRACKER_SUMMARY_SQL = """
SELECT project_id, count(*) AS trackers,
  CAST(sum(coalesce(po_value_with_tax, 0)) AS DECIMAL(18,2)) AS po_value,
  CAST(sum(coalesce(total_amount_certified_by_qs, 0)) AS DECIMAL(18,2)) AS certified,
  count(*) FILTER (WHERE workflow_status IN ('Draft', 'MR Raised')) AS draft_or_raised,
  count(*) FILTER (WHERE workflow_status = 'MR Certified') AS mr_certified,
  count(*) FILTER (WHERE workflow_status = 'PO Raised') AS po_raised,
  count(*) FILTER (WHERE workflow_status = 'With Accounts') AS with_accounts
FROM material_trackers WHERE is_deleted = false GROUP BY project_id
"""

TRACKER_SEARCH_SQL = """
WITH m AS (
  SELECT id, tracker_no FROM material_trackers t
  WHERE is_deleted = false AND (
    lower(tracker_no) LIKE '%cement%' OR lower(mr_no) LIKE '%cement%' OR lower(po_no) LIKE '%cement%'
    OR lower(invoice_number) LIKE '%cement%' OR lower(vendor_name) LIKE '%cement%'
    OR len(list_filter(lines, lambda l: lower(l.description) LIKE '%cement%')) > 0))
SELECT id, tracker_no, row_number() OVER (ORDER BY id DESC) AS position FROM m
"""


def _clean(column: str) -> str:
    text = f"coalesce({column}, '')"
    return f"{strip_sql(text)} AS {column}"


TRACKER_NORMALISATION_SQL = f"""
WITH t AS (
  SELECT * REPLACE (CASE WHEN coalesce(description, '') = '' THEN coalesce(lines[1].description, '') ELSE description END AS description)
  FROM material_trackers)
SELECT id, {_clean('team_name')}, {_clean('head_name')}, {_clean('description')}, {_clean('mr_no')}, {_clean('vendor_name')},
  {_clean('po_no')}, coalesce(po_value_with_tax, 0) AS po_value_with_tax, {_clean('invoice_number')},
  coalesce(invoice_qty, 0) AS invoice_qty, coalesce(material_received_qty, 0) AS material_received_qty,
  coalesce(basic_amount, 0) AS basic_amount, coalesce(total_amount_certified_by_qs, 0) AS total_amount_certified_by_qs,
  s.stage AS workflow_status, coalesce(len(lines), 0) > 0 OR {_filled('mr_no')} AS accepted
FROM t JOIN ({TRACKER_STAGE_SQL}) s USING (id)
"""
