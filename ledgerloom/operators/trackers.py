"""The requisition tracker: stage ladder, summaries, search, print records, edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, nz
from ledgerloom.functions.text import filled, strip
from ledgerloom.operators.positions import with_position

# Stage ladder, first match wins: (stage, fields whose filling reaches it).
STAGES = [
    ("With Accounts", ["certified_invoice_handed_to_accounts"]),
    ("Invoice Under Review", ["invoice_received_by_ho", "qty_certified_by_qs", "basic_amount"]),
    ("Invoice Forwarded to HO", ["invoice_sent_to_ho_date"]),
    ("Material Received", ["invoice_number", "invoice_date", "invoice_qty", "material_received_qty"]),
    ("PO Raised", ["po_no", "po_date"]),
    ("MR Certified", ["qs_cert_date", "pm_cert_date"]),
    ("MR Raised", ["mr_no", "mr_date"]),
]
DRAFT = "Draft"

# Columns each department may change; admin may change all.
DEPARTMENT_FIELDS = {
    "stores": [
        "project_name", "project_code", "team_name", "head_name", "responsibility", "workflow_status",
        "item_code", "mr_no", "mr_date", "pm_cert_date", "material_required_date", "item_description", "unit",
        "mr_qty", "material_receipt_date_site", "invoice_number", "invoice_date",
        "invoice_qty", "material_received_qty", "balance_qty_to_be_supplied", "invoice_sent_to_ho_date",
        "taxes_percent", "stores_remarks",
    ],
    "procurement": [
        "vendor_name", "po_no", "po_date", "procurement_days", "ordered_qty", "unit_price",
        "po_gst_pct", "po_value_basic", "po_value_with_tax",
    ],
    "qs": [
        "qs_cert_date", "certified_qty",
        "qs_remarks", "advance_certified_by_qs_finance", "qty_certified_by_qs", "rate",
        "basic_amount", "amount_certified_by_qs_for_payment", "total_amount_certified_by_qs",
    ],
    "accounts": [
        "invoice_received_by_ho", "cgst", "sgst", "igst",
        "mob_advance_deduction", "tds_other_deduction", "retention",
        "certified_invoice_handed_to_accounts", "remarks",
        "advance_voucher_handover", "recommended_advance_amount", "advance_certified_by_qs_project",
        "advance_qs_ho_date", "adv_accounts_receipt_date", "adv_payment_date",
        "cheque_amount", "cheque_date", "vendor_cheque_collect",
    ],
}


def _reached(df: DataFrame, field: str) -> Column:
    """Text counts when not blank, a number when not zero, a date when set."""
    dtype = df.schema[field].dataType.typeName()
    c = F.col(field)
    if dtype == "string":
        return filled(c)
    if dtype in ("date", "timestamp"):
        return c.isNotNull()
    return c.isNotNull() & (c != 0)


def stage_of(df: DataFrame) -> Column:
    expr = F.lit(DRAFT)
    for stage, fields in reversed(STAGES):
        cond = F.lit(False)
        for f in fields:
            cond = cond | F.coalesce(_reached(df, f), F.lit(False))
        expr = F.when(cond, F.lit(stage)).otherwise(expr)
    return expr


def tracker_stage(trackers: DataFrame) -> DataFrame:
    """Each tracker's stage from its filled milestones, and whether the stored one differs."""
    stage = stage_of(trackers)
    return trackers.select(
        "id", stage.alias("stage"), (~F.col("workflow_status").eqNullSafe(stage)).alias("changed")
    )


def normalize_trackers(trackers: DataFrame) -> DataFrame:
    """Clean requisition rows: trimmed text, numbers filled with 0, the stage derived.

    An empty description takes that of the first line. Rows are never
    dropped: ``accepted`` is false for one with neither lines nor a
    requisition number, which requests nothing.
    """
    first = F.coalesce(F.get("lines", F.lit(0))["description"], F.lit(""))
    described = F.when(F.coalesce("description", F.lit("")) == "", first).otherwise(F.col("description"))

    def text(*names: str) -> list[Column]:
        return [strip(F.coalesce(n, F.lit(""))).alias(n) for n in names]

    def number(*names: str) -> list[Column]:
        return [nz(F.col(n)).cast(trackers.schema[n].dataType).alias(n) for n in names]

    lines = F.coalesce(F.size("lines"), F.lit(0))
    return trackers.select(
        "id", *text("team_name", "head_name"), strip(described).alias("description"), *text("mr_no", "vendor_name", "po_no"),
        *number("po_value_with_tax"), *text("invoice_number"),
        *number("invoice_qty", "material_received_qty", "basic_amount", "total_amount_certified_by_qs"),
        stage_of(trackers).alias("workflow_status"),
        ((lines > 0) | filled(F.col("mr_no"))).alias("accepted"),
    )


def live_trackers(trackers: DataFrame) -> DataFrame:
    return trackers.filter(F.col("is_deleted") == F.lit(False))


def tracker_summary(trackers: DataFrame) -> DataFrame:
    """Per project: live trackers, order and certified totals, four stage buckets."""
    s = F.col("workflow_status")
    return live_trackers(trackers).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("trackers"),
        F.sum(nz(F.col("po_value_with_tax"))).cast(MONEY).alias("po_value"),
        F.sum(nz(F.col("total_amount_certified_by_qs"))).cast(MONEY).alias("certified"),
        F.count_if(s.isin("Draft", "MR Raised")).alias("draft_or_raised"),
        F.count_if(s == "MR Certified").alias("mr_certified"),
        F.count_if(s == "PO Raised").alias("po_raised"),
        F.count_if(s == "With Accounts").alias("with_accounts"),
    )


def search_trackers(
    trackers: DataFrame,
    text: str | None = None,
    head: str | None = None,
    team: str | None = None,
    status: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """Live trackers matching the text in header numbers, vendor or any line.

    The lines are nested in each tracker, so "any line matches" is an
    ``exists`` inside the row: no join, no shuffle.
    """
    t = live_trackers(trackers)
    for col, value in (("head_name", head), ("team_name", team), ("workflow_status", status)):
        if value is not None:
            t = t.filter(F.col(col) == F.lit(value))
    if date_from is not None:
        t = t.filter(F.col("mr_date") >= F.to_date(F.lit(date_from)))
    if date_to is not None:
        t = t.filter(F.col("mr_date") <= F.to_date(F.lit(date_to)))
    if text:
        pattern = "%" + text.lower().replace("\\", "\\\\") + "%"

        def hit(c: Column) -> Column:
            return F.coalesce(F.lower(c).like(pattern), F.lit(False))

        header = F.lit(False)
        for col in ("tracker_no", "mr_no", "po_no", "invoice_number", "vendor_name"):
            header = header | hit(F.col(col))
        t = t.filter(header | F.exists("lines", lambda x: hit(x["description"])))
    return t


def tracker_search(trackers: DataFrame, text: str | None = None, **filters) -> DataFrame:
    """Matching trackers with their rank by id, newest first."""
    found = search_trackers(trackers, text, **filters).select("id", "tracker_no")
    return with_position(found, [F.col("id").desc()])


def requisition_records(trackers: DataFrame) -> DataFrame:
    """Print records of live requisitions: header, ordered lines, stored sums."""
    from ledgerloom.operators.lines import SUM, _in_line_order

    line_fields = ["description", "uom", "qty", "rate", "basic_amt", "gst_pct", "gst_amt", "total_amt"]
    ordered = F.transform(
        _in_line_order(F.col("lines"), line_fields),
        lambda x: F.struct(x["sl_no"].alias("sl_no"), *[x[f].alias(f) for f in line_fields]),
    )

    def total(field: str) -> Column:
        return F.aggregate("lines", F.lit(0).cast(SUM), lambda acc, x: (acc + nz(x[field])).cast(SUM)).cast(MONEY)

    return live_trackers(trackers).select(
        "id", "tracker_no", "mr_no", "mr_date", "pm_cert_date", "qs_cert_date",
        F.size("lines").cast("int").alias("line_count"),
        total("basic_amt").alias("basic_sum"),
        total("gst_amt").alias("gst_sum"),
        total("total_amt").alias("total_sum"),
        ordered.alias("lines"),
    )


def apply_department_edits(trackers: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply field edits by department, then re-derive each stage.

    ``edits`` rows: (id, seq, dept, field, value) with the value as text. A
    department may change only its own columns (admin: any column of the
    table); other edits are rejected with a reason. The last accepted edit
    per (tracker, field) wins; values are cast to the column's type.
    """
    columns = set(trackers.columns) - {"id", "lines", "is_deleted", "created_at"}
    rights = [(d, f) for d, fs in DEPARTMENT_FIELDS.items() for f in fs if f in columns]
    rights += [("admin", f) for f in sorted(columns)]
    spark = trackers.sparkSession
    allowed = spark.createDataFrame(rights, "dept string, field string")
    ok = edits.join(F.broadcast(allowed), ["dept", "field"], "left_semi")
    rejected = edits.join(F.broadcast(allowed), ["dept", "field"], "left_anti").withColumn(
        "reason", F.lit("field_not_allowed_for_department")
    )
    known = trackers.select("id")
    rejected = rejected.unionByName(
        ok.join(known, "id", "left_anti").withColumn("reason", F.lit("unknown_tracker"))
    )
    ok = ok.join(known, "id", "left_semi")
    touched = sorted({f for _, f in rights})
    latest = ok.groupBy("id").pivot("field", touched).agg(F.max(F.struct("seq", "value")))
    j = trackers.join(latest.select("id", *[F.col(f).alias(f"_e_{f}") for f in touched]), "id", "left")
    types = dict(trackers.dtypes)
    j = j.withColumns(
        {f: F.when(F.col(f"_e_{f}").isNotNull(), F.col(f"_e_{f}.value").try_cast(types[f])).otherwise(F.col(f)) for f in touched}
    ).drop(*[f"_e_{f}" for f in touched])
    return j.withColumn("workflow_status", stage_of(j)), rejected
