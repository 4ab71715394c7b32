"""Edits of requisition trackers by department: new ones, changed fields, replaced lines, deletions.

Edits apply in order, but the last value that a field was given decides it. So all edits of a tracker
are reduced to one row of last values before they meet the tracker, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import nz, round2
from ledgerloom.functions.text import filled, strip
from ledgerloom.operators.lines import pct_amount
from ledgerloom.operators.positions import with_position
from ledgerloom.operators.trackers import stage_of

ADMIN = "admin"
MAY_CREATE = ("stores", ADMIN)
#: Fields that each department may set; admin may set them all.
RIGHTS = {
    "stores": ("mr_no", "mr_date", "description", "invoice_number"),
    "procurement": ("vendor_name", "po_no", "po_date", "po_value_with_tax"),
    "qs": ("qs_cert_date", "basic_amount"),
    "accounts": ("invoice_received_by_ho", "certified_invoice_handed_to_accounts"),
}
FIELDS = tuple(f for fields in RIGHTS.values() for f in fields)


def new_lines(lines: Column, kind: str) -> Column:
    """Lines as sent, numbered from 1, with unit and amounts as stored ones have them."""

    def line(x: Column, i: Column) -> Column:
        basic = nz(x["qty"]) * nz(x["rate"])
        tax = pct_amount(basic, nz(x["gst_pct"]))
        unit = strip(F.coalesce(x["uom"], F.lit("")))
        return F.struct(
            (i + 1).cast("int").alias("sl_no"), x["description"].alias("description"),
            F.when(unit == "", F.lit("Nos")).otherwise(unit).alias("uom"), x["qty"].alias("qty"), x["rate"].alias("rate"),
            round2(basic).alias("basic_amt"), x["gst_pct"].alias("gst_pct"), tax.alias("gst_amt"),
            round2(basic + tax).alias("total_amt"),
        )

    return F.transform(lines, line).cast(kind)


def allowed_values(edits: DataFrame) -> DataFrame:
    """The edits with only those values that their department may set; others become NULL.

    Lines of stores and admin without a description bring that of the first line.
    """
    may = lambda f: F.col("department").isin(ADMIN, *[d for d, fields in RIGHTS.items() if f in fields])
    lines = F.when(F.col("department").isin(*MAY_CREATE), F.col("lines"))
    first = F.when(F.size(lines) > 0, F.coalesce(F.get(lines, F.lit(0))["description"], F.lit("")))
    values = {f: F.when(may(f), F.col(f)) for f in FIELDS} | {"lines": lines}
    values["description"] = F.when(
        first.isNotNull() & (F.coalesce("description", F.lit("")) == ""), first
    ).otherwise(values["description"])
    return edits.withColumns(values)


def apply_tracker_edits(trackers: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``edits`` in ascending seq: (next trackers, refused edits with their reason).

    ``edits``: seq, action (create, update, delete), department, tracker_id, project_id, FIELDS and lines;
    NULL means not sent. Only stores and admin create, and only with a line or a requisition number; only
    admin deletes, which also removes the lines. Updates need a tracker that exists and isn't deleted. A
    tracker that changed has its text trimmed, its missing numbers at 0 and its stage derived anew; others
    stay as they are. New trackers are numbered on after the greatest id.
    """
    own = allowed_values(edits)
    sent = F.coalesce(F.size("lines") > 0, F.lit(False)) | filled(F.coalesce("mr_no", F.lit("")))
    creates = (F.col("action") == "create") & F.col("department").isin(*MAY_CREATE)
    top = trackers.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    made = with_position(own.where(creates & sent), [F.col("seq")], "new_id", start=top + 1)
    rest = own.where(F.col("action").isin("update", "delete")).withColumn("new_id", F.col("tracker_id"))
    events = made.unionByName(rest.select(made.columns))

    deletes = (F.col("action") == "delete") & (F.col("department") == ADMIN)
    born = F.min(F.when(F.col("action") == "create", F.col("seq"))).alias("born")
    known = trackers.select(F.col("id").alias("new_id"), "is_deleted", F.lit(True).alias("stored"))
    # A deletion of a tracker that doesn't exist yet deletes nothing.
    births = made.groupBy("new_id").agg(born)
    placed = events.join(births, "new_id", "left").join(known, "new_id", "left")
    exists = F.coalesce("stored", F.lit(False)) | (F.coalesce(F.col("seq") >= F.col("born"), F.lit(False)))
    placed = placed.withColumn("exists", exists)
    gone = placed.where(deletes & F.col("exists")).groupBy("new_id").agg(F.min("seq").alias("gone"))
    placed = placed.join(gone, "new_id", "left")
    live = F.col("exists") & ~F.coalesce("is_deleted", F.lit(False)) & (F.col("gone").isNull() | (F.col("seq") < F.col("gone")))
    something = F.coalesce(*[F.col(f).cast("string") for f in FIELDS], F.col("lines").cast("string")).isNotNull()
    counts = live & ((F.col("action") == "create") | ((F.col("action") == "update") & something))
    last = lambda f: F.max_by(F.when(F.col(f).isNotNull(), F.col(f)), F.when(F.col(f).isNotNull(), F.col("seq")))
    changed = placed.where(counts).groupBy("new_id").agg(
        F.lit(True).alias("touched"), F.max("project_id").alias("new_project"), F.min("born").alias("born"),
        F.min_by("created_at", "seq").alias("made_at"), *[last(f).alias(f"new_{f}") for f in (*FIELDS, "lines")],
    )

    numbered = births.select(F.col("new_id").alias("id"), F.format_string("MT-%05d", "new_id").alias("tracker_no"))
    fresh = numbered.withColumn("is_deleted", F.lit(False))
    whole = trackers.unionByName(fresh, allowMissingColumns=True)
    joined = whole.join(changed.withColumnRenamed("new_id", "id"), "id", "left").join(gone.withColumnRenamed("new_id", "id"), "id", "left")
    kinds = dict(trackers.dtypes)
    values = {f: F.coalesce(F.col(f"new_{f}").cast(kinds[f]), F.col(f)) for f in FIELDS}
    values["lines"] = F.coalesce(new_lines(F.col("new_lines"), kinds["lines"]), "lines", F.array().cast(kinds["lines"]))
    values["project_id"] = F.when(F.col("born").isNotNull(), F.col("new_project")).otherwise(F.col("project_id"))
    values["created_at"] = F.coalesce("created_at", "made_at")
    following = joined.withColumns(values)

    clean = {}
    for name, kind in kinds.items():
        if kind == "string":
            clean[name] = F.when(F.col("touched"), strip(F.coalesce(name, F.lit("")))).otherwise(F.col(name))
        elif kind.startswith("decimal"):
            clean[name] = F.when(F.col("touched"), nz(F.col(name)).cast(kind)).otherwise(F.col(name))
    following = following.withColumns(clean)
    following = following.withColumns(
        {
            "workflow_status": F.when(F.col("touched"), stage_of(following)).otherwise(F.col("workflow_status")),
            "is_deleted": F.col("is_deleted") | F.col("gone").isNotNull(),
            "lines": F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.array().cast(kinds["lines"])),
        }
    )

    reason = (
        F.when(~F.col("exists"), "unknown_tracker")
        .when((F.col("action") == "delete") & ~deletes, "only_admin_deletes")
        .when((F.col("action") == "update") & ~live, "deleted_tracker")
        .when((F.col("action") == "update") & ~something, "nothing_allowed_to_set")
    )
    refused = placed.select("seq", "tracker_id", "department", "action", reason.alias("reason")).where("reason IS NOT NULL")
    why = F.when(~F.coalesce(creates, F.lit(False)), "may_not_create").otherwise("requests_nothing")
    unmade = own.where((F.col("action") == "create") & ~F.coalesce(creates & sent, F.lit(False)))
    refused = refused.unionByName(unmade.select("seq", "tracker_id", "department", "action", why.alias("reason")))
    return following.select(trackers.columns), refused
