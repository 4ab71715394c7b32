"""Material requisitions (indents) from their action log.

The log holds one row per action in arrival order (``seq``): ``raise`` with
the requested lines, approval actions, ``stores_check`` with approved
quantities per line, ``raise_po`` with the order number, and ``reject``.
Current state is the last valid action per indent; every "last" below is a
max over ``(seq, value)`` structs inside one aggregation per indent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import QTY, nz
from ledgerloom.functions.text import is_blank, strip
from ledgerloom.operators.positions import with_position

ACTION_STATUS = {
    "stores_check": "Stores Checked",
    "qs_approve": "QS Approved",
    "pm_approve": "PM Approved",
    "md_approve": "MD Approved",
    "raise_po": "PO Raised",
    "reject": "Rejected",
}
STAGE_PREFIX = {"stores_check": "stores", "qs_approve": "qs", "pm_approve": "pm", "md_approve": "md"}
OPENING_STATUS = "Pending Stores"


def raises(log: DataFrame) -> DataFrame:
    return log.filter(F.col("action") == "raise")


def first_raises(log: DataFrame) -> DataFrame:
    """The first raise of each indent: the request; later raises are conflicts."""
    r = raises(log)
    best = r.groupBy("indent_no").agg(
        F.min(F.struct("seq", "actor", "action_date", "project_id", "items")).alias("_r")
    )
    return best.select("indent_no", "_r.*")


def key_conflicts(log: DataFrame) -> DataFrame:
    """Each raise event, accepted only if it is the first for its indent number."""
    r = raises(log).select("seq", "indent_no")
    first = r.groupBy("indent_no").agg(F.min("seq").alias("first_seq"))
    return r.join(first, "indent_no").select(
        "seq", "indent_no", (F.col("seq") == F.col("first_seq")).alias("accepted"), "first_seq"
    )


def _status_of(action: Column) -> Column:
    expr = F.lit(None).cast("string")
    for a, s in reversed(list(ACTION_STATUS.items())):
        expr = F.when(action == a, F.lit(s)).otherwise(expr)
    return expr


def approval_state(log: DataFrame) -> DataFrame:
    """Per raised indent: status, order number, latest actor and date per stage."""
    known = first_raises(log).select("indent_no")
    acts = log.filter(F.col("action").isin(*ACTION_STATUS)).join(known, "indent_no", "left_semi")
    aggs = [
        F.max(F.struct("seq", _status_of(F.col("action")).alias("v")))["v"].alias("_status"),
        F.max(F.when(F.col("action") == "raise_po", F.struct("seq", F.col("po_number").alias("v"))))["v"].alias(
            "po_number"
        ),
        F.max(F.when(F.col("action") == "stores_check", F.struct("seq", F.col("items").alias("v"))))["v"].alias(
            "_checked"
        ),
    ]
    for action, prefix in STAGE_PREFIX.items():
        last = F.max(F.when(F.col("action") == action, F.struct("seq", "actor", "action_date")))
        aggs += [last["actor"].alias(f"{prefix}_by"), last["action_date"].alias(f"{prefix}_date")]
    state = acts.groupBy("indent_no").agg(*aggs)
    j = known.join(state, "indent_no", "left")
    return j.select(
        "indent_no",
        F.coalesce(F.col("_status"), F.lit(OPENING_STATUS)).alias("status"),
        "po_number",
        *[c for p in STAGE_PREFIX.values() for c in (f"{p}_by", f"{p}_date")],
        F.coalesce(F.size(F.array_distinct(F.transform("_checked", lambda x: x["line_id"]))), F.lit(0))
        .cast("int")
        .alias("approved_lines"),
        F.col("_checked").alias("checked_items"),
    )


def indent_approvals(log: DataFrame) -> DataFrame:
    return approval_state(log).drop("checked_items")


def rejected_actions(log: DataFrame) -> DataFrame:
    """Actions that change nothing, with the reason: unknown action or unknown indent."""
    known = first_raises(log).select("indent_no", F.lit(True).alias("_known"))
    j = log.filter(F.col("action") != "raise").join(known, "indent_no", "left")
    reason = F.when(~F.col("action").isin(*ACTION_STATUS), F.lit("unknown_action")).when(
        F.col("_known").isNull(), F.lit("unknown_indent")
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "seq", "indent_no", "action", "reason"
    )


def indent_intake(log: DataFrame) -> DataFrame:
    """The requested lines of each indent, numbered in array order, with estimates."""
    r = first_raises(log).select(
        "indent_no", "seq", "actor", "action_date", "project_id", F.posexplode("items").alias("_pos", "i")
    )
    name = F.col("i.item_name")
    return r.select(
        "indent_no",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("i.line_id").alias("line_id"),
        F.col("i.item_code").alias("item_code"),
        F.when(is_blank(name), F.col("i.item_code")).otherwise(name).alias("item_name"),
        F.col("i.qty").alias("qty"),
        F.col("i.est_rate").alias("est_rate"),
        (F.col("i.qty") * F.col("i.est_rate")).alias("est_value"),
        F.lit(OPENING_STATUS).alias("status"),
        "project_id",
        F.col("actor").alias("raised_by"),
        F.col("action_date").alias("raised_date"),
    )


def indent_lines_with_approval(log: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Requested lines with the quantity approved by the last stores check (NULL if none).

    ``state`` may pass an already computed :func:`approval_state`.
    """
    lines = indent_intake(log)
    state = approval_state(log) if state is None else state
    checked = state.select("indent_no", F.posexplode("checked_items").alias("_pos", "c"))
    approved = checked.groupBy("indent_no", F.col("c.line_id").alias("line_id")).agg(
        F.min(F.struct("_pos", F.col("c.qty").alias("qty")))["qty"].alias("qty_approved")
    )
    return lines.join(approved, ["indent_no", "line_id"], "left")


def indent_register(log: DataFrame) -> DataFrame:
    """Raised indents with item count and status, newest first."""
    first = first_raises(log)
    status = approval_state(log).select("indent_no", "status")
    j = first.join(status, "indent_no").select(
        "indent_no",
        "seq",
        "project_id",
        F.col("actor").alias("raised_by"),
        F.col("action_date").alias("raised_date"),
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count"),
        "status",
    )
    ranked = with_position(j, [F.col("seq").desc()])
    return ranked.select("indent_no", "project_id", "raised_by", "raised_date", "item_count", "status", "position")


def split_partial_approvals(log: DataFrame) -> DataFrame:
    """Split lines approved in part: the approved part stays, the rest waits as a new line.

    Quantity is conserved per line: the rows of a line always sum to the
    requested quantity.
    """
    requested = first_raises(log).select("indent_no", F.posexplode("items").alias("_pos", "i")).groupBy(
        "indent_no", F.col("i.line_id").alias("line_id")
    ).agg(F.min(F.struct("_pos", F.col("i.qty").alias("qty")))["qty"].alias("requested"))
    checked = approval_state(log).select("indent_no", F.posexplode("checked_items").alias("_pos", "c"))
    approved = checked.groupBy("indent_no", F.col("c.line_id").alias("line_id")).agg(
        F.min(F.struct("_pos", F.col("c.qty").alias("qty")))["qty"].alias("approved")
    )
    j = requested.join(approved, ["indent_no", "line_id"]).filter(
        F.col("requested").isNotNull() & F.col("approved").isNotNull()
    )
    partial = (F.col("approved") > 0) & (F.col("approved") < F.col("requested"))
    parts = F.when(
        partial,
        F.array(
            F.struct(F.lit("approved").alias("part"), F.col("approved").alias("qty"),
                     F.col("requested").alias("original_qty"), F.lit("Approved").alias("status"),
                     F.lit("").alias("notes")),
            F.struct(F.lit("balance").alias("part"), (F.col("requested") - F.col("approved")).alias("qty"),
                     F.lit(None).cast("double").alias("original_qty"), F.lit("Pending").alias("status"),
                     F.concat(F.lit("[Balance from "), F.col("indent_no"), F.lit("]")).alias("notes")),
        ),
    ).otherwise(
        F.array(
            F.struct(F.lit("approved").alias("part"), F.col("requested").alias("qty"),
                     F.lit(None).cast("double").alias("original_qty"), F.lit("Approved").alias("status"),
                     F.lit("").alias("notes"))
        )
    )
    return j.select("indent_no", "line_id", F.explode(parts).alias("p")).select("indent_no", "line_id", "p.*")


def indent_note_log(
    indents: DataFrame, notes: DataFrame, held: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Each indent's information requests, newest first, ahead of notes already held.

    ``notes`` rows: (indent_no, seq, requested_fields, message, time, by);
    ``requested_fields`` is kept when it is a list (else empty) and the
    message is trimmed. ``held`` rows (indent_no, position, requested_fields,
    message, time, by) are earlier notes in their stored order. Returns
    (log, rejected): one row per note with its position in the indent's log,
    and the notes naming no raised indent, with a reason. The log stays as
    rows rather than one array per indent, so a very busy indent is never
    gathered into a single value.
    """
    known = indents.select("indent_no").distinct()
    valid = notes.join(known, "indent_no", "left_semi")
    rejected = notes.join(known, "indent_no", "left_anti").withColumn("reason", F.lit("unknown_indent"))
    cols = ["indent_no", "requested_fields", "message", "time", "by"]
    fresh = valid.select(
        "indent_no",
        F.coalesce(F.col("requested_fields"), F.array().cast("array<string>")).alias("requested_fields"),
        strip(F.col("message")).alias("message"),
        "time",
        "by",
        F.lit(0).alias("_tier"),
        (-F.col("seq")).alias("_order"),
    )
    if held is not None:
        fresh = fresh.unionByName(
            held.select(*cols, F.lit(1).alias("_tier"), F.col("position").cast("long").alias("_order"))
        )
    w = Window.partitionBy("indent_no").orderBy("_tier", "_order")
    log = fresh.withColumn("position", F.row_number().over(w)).select("indent_no", "position", *cols[1:])
    return log, rejected


def line_approvals(log: DataFrame) -> DataFrame:
    """Every requested line with the quantity that the last stores check naming it approved.

    A later check that leaves a line out does not undo its approval. When one
    check names a line twice, its last entry counts. Lines without an id can't
    be named, so they stay unchecked.
    """
    checks = log.filter(F.col("action") == "stores_check").select(
        "indent_no", "seq", "actor", "action_date", F.posexplode("items").alias("_pos", "c")
    )
    last = checks.filter(F.col("c.line_id").isNotNull()).groupBy("indent_no", F.col("c.line_id").alias("line_id")).agg(
        F.max(F.struct("seq", "_pos", F.col("c.qty").alias("qty"), "actor", "action_date")).alias("_c")
    )
    lines = indent_intake(log).select("indent_no", "line_no", "line_id", "item_code", F.col("qty").alias("requested_qty"))
    return lines.join(last, ["indent_no", "line_id"], "left").select(
        "indent_no", "line_no", "line_id", "item_code", "requested_qty",
        F.coalesce("_c.qty", F.lit(0.0)).alias("approved_qty"),
        F.col("_c").isNotNull().alias("checked"),
        F.col("_c.actor").alias("checked_by"),
        F.col("_c.action_date").alias("checked_date"),
    )


def fulfilment(approvals: DataFrame, issues: DataFrame, state: DataFrame) -> DataFrame:
    """Requested, approved and issued quantity per indent and item, and what is still to be issued.

    Takes :func:`line_approvals`, the quantities issued (indent_no, item_code,
    qty_issued) and :func:`approval_state`. Requests and issues are stacked and
    summed together, so items without a code need no special join. Issues
    that name no indent are left out.
    """
    none = F.lit(0).cast(QTY)

    def qty(c: str) -> Column:
        return nz(F.round(F.col(c), 4).cast(QTY)).cast(QTY)

    rows = approvals.select(
        "indent_no", "item_code", qty("requested_qty").alias("requested"), qty("approved_qty").alias("approved"), none.alias("issued")
    ).unionByName(
        issues.filter(F.col("indent_no") != "").select(
            "indent_no", "item_code", none.alias("requested"), none.alias("approved"), nz(F.col("qty_issued")).cast(QTY).alias("issued")
        )
    )
    totals = rows.groupBy("indent_no", "item_code").agg(*[F.sum(c).cast(QTY).alias(c) for c in ("requested", "approved", "issued")])
    left = F.col("approved") - F.col("issued")
    return totals.join(state.select("indent_no", "status", "po_number"), "indent_no", "left").select(
        "indent_no", "item_code", "requested", "approved", "issued",
        F.greatest(left, none).cast(QTY).alias("to_issue"),
        F.greatest(-left, none).cast(QTY).alias("unapproved_issue"),
        "status", "po_number",
    )


DECISIONS = {"pm_approve": "Escalated", "md_approve": "Approved", "reject": "Rejected", "raise_po": "PO Raised"}


def decision_state(log: DataFrame, decisions: dict[str, str] = DECISIONS) -> DataFrame:
    """Purchasing's decision on every raised indent.

    ``decisions`` maps log actions to Escalated, Approved, Rejected and PO
    Raised; other actions are ignored. An approval clears an earlier rejection
    and the other way round, so only the later of the two is shown.
    """
    named = F.create_map(*[F.lit(x) for pair in decisions.items() for x in pair])
    actor = F.when(is_blank(F.col("actor")), F.lit("Administrator")).otherwise(strip(F.col("actor")))
    reason = F.when(
        F.col("remarks").isNull() | (F.col("remarks") == ""), F.lit("Rejected by purchase manager.")
    ).otherwise(strip(F.col("remarks")))
    made = log.filter(F.col("action").isin(*decisions)).select(
        "indent_no", named[F.col("action")].alias("decision"),
        F.struct("seq", actor.alias("by"), F.col("created_at").alias("on"), reason.alias("reason")).alias("d"),
    )

    def latest(decision: str) -> Column:
        return F.max(F.when(F.col("decision") == decision, F.col("d")))

    state = made.groupBy("indent_no").agg(
        F.max(F.struct("d.seq", "decision"))["decision"].alias("status"),
        latest("Approved").alias("a"), latest("Rejected").alias("r"), latest("Escalated").alias("e"), latest("PO Raised").alias("p"),
    )
    approved = F.col("r").isNull() | (F.col("a.seq") > F.col("r.seq"))
    rejected = F.col("a").isNull() | (F.col("r.seq") > F.col("a.seq"))
    return raises(log).select("indent_no").distinct().join(state, "indent_no", "left").select(
        "indent_no", F.coalesce("status", F.lit("Pending")).alias("status"),
        F.when(approved, F.col("a.by")).alias("approved_by"), F.when(approved, F.col("a.on")).alias("approved_on"),
        F.when(rejected, F.col("r.by")).alias("rejected_by"), F.when(rejected, F.col("r.on")).alias("rejected_on"),
        F.when(rejected, F.col("r.reason")).alias("reject_reason"),
        F.col("e.by").alias("escalated_by"), F.col("e.on").alias("escalated_on"), F.col("p.on").alias("po_on"),
    )
