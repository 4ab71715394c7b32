"""The purchasing change feed: invoices become bills, receipts become stock.

Feed rows are events ``(seq, event_time, kind, source_id, invoice, receipt)``;
a replayed delivery repeats a row with the same ``seq``, so every job first
keeps one row per ``seq``.

Invoice sync is expressed as a *mergeable summary* per invoice id: for each
field, the (seq, value) of the latest event that may set it, plus the first
event. Merging two summaries takes the min of firsts and the max of lasts, so
the result does not depend on how events are split into batches, on replays,
or on late arrival. The batch job and the streaming job share it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, PCT, cents_of_double, money_from_double
from ledgerloom.functions.text import serial_number, strip
from ledgerloom.operators.orders import live
from ledgerloom.operators.positions import with_position
from ledgerloom.session import new_work_dir

INVOICE, RECEIPT = "invoice", "receipt"
INVOICE_STATUSES = ("Pending", "Approved", "Paid", "On Hold")
SPLIT_FIELDS = ("cgstPct", "cgstAmt", "sgstPct", "sgstAmt", "igstPct", "igstAmt")
SPLIT_COLUMNS = {
    "cgst_pct": "cgstPct",
    "cgst_amt": "cgstAmt",
    "sgst_pct": "sgstPct",
    "sgst_amt": "sgstAmt",
    "igst_pct": "igstPct",
    "igst_amt": "igstAmt",
}


def given(c: Column) -> Column:
    """Text that is present: not NULL and not empty."""
    return c.isNotNull() & (c != "")


def text_or(c: Column, fallback: Column) -> Column:
    return F.when(given(c), c).otherwise(fallback)


def number_or(c: Column, fallback: Column) -> Column:
    """A feed number unless NULL or zero."""
    return F.when(c.isNotNull() & (c != 0), c).otherwise(fallback)


def distinct_events(events: DataFrame, kind: str) -> DataFrame:
    """One row per seq of one kind; replays are exact copies."""
    return events.filter(F.col("kind") == kind).dropDuplicates(["seq"])


def map_invoices(invoices: DataFrame, tag: str = "Sync") -> DataFrame:
    """Map invoice events to the bill shape, with the documented fallbacks."""
    def i(field: str) -> Column:
        return F.col(f"invoice.{field}")

    status = text_or(i("status"), F.lit("Pending"))
    notes = F.when(given(i("notes")), F.concat(F.lit(" | "), i("notes"))).otherwise(F.lit(""))
    tagged = strip(F.concat(F.lit(f"[{tag} "), status, F.lit("] "), F.coalesce(i("material"), F.lit("")), notes))
    return invoices.select(
        "seq",
        "event_time",
        i("id").alias("source_ref"),
        text_or(i("vendorName"), F.lit("Unknown")).alias("vendor"),
        given(i("vendorName")).alias("vendor_given"),
        text_or(i("poNumber"), text_or(i("poId"), F.lit(""))).alias("po_number"),
        (given(i("poNumber")) | given(i("poId"))).alias("po_given"),
        text_or(i("invNumber"), i("id")).alias("inv_number"),
        text_or(i("invDate"), text_or(F.substring(i("createdAt"), 1, 10), F.lit(""))).alias("inv_date"),
        money_from_double(number_or(i("basicAmount"), number_or(i("amount"), F.lit(0.0)))).alias("basic_amount"),
        money_from_double(number_or(i("gstAmount"), F.lit(0.0))).alias("gst_amount"),
        money_from_double(number_or(i("totalAmount"), number_or(i("amount"), F.lit(0.0)))).alias("total_amount"),
        *[F.coalesce(i(f), F.lit(0.0)).alias(f) for f in SPLIT_FIELDS],
        F.when(i("trackerType") == "wo", F.lit("wo")).otherwise(F.lit("po")).alias("tracker_type"),
        text_or(i("remarks"), tagged).alias("remarks"),
        i("projectName").alias("project_name"),
        i("status").alias("status"),
    )


def invoices_to_bills(events: DataFrame, tag: str = "Sync") -> DataFrame:
    m = map_invoices(distinct_events(events, INVOICE), tag)
    return m.select(
        "seq", "source_ref", "vendor", "po_number", "inv_number", "inv_date",
        "basic_amount", "gst_amount", "total_amount", "tracker_type", "remarks",
    )


# -- invoice sync -------------------------------------------------------------

_LASTS = {
    "vendor": ("vendor", "vendor_given"),
    "po_number": ("po_number", "po_given"),
    "inv_number": ("inv_number", None),
    "basic_amount": ("basic_amount", "basic_amount > 0"),
    "total_amount": ("total_amount", "total_amount > 0"),
    "remarks": ("remarks", None),
    **{f: (f, f"{f} > 0") for f in SPLIT_FIELDS},
}


def event_summaries(mapped: DataFrame) -> DataFrame:
    """Each mapped event as a one-event summary (see :func:`merge_summaries`)."""
    first = F.struct(
        F.col("seq").alias("seq"),
        *[F.col(c) for c in ("vendor", "po_number", "inv_number", "inv_date", "basic_amount",
                             "gst_amount", "total_amount", "tracker_type", "remarks", "project_name", *SPLIT_FIELDS)],
    )
    cols = [F.col("source_ref"), first.alias("first")]
    for name, (field, cond) in _LASTS.items():
        value = F.struct(F.col("seq").alias("seq"), F.col(field).alias("v"))
        cols.append((F.when(F.expr(cond), value) if cond else value).alias(f"last_{name}"))
    return mapped.select(*cols)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine summaries per invoice id: earliest first event, latest setters."""
    return summaries.groupBy("source_ref").agg(
        F.min("first").alias("first"), *[F.max(f"last_{n}").alias(f"last_{n}") for n in _LASTS]
    )


def identified(mapped: DataFrame) -> DataFrame:
    """Invoice events that carry an upstream id; others cannot be synced."""
    return mapped.filter(given(F.col("source_ref")))


def summarize_invoices(events: DataFrame, tag: str = "Sync") -> DataFrame:
    return merge_summaries(event_summaries(identified(map_invoices(distinct_events(events, INVOICE), tag))))


def resolve_projects(names: DataFrame, sites: DataFrame, default_code: str = "HO") -> DataFrame:
    """Map each distinct free-text ``project_name`` to a site id.

    A non-blank name matches the lowest-id site (active or not) whose name or
    code contains it, ignoring case, with % and _ as wildcards. Otherwise the
    default-code site, then the lowest active site, then 0. The site list is
    a small dimension; the contains-match is a non-equi join Spark plans as a
    broadcast nested loop when the measured size of the sites allows.
    """
    distinct = names.select("project_name").distinct()
    pattern = F.concat(F.lit("%"), F.lower(F.replace(F.col("project_name"), F.lit("\\"), F.lit("\\\\"))), F.lit("%"))
    s = sites.select(F.col("id").alias("_sid"), F.lower("name").alias("_sn"), F.lower("code").alias("_sc"))
    cond = given(F.col("project_name")) & (
        F.expr("_sn like _p") | F.expr("_sc like _p")
    )
    matched = (
        distinct.withColumn("_p", pattern)
        .join(s, cond, "left")
        .groupBy("project_name")
        .agg(F.min("_sid").alias("_match"))
    )
    fallback = F.coalesce(
        sites.filter(F.col("code") == F.lit(default_code)).agg(F.min("id")).scalar(),
        sites.filter(F.col("is_active") == F.lit(True)).agg(F.min("id")).scalar(),
        F.lit(0).cast("long"),
    )
    return matched.select("project_name", F.coalesce(F.col("_match"), fallback).cast("bigint").alias("project_id"))


def live_targets(bills: DataFrame) -> DataFrame:
    """Per upstream id, the live bill carrying it (lowest numeric serial)."""
    b = live(bills).filter(given(F.col("source_ref")))
    return b.groupBy("source_ref").agg(
        F.min(F.struct(serial_number(F.col("sl")).alias("n"), F.col("sl"))).alias("_t")
    ).select("source_ref", F.col("_t.sl").alias("target_sl"))


def finalize_sync(summary: DataFrame, bills: DataFrame, sites: DataFrame, default_code: str = "HO") -> DataFrame:
    """Final bill state per invoice id: updated live bill, or a new bill.

    New bills are numbered after the greatest numeric serial (deleted bills
    included) in the order of their first event.
    """
    targets = live_targets(bills)
    stored = bills.select(
        F.col("sl").alias("target_sl"),
        F.struct(
            "vendor", "po_number", "inv_number", "basic_amount", "total_amount", "remarks", "project_id",
            *SPLIT_COLUMNS,
        ).alias("_b"),
    )
    # Written once, since updates, new bills and their projects each read it and would merge the feed again.
    out = new_work_dir(bills.sparkSession, "invoice-summaries")
    summary.join(targets, "source_ref", "left").write.parquet(out)
    matched = bills.sparkSession.read.parquet(out)
    updated = matched.filter(F.col("target_sl").isNotNull()).join(stored, "target_sl", "left")
    inserted = matched.filter(F.col("target_sl").isNull())

    def last(name: str) -> Column:
        return F.col(f"last_{name}.v")

    def split(old: Callable[[str], Column]) -> list[Column]:
        """Each field of the tax split: the latest positive value of the feed, else the old one."""
        kinds = {c: PCT if c.endswith("pct") else MONEY for c in SPLIT_COLUMNS}
        return [
            F.coalesce(F.round(last(f), kinds[c].scale).cast(kinds[c]), F.round(old(c), kinds[c].scale).cast(kinds[c])).alias(c)
            for c, f in SPLIT_COLUMNS.items()
        ]

    upd = updated.select(
        "source_ref",
        F.col("target_sl").alias("sl"),
        F.lit("updated").alias("action"),
        F.coalesce(last("vendor"), F.col("_b.vendor")).alias("vendor"),
        F.coalesce(last("po_number"), F.col("_b.po_number")).alias("po_number"),
        last("inv_number").alias("inv_number"),
        F.coalesce(last("basic_amount"), F.col("_b.basic_amount")).cast(MONEY).alias("basic_amount"),
        F.coalesce(last("total_amount"), F.col("_b.total_amount")).cast(MONEY).alias("total_amount"),
        last("remarks").alias("remarks"),
        F.col("_b.project_id").alias("project_id"),
        F.lit(None).cast("string").alias("tracker_type"),
        F.lit(None).cast("string").alias("inv_date"),
        F.lit(None).cast(MONEY).alias("gst_amount"),
        *split(lambda c: F.col(f"_b.{c}")),
    )
    projects = resolve_projects(
        inserted.select(F.col("first.project_name").alias("project_name")), sites, default_code
    )
    top = bills.agg(F.coalesce(F.max(serial_number(F.col("sl"))), F.lit(0))).scalar()
    # Only the new bills' own fields are sorted and numbered, not the summaries behind them.
    new = inserted.select(
        "source_ref",
        F.lit("inserted").alias("action"),
        F.coalesce(last("vendor"), F.col("first.vendor")).alias("vendor"),
        F.coalesce(last("po_number"), F.col("first.po_number")).alias("po_number"),
        last("inv_number").alias("inv_number"),
        F.coalesce(last("basic_amount"), F.col("first.basic_amount")).cast(MONEY).alias("basic_amount"),
        F.coalesce(last("total_amount"), F.col("first.total_amount")).cast(MONEY).alias("total_amount"),
        last("remarks").alias("remarks"),
        F.col("first.tracker_type").alias("tracker_type"),
        F.col("first.inv_date").alias("inv_date"),
        F.col("first.gst_amount").cast(MONEY).alias("gst_amount"),
        *split(lambda c: F.col(f"first.{SPLIT_COLUMNS[c]}")),
        F.col("first.seq").alias("_seq"),
        F.col("first.project_name").alias("project_name"),
    )
    numbered = with_position(new, [F.col("_seq")], name="_new_sl", start=top + 1)
    projects = projects.select(F.col("project_name").alias("_pname"), "project_id")
    ins = numbered.join(projects, F.col("project_name").eqNullSafe(F.col("_pname")), "left").withColumn(
        "sl", F.col("_new_sl").cast("decimal(38,0)").cast("string")
    )
    return upd.unionByName(ins.select(upd.columns))


SYNC_RESULT_COLUMNS = [
    "source_ref", "sl", "action", "vendor", "po_number", "inv_number", "basic_amount", "total_amount",
    "remarks", "project_id",
]


def invoice_sync(events: DataFrame, bills: DataFrame, sites: DataFrame, tag: str = "Sync", default_code: str = "HO") -> DataFrame:
    """Final state and action of every invoice id named by the feed.

    Besides the bill fields, inserted bills carry the type, invoice date and
    tax amount of their first event (NULL on updated bills, which keep theirs).
    """
    return finalize_sync(summarize_invoices(events, tag), bills, sites, default_code)


INSERTED, UPDATED, KEPT = "inserted", "updated", "kept"


def synced_bills(bills: DataFrame, synced: DataFrame) -> DataFrame:
    """The complete next bills table, with ``change``: inserted, updated or kept.

    Updated bills take the synced fields; inserted bills are added as new,
    live rows with ``is_new`` true; all others keep every stored value.
    """
    fields = [
        "vendor", "po_number", "inv_number", "basic_amount", "total_amount", "remarks", "project_id", *SPLIT_COLUMNS,
    ]
    upd = synced.filter(F.col("action") == UPDATED).select(
        "sl", F.lit(UPDATED).alias("change"), *[F.col(f).alias(f"_s_{f}") for f in fields]
    )
    kept = bills.join(upd, "sl", "left")
    kept = kept.withColumns({f: F.coalesce(F.col(f"_s_{f}"), F.col(f)) for f in fields}).drop(*[f"_s_{f}" for f in fields])
    kept = kept.withColumn("change", F.coalesce(F.col("change"), F.lit(KEPT)))
    extra = [c for c in ("tracker_type", "inv_date", "gst_amount") if c in synced.columns]
    new = synced.filter(F.col("action") == INSERTED).select("sl", "source_ref", *fields, *extra)
    new = new.withColumns({"is_new": F.lit(True), "is_deleted": F.lit(False), "change": F.lit(INSERTED)})
    return kept.unionByName(new, allowMissingColumns=True)


def apply_sync(bills: DataFrame, synced: DataFrame, updates: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The next bills table (see :func:`synced_bills`) and department records after a sync.

    Each inserted bill gets an empty department record.
    """
    next_updates = None
    if updates is not None:
        empty = synced.filter(F.col("action") == INSERTED).select("sl")
        next_updates = updates.unionByName(empty, allowMissingColumns=True)
    return synced_bills(bills, synced).drop("change"), next_updates


def reconcile_invoices(events: DataFrame, bills: DataFrame, tag: str = "Sync") -> DataFrame:
    """Upstream invoices against the live bills that carry their ids, one row per id on either side.

    An invoice stands as its latest event has it. ``differences`` names the
    fields that this event would change in the bill; outcome is 'missing' (no
    live bill), 'unknown' (the feed never names the bill's id), 'differs' or
    'matched'. Both sides are reduced to one row per id before they meet.
    """
    fields = ["vendor", "po_number", "inv_number", "basic_amount", "total_amount"]
    mapped = identified(map_invoices(events.filter(F.col("kind") == INVOICE), tag))
    latest = mapped.groupBy("source_ref").agg(
        F.max(F.struct("seq", *fields, "vendor_given", "po_given")).alias("up")
    )
    serial = serial_number(F.col("sl"))
    held = live(bills).filter(given(F.col("source_ref"))).groupBy("source_ref").agg(
        F.min(F.struct(serial.isNull().alias("text"), serial.alias("n"), "sl", *fields)).alias("bill"),
        F.count(F.lit(1)).alias("live_bills"),
    )
    sets = {
        "vendor": F.col("up.vendor_given"),
        "po_number": F.col("up.po_given"),
        "inv_number": F.lit(True),
        "basic_amount": F.col("up.basic_amount") > 0,
        "total_amount": F.col("up.total_amount") > 0,
    }
    changed = [F.when(sets[f] & ~F.col(f"up.{f}").eqNullSafe(F.col(f"bill.{f}")), F.lit(f)) for f in fields]
    both = F.col("up").isNotNull() & F.col("bill").isNotNull()
    j = latest.join(held, "source_ref", "full").withColumn(
        "differences",
        F.when(both, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>")),
    )
    outcome = (
        F.when(F.col("bill").isNull(), F.lit("missing"))
        .when(F.col("up").isNull(), F.lit("unknown"))
        .when(F.size("differences") > 0, F.lit("differs"))
        .otherwise(F.lit("matched"))
    )
    return j.select(
        "source_ref", F.col("bill.sl").alias("sl"), outcome.alias("outcome"), "differences",
        F.coalesce("live_bills", F.lit(0)).cast("bigint").alias("live_bills"),
        F.col("up.total_amount").alias("upstream_total"),
        F.col("bill.total_amount").alias("bill_total"),
    )


def hold_requests(events: DataFrame, opens: str = "On Hold", resolves: tuple[str, ...] = ("Approved", "Paid")) -> DataFrame:
    """Current state of the query that each held invoice raises.

    The first hold opens the query; a later ``resolves`` status resolves it, a
    later hold opens it again and clears who resolved it and when. Any other
    status is refused and changes nothing. Rows before the first hold belong
    to no query.
    """
    e = distinct_events(events, INVOICE).select("source_id", "seq", "event_time", F.col("invoice.status").alias("_to"))
    order = Window.partitionBy("source_id").orderBy("seq")
    opened = F.max(F.coalesce(F.col("_to") == opens, F.lit(False))).over(order)
    e = e.withColumn("_open", opened)
    e = e.withColumn("_valid", F.when(F.col("_open") & F.col("_to").isin(opens, *resolves), F.col("_to")))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_from", F.last("_valid", ignorenulls=True).over(before)).filter("_open")
    last = F.max(F.when(F.col("_valid").isNotNull(), F.struct("seq", "_valid", "event_time")))
    state = e.groupBy("source_id").agg(
        last.alias("_last"),
        F.min(F.struct("seq", "event_time"))["event_time"].alias("opened_at"),
        F.count_if((F.col("_valid") == opens) & F.col("_from").isin(*resolves)).alias("reopened"),
        F.count_if(F.col("_valid").isNull()).alias("refused"),
    )
    resolved = F.col("_last._valid") != opens
    return state.select(
        "source_id",
        F.when(resolved, F.lit("resolved")).otherwise(F.lit("open")).alias("status"),
        "opened_at",
        F.when(resolved, F.col("_last._valid")).alias("resolved_by"),
        F.when(resolved, F.col("_last.event_time")).alias("resolved_at"),
        "reopened",
        "refused",
    )


def new_invoice_serials(events: DataFrame, bills: DataFrame) -> DataFrame:
    """Consecutive serials for invoice ids no live bill carries, by first seq."""
    inv = (
        events.filter((F.col("kind") == INVOICE) & given(F.col("invoice.id")))
        .groupBy(F.col("invoice.id").alias("source_id"))
        .agg(F.min("seq").alias("_first"))
    )
    carried = live(bills).filter(given(F.col("source_ref"))).select(F.col("source_ref").alias("source_id"))
    fresh = inv.join(carried, "source_id", "left_anti")
    top = bills.agg(F.coalesce(F.max(serial_number(F.col("sl"))), F.lit(0))).scalar()
    numbered = with_position(fresh, [F.col("_first")], name="_n", start=top + 1)
    return numbered.select("source_id", F.col("_n").cast("decimal(38,0)").cast("string").alias("sl"))


# -- receipts -----------------------------------------------------------------

def first_receipts(events: DataFrame) -> DataFrame:
    """One row per receipt id, taken at its lowest seq (replays and repeats collapse)."""
    r = events.filter(F.col("kind") == RECEIPT)
    best = r.groupBy("source_id").agg(F.min(F.struct("seq", "event_time", "receipt")).alias("_r"))
    return best.select("source_id", "_r.seq", "_r.event_time", "_r.receipt")


def receipt_movements(events: DataFrame, stock: DataFrame) -> DataFrame:
    """Each positive receipt as a priced stock receipt of the item named by its material."""
    r = first_receipts(events).filter(F.col("receipt.receivedQty") > 0)
    qty = F.col("receipt.receivedQty")
    total, per = F.col("receipt.poTotal"), F.col("receipt.poQty")
    rate = F.when(total.isNull() | (total == 0) | per.isNull() | (per == 0), F.lit(0.0)).otherwise(total / per)
    m = r.select(
        "source_id", "seq",
        strip(F.col("receipt.material")).alias("item_code"),
        qty.alias("qty"),
        rate.alias("rate"),
        F.to_date("event_time").alias("txn_date"),
        F.col("receipt.unit").alias("_unit"),
    ).withColumn("value", cents_of_double(F.col("qty") * F.col("rate")))
    known = stock.select(F.col("item_code"), F.lit(True).alias("_known")).dropDuplicates(["item_code"])
    j = m.join(known, "item_code", "left")
    new = F.col("_known").isNull()
    return j.select(
        "source_id", "seq", "item_code", "qty", "rate", "value", "txn_date",
        new.alias("new_item"),
        F.when(new, F.lit("Procured")).alias("category"),
        F.when(new, text_or(F.col("_unit"), F.lit("Nos"))).alias("unit"),
        F.when(new, F.lit(0.0)).alias("gst_pct"),
    )


def receipt_status(events: DataFrame, cumulative: bool = False) -> DataFrame:
    """Received or partial per receipt; each order takes its last receipt's status.

    By default a receipt is judged on its own quantity, not on what earlier
    receipts of the order brought (``cumulative=True`` adds them up).
    """
    r = first_receipts(events).select(
        "source_id", "seq",
        F.col("receipt.poId").alias("po_id"),
        F.coalesce(F.col("receipt.receivedQty"), F.lit(0.0)).alias("_q"),
        F.coalesce(F.col("receipt.poQty"), F.lit(0.0)).alias("_of"),
        F.col("receipt.qualityStatus").alias("_quality"),
    )
    if cumulative:
        w = Window.partitionBy("po_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        r = r.withColumn("_q", F.sum("_q").over(w))
    r = r.withColumn(
        "status", F.when(F.col("_q") >= F.col("_of"), F.lit("Received")).otherwise(F.lit("Partially Received"))
    )
    last = r.groupBy("po_id").agg(F.max(F.struct("seq", "status")).alias("_last"))
    j = r.join(last, r["po_id"].eqNullSafe(last["po_id"]), "left").drop(last["po_id"])
    return j.select(
        "source_id", "po_id", "status",
        text_or(F.col("_quality"), F.lit("Accepted")).alias("quality"),
        F.col("_last.status").alias("order_status"),
    )


# Statuses each record kind accepts, and the milestone each status stamps.
LIFECYCLES = {
    "invoice": (INVOICE_STATUSES, {"Approved": "approved_at", "Paid": "paid_at", "On Hold": "hold_at"}),
    "order": (
        ("Issued", "Sent", "Partially Received", "Received", "Cancelled"),
        {"Sent": "sent_at", "Received": "received_at", "Partially Received": "received_at", "Cancelled": "cancelled_at"},
    ),
    "certification": (
        ("Draft", "Submitted", "Certified", "Rework Required"),
        {"Certified": "certified_at", "Rework Required": "rework_at"},
    ),
}


def lifecycle_state(events: DataFrame, key: str, statuses: tuple[str, ...], milestones: dict[str, str]) -> DataFrame:
    """Current status and milestone times per record from (key, seq, event_time, status) events.

    Statuses outside ``statuses`` (compared exactly) are rejected and change
    nothing; each milestone is the time of the last event that set it.
    """
    known = F.col("status").isin(*statuses)
    aggs = [F.max(F.when(known, F.struct("seq", "status")))["status"].alias("status")]
    for column in dict.fromkeys(milestones.values()):
        setters = [s for s, c in milestones.items() if c == column]
        aggs.append(
            F.max(F.when(F.col("status").isin(*setters), F.struct("seq", "event_time")))["event_time"].alias(column)
        )
    aggs.append(F.count_if(~F.coalesce(known, F.lit(False))).alias("rejected"))
    return events.groupBy(key).agg(*aggs)


def lifecycle_status(events: DataFrame) -> DataFrame:
    """Current status and milestone times per invoice id from its status events."""
    inv = distinct_events(events, INVOICE).select(
        "seq", "event_time", F.col("invoice.id").alias("source_id"), F.col("invoice.status").alias("status")
    )
    statuses, milestones = LIFECYCLES["invoice"]
    return lifecycle_state(inv, "source_id", statuses, milestones)


def record_validation(events: DataFrame) -> DataFrame:
    """Check each feed record (one per seq) against its kind's required fields and value rules.

    Invoices and receipts follow :data:`ledgerloom.operators.quality.RULES`;
    records of any other kind have nothing to check.
    """
    from ledgerloom.operators.quality import RULES, check_records

    e = events.dropDuplicates(["seq"])
    inv_missing, inv_reason = check_records(e, RULES["invoice"], "invoice.")
    rec_missing, rec_reason = check_records(e, RULES["receipt"], "receipt.")
    is_inv, is_rec = F.col("kind") == INVOICE, F.col("kind") == RECEIPT
    missing = F.when(is_inv, inv_missing).when(is_rec, rec_missing).otherwise(F.array().cast("array<string>"))
    reason = F.when(is_inv, inv_reason).when(is_rec, rec_reason)
    out = e.select("seq", F.col("kind").alias("entity"), missing.alias("missing"), reason.alias("reason"))
    return out.select("seq", "entity", F.col("reason").isNull().alias("valid"), "missing", "reason")
