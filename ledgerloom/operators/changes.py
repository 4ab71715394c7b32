"""Table changes as set operations: patches with audit, upserts, deletes.

Tables are immutable DataFrames; a change takes a table and a batch of
changes and returns the next table (plus counts). Patches travel as rows
``(key, seq, field, value)`` so "absent" and "set to empty" stay distinct,
and repeated keys within one batch apply in ``seq`` order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, QTY, RATE, round2
from ledgerloom.functions.text import is_blank, leading_number, strip
from ledgerloom.operators.orders import live

# Bill header fields a patch may change, in the order audit lines list them.
BILL_CORE_FIELDS = [
    "vendor", "po_number", "po_date", "inv_number", "inv_date", "inv_month",
    "received_date", "basic_amount", "gst_amount", "total_amount",
    "credit_note_num", "credit_note_val", "remarks", "tracker_type",
    "transport_charges", "transport_gst_pct", "transport_gst_amt", "other_charges", "other_charges_desc",
]
# Department-record fields a patch may change, in audit order.
BILL_DEPT_FIELDS = [
    "store_handover_date", "store_recv_date", "store_remarks",
    "ho_received_date", "qs_received_date", "doc_ctrl_remarks",
    "qs_certified_date", "qs_gross", "qs_tax", "qs_total",
    "advance_recovered", "credit_note_amt",
    "retention_money", "tds_deduction", "other_deductions",
    "total_deductions",
    "certified_net", "payment_cert", "qs_remarks",
    "proc_date", "proc_verify_date", "proc_received_date",
    "mgmt_approval_date", "proc_remarks", "accts_jv_date",
    "accts_dept1", "accts_dept2", "transfer_status", "accts_remarks",
    "transferred", "payment_status", "paid_amount", "balance_to_pay", "payment_date",
]
HISTORY_ITEMS = 5


def _as_type(value: Column, dtype: str) -> Column:
    """Patch text as the column's type; a number counts as far as it can be read, else 0."""
    if dtype.startswith("decimal") or dtype in ("double", "float", "int", "bigint", "smallint"):
        return F.coalesce(leading_number(value, dtype), F.lit(0).cast(dtype))
    if dtype == "string":
        return F.coalesce(value, F.lit(""))
    return value.try_cast(dtype)


def apply_field_patches(
    target: DataFrame, key: str, patches: DataFrame, allowed: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Set each allowed, present field to its last patched value (by seq).

    ``patches``: (key, seq, field, value). Returns (next table, accepted
    patches). Fields outside ``allowed`` or absent from the table are left
    alone; a field patched to NULL is present and stored as its empty value.
    """
    fields = [f for f in allowed if f in target.columns]
    ok = patches.filter(F.col("field").isin(*fields))
    if not fields:
        return target, ok
    latest = ok.groupBy(key).pivot("field", fields).agg(F.max(F.struct("seq", "value")))
    renamed = latest.select(key, *[F.col(f).alias(f"_p_{f}") for f in fields])
    types = dict(target.dtypes)
    j = target.join(renamed, key, "left")
    j = j.withColumns(
        {
            f: F.when(F.col(f"_p_{f}").isNotNull(), _as_type(F.col(f"_p_{f}.value"), types[f])).otherwise(F.col(f))
            for f in fields
        }
    )
    return j.drop(*[f"_p_{f}" for f in fields]), ok


def patch_bills(
    bills: DataFrame, updates: DataFrame, patches: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Bulk patch of bills: header and department fields, by their allow-lists.

    ``patches``: (sl, seq, dept, action, field, value). Unknown or deleted
    bills are skipped; a missing department record is created. Returns
    (next bills, next department records, applied patches, skipped patches
    with a reason).
    """
    live_sl = live(bills).select("sl")
    known = patches.join(live_sl, "sl", "left_semi")
    skipped = patches.join(live_sl, "sl", "left_anti").withColumn("reason", F.lit("unknown_or_deleted_bill"))
    allowed = BILL_CORE_FIELDS + BILL_DEPT_FIELDS
    skipped = skipped.unionByName(
        known.filter(~F.col("field").isin(*allowed)).withColumn("reason", F.lit("field_not_allowed"))
    )
    present = [f for f in BILL_CORE_FIELDS if f in bills.columns] + [f for f in BILL_DEPT_FIELDS if f in updates.columns]
    known = known.filter(F.col("field").isin(*allowed))
    skipped = skipped.unionByName(
        known.filter(~F.col("field").isin(*present)).withColumn("reason", F.lit("field_not_in_table"))
    )
    next_bills, core = apply_field_patches(bills, "sl", known, BILL_CORE_FIELDS)
    dept_patches = known.filter(F.col("field").isin(*BILL_DEPT_FIELDS))
    missing = dept_patches.select("sl").distinct().join(updates.select("sl"), "sl", "left_anti")
    with_new = updates.unionByName(missing, allowMissingColumns=True)
    next_updates, dept = apply_field_patches(with_new, "sl", dept_patches, BILL_DEPT_FIELDS)
    return next_bills, next_updates, core.unionByName(dept), skipped


def _comparable(c: Column, is_number: Column) -> Column:
    """What a value says: numbers by their value, text as written, with NULL, empty and zero alike."""
    text = F.coalesce(c, F.lit(""))
    number = leading_number(text, "decimal(38,8)")
    zero = F.coalesce(text.try_cast("double") == 0, F.lit(False))
    in_numbers = F.when(F.coalesce(number, F.lit(0)) != 0, number.cast("string")).otherwise("")
    return F.when(is_number, in_numbers).when(zero, "").otherwise(text)


def change_log(
    bills: DataFrame, updates: DataFrame, patches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Field-level audit of bill patches and one history line per patch.

    Returns (diffs, history). diffs: (sl, seq, field, old_value, new_value)
    for every allowed field whose text changes, the old value being the one
    left by earlier patches of the batch. history: (sl, seq, dept, action)
    with the action followed by the first five changes, header fields first;
    only patches that name a department are logged.
    """
    order = {f: i for i, f in enumerate(BILL_CORE_FIELDS + BILL_DEPT_FIELDS)}
    live_sl = live(bills).select("sl")
    p = patches.join(live_sl, "sl", "left_semi").filter(F.col("field").isin(*order))
    current = bills.join(p.select("sl").distinct(), "sl", "left_semi").join(updates, "sl", "left")
    stacked_fields = [f for f in order if f in current.columns]
    stored = current.select(
        "sl",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("v")) for f in stacked_fields])
        ).alias("s"),
    ).select("sl", "s.field", F.col("s.v").alias("stored"))
    j = p.join(stored, ["sl", "field"], "left")
    w = Window.partitionBy("sl", "field").orderBy("seq")
    old = F.when(F.lag("seq").over(w).isNull(), F.col("stored")).otherwise(F.lag("value").over(w))
    diffs = j.withColumn("old_value", old).withColumnRenamed("value", "new_value")
    numeric = F.col("field").isin(*[f for f, kind in current.dtypes if f in order and kind.startswith(("decimal", "int", "bigint", "double"))])
    diffs = diffs.filter(_comparable(F.col("old_value"), numeric) != _comparable(F.col("new_value"), numeric))
    rank = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    item = F.concat(
        F.col("field"), F.lit(': "'), F.coalesce(F.col("old_value"), F.lit("")), F.lit('" → "'),
        F.coalesce(F.col("new_value"), F.lit("")), F.lit('"'),
    )
    per_patch = diffs.groupBy("sl", "seq").agg(
        F.sort_array(F.collect_list(F.struct(rank[F.col("field")].alias("r"), item.alias("t")))).alias("_items")
    )
    heads = patches.join(live_sl, "sl", "left_semi").filter(~is_blank(F.col("dept"))).groupBy("sl", "seq").agg(
        F.min("dept").alias("dept"), F.min("action").alias("action")
    )
    hist = heads.join(per_patch, ["sl", "seq"], "left")
    label = F.coalesce(F.col("action"), F.lit("Updated"))
    first_five = F.array_join(F.transform(F.slice(F.col("_items"), 1, HISTORY_ITEMS), lambda x: x["t"]), "; ")
    history = hist.select(
        "sl", "seq", "dept",
        F.when(F.size(F.coalesce(F.col("_items"), F.array())) > 0, F.concat(label, F.lit(" | "), first_five))
        .otherwise(label)
        .alias("action"),
    )
    return diffs.select("sl", "seq", "field", "old_value", "new_value"), history


def upsert_key_values(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Key-value settings: the last value per key wins; NULL is stored as ''.

    ``current``: (key, value); ``changes``: (key, seq, value). Current rows
    rank before every change.
    """
    base = current.select("key", F.lit(-1).cast("long").alias("seq"), "value")
    merged = base.unionByName(changes.select("key", F.col("seq").cast("long"), "value"))
    return merged.groupBy("key").agg(
        F.coalesce(F.max(F.struct("seq", "value"))["value"], F.lit("")).alias("value")
    )



def apply_deletes(
    bills: DataFrame, bill_keys: DataFrame, orders: DataFrame, order_keys: DataFrame, grns: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Soft-delete bills; remove orders nothing holds, with their lines.

    An order is held by live bills, receipts or amendments (checked against
    the bills before this batch's soft deletes). Returns (next bills, next
    orders, counts per table: deleted and remaining).
    """
    from ledgerloom.operators.orders import deletion_blockers

    to_soft = live(bills).join(bill_keys.select("sl").distinct(), "sl", "left_semi").select(
        "sl", F.lit(True).alias("_del")
    )
    next_bills = bills.join(to_soft, "sl", "left").withColumn(
        "is_deleted", F.coalesce(F.col("_del"), F.col("is_deleted"))
    ).drop("_del")
    free = deletion_blockers(orders, bills, grns).filter("can_delete").select("po_number")
    removable = order_keys.select("po_number").distinct().join(free, "po_number", "left_semi")
    removed = orders.join(removable, "po_number", "left_semi")
    next_orders = orders.join(removable, "po_number", "left_anti")

    flagged = orders.join(removable.select("po_number", F.lit(True).alias("_gone")), "po_number", "left")
    gone = F.coalesce(F.col("_gone"), F.lit(False))
    lines = F.coalesce(F.size("lines"), F.lit(0))
    bills_count = next_bills.join(to_soft, "sl", "left").agg(
        F.count_if(F.col("_del").isNotNull()).alias("deleted"),
        F.count_if(F.col("is_deleted") == F.lit(False)).alias("remaining"),
    ).select(F.lit("bills").alias("table_name"), "deleted", "remaining")
    orders_count = flagged.agg(
        F.count_if(gone).alias("deleted"), F.count_if(~gone).alias("remaining")
    ).select(F.lit("purchase_orders").alias("table_name"), "deleted", "remaining")
    lines_count = flagged.agg(
        F.coalesce(F.sum(F.when(gone, lines)), F.lit(0)).cast("bigint").alias("deleted"),
        F.coalesce(F.sum(F.when(~gone, lines)), F.lit(0)).cast("bigint").alias("remaining"),
    ).select(F.lit("po_lines").alias("table_name"), "deleted", "remaining")
    counts = reduce(DataFrame.unionByName, [bills_count, orders_count, lines_count])
    return next_bills, next_orders, counts


def import_stock_items(stock: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole-row upsert of an item import by trimmed code.

    ``rows``: (seq, item_code, item_name, category, unit, qty, rate, value).
    Rows with a blank code or name are skipped; the last row per code
    replaces the item, with value = qty x rate when not supplied. Returns
    (next catalogue with an ``action`` column, counts of inserted, updated
    and skipped import rows).
    """
    r = rows.withColumns({"item_code": strip(F.col("item_code")), "item_name": strip(F.col("item_name"))})
    bad = is_blank(F.col("item_code")) | is_blank(F.col("item_name"))
    skipped = r.filter(bad)
    good = r.filter(~bad)
    last = good.groupBy("item_code").agg(
        F.max(F.struct("seq", "item_name", "category", "unit", "qty", "rate", "value")).alias("_r")
    )
    value = F.when(F.col("_r.value").isNotNull() & (F.col("_r.value") != 0), F.col("_r.value")).otherwise(
        round2(F.col("_r.qty") * F.col("_r.rate"))
    )
    incoming = last.select(
        "item_code",
        F.col("_r.item_name").alias("_n"), F.col("_r.category").alias("_c"), F.col("_r.unit").alias("_u"),
        F.col("_r.qty").cast(QTY).alias("_q"), value.cast(MONEY).alias("_v"), F.col("_r.rate").cast(RATE).alias("_rt"),
    )
    existing = stock.withColumn("_key", strip(F.col("item_code")))
    j = existing.join(incoming, existing["_key"] == incoming["item_code"], "full").select(
        F.coalesce(existing["item_code"], incoming["item_code"]).alias("item_code"),
        F.when(incoming["item_code"].isNull(), F.lit("kept"))
        .when(existing["item_code"].isNull(), F.lit("inserted"))
        .otherwise(F.lit("updated"))
        .alias("action"),
        *[F.when(incoming["item_code"].isNotNull(), F.col(n)).otherwise(existing[c]).alias(c) for n, c in (
            ("_n", "item_name"), ("_c", "category"), ("_u", "unit"), ("_q", "current_qty"),
            ("_v", "current_value"), ("_rt", "last_rate"))],
        *[existing[c] for c in stock.columns if c not in (
            "item_code", "item_name", "category", "unit", "current_qty", "current_value", "last_rate")],
    )
    # Counts per import row: a new code counts as inserted once, every later row as updated.
    firsts = good.groupBy("item_code").agg(F.min("seq").alias("_first"))
    known = existing.select(F.col("_key").alias("item_code"), F.lit(True).alias("_known")).dropDuplicates(["item_code"])
    g = good.join(firsts, "item_code").join(known, "item_code", "left")
    new_code = F.col("_known").isNull() & (F.col("seq") == F.col("_first"))
    tagged = g.select(F.when(new_code, F.lit("inserted")).otherwise(F.lit("updated")).alias("t")).unionByName(
        skipped.select(F.lit("skipped").alias("t"))
    )
    counts = tagged.agg(*[F.count_if(F.col("t") == n).alias(n) for n in ("inserted", "updated", "skipped")])
    return j, counts
