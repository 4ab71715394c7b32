"""Record validation by declared rules: required fields first, then value checks.

Every missing required field is listed together; when none is missing, the
first failed value check is the reason. Text is missing when NULL or blank
after trimming; a number when NULL (or also when zero, for record kinds
where zero means "not given").
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerloom.functions.text import strip

Check = tuple[str, Callable[[Callable[[str], Column]], Column]]


@dataclass(frozen=True)
class RecordRules:
    """Required fields and ordered value checks (reason, condition that must hold)."""

    required: tuple[str, ...]
    checks: tuple[Check, ...] = field(default_factory=tuple)
    zero_is_missing: bool = False


def _positive(name: str) -> Callable[[Callable[[str], Column]], Column]:
    return lambda f: f(name) > 0


def _not_negative(name: str) -> Callable[[Callable[[str], Column]], Column]:
    return lambda f: f(name) >= 0


# Rules per record kind. Purchasing records use the feed's field names.
RULES: dict[str, RecordRules] = {
    "indent": RecordRules(
        ("material", "category", "qty", "unit", "date", "raisedBy", "priority", "project"),
        (
            ("priority_unknown", lambda f: f("priority").isin("High", "Medium", "Low")),
            ("quantity_not_positive", _positive("qty")),
            ("date_not_yyyy_mm_dd", lambda f: f("date").rlike(r"^\d{4}-\d{2}-\d{2}$")),
        ),
    ),
    "quotation": RecordRules(
        ("indentId", "vendorId", "vendorName", "unitRate", "gstPercent", "deliveryDays", "paymentTerms"),
        (
            ("rate_not_positive", _positive("unitRate")),
            ("tax_negative", _not_negative("gstPercent")),
            ("days_negative", _not_negative("deliveryDays")),
        ),
    ),
    "receipt": RecordRules(
        ("poId", "vendorName", "material", "receivedQty", "unit"),
        (("quantity_negative", _not_negative("receivedQty")),),
    ),
    "invoice": RecordRules(("vendorName", "material", "amount"), (("amount_not_positive", _positive("amount")),)),
    "certification": RecordRules(
        ("grnId", "vendorName", "material", "certifiedQty", "unit"),
        (
            ("quantity_negative", _not_negative("certifiedQty")),
            ("rate_not_numeric", lambda f: f("unitRate").isNull() | (f("unitRate").try_cast("double").isNotNull() & (f("unitRate").try_cast("double") >= 0))),
        ),
    ),
    "direct_order": RecordRules(("vendorName", "material", "qty", "unit", "total"), zero_is_missing=True),
    "synced_receipt": RecordRules(("id", "material"), (("quantity_not_positive", _positive("receivedQty")),)),
    "bill": RecordRules(("vendor",)),
    "order": RecordRules(("po_number", "vendor")),
    "tracker_indent": RecordRules(("indent_no", "raised_by")),
    "stock_item": RecordRules(("item_code", "item_name")),
    "movement": RecordRules(("item_code", "txn_type")),
    "requisition": RecordRules(
        (), (("no_lines_or_mr", lambda f: (F.coalesce(F.size(f("lines")), F.lit(0)) > 0) | (F.coalesce(strip(f("mr_no")), F.lit("")) != "")),)
    ),
}


def _field_type(schema: StructType, path: str):
    dtype = schema
    for part in path.split("."):
        dtype = dtype[part].dataType
    return dtype


def check_records(df: DataFrame, rules: RecordRules, prefix: str = "") -> tuple[Column, Column]:
    """(missing, reason) columns for records whose fields sit under ``prefix``."""

    def f(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    def is_missing(name: str) -> Column:
        c = f(name)
        if isinstance(_field_type(df.schema, f"{prefix}{name}"), StringType):
            return c.isNull() | (strip(c) == "")
        return c.isNull() | (c == 0) if rules.zero_is_missing else c.isNull()

    missing = F.filter(
        F.array(*[F.when(is_missing(n), F.lit(n)) for n in rules.required]).cast("array<string>"),
        lambda x: x.isNotNull(),
    ) if rules.required else F.array().cast("array<string>")
    reason = F.when(F.size(missing) > 0, F.lit("missing"))
    for name, cond in rules.checks:
        reason = reason.when(~F.coalesce(cond(f), F.lit(False)), F.lit(name))
    return missing, reason


def validate_records(df: DataFrame, entity: str, prefix: str = "") -> DataFrame:
    """Add ``missing``, ``reason`` and ``valid`` to records of one kind."""
    missing, reason = check_records(df, RULES[entity], prefix)
    out = df.withColumn("missing", missing).withColumn("reason", reason)
    return out.withColumn("valid", F.col("reason").isNull())


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their reason)."""
    return checked.filter("valid"), checked.filter(~F.col("valid"))
