"""Bill attachments: decoding, storing and listing uploads.

Uploads arrive as base64 text, optionally as a data URL
(``data:<type>;base64,<payload>``). Ingest decodes them with built-in
functions, sanitises file names, and stores bytes with their metadata in
one table of all bills. The inventory reads only its metadata columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_blank
from ledgerloom.sources.publish import publish

UNSAFE_CHARACTERS = r"[^a-zA-Z0-9._\-() ]"


def safe_name(name) -> F.Column:
    """Base name with characters outside a-zA-Z0-9._-() and space replaced by _."""
    base = F.regexp_extract(name, r"([^/\\]*)$", 1)
    return F.regexp_replace(base, UNSAFE_CHARACTERS, "_")


def ingest_attachments(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode uploads: (sl, name, type, data) -> (stored files, rejected).

    A data-URL prefix is dropped before decoding; undecodable payloads are
    rejected with a reason instead of failing the job.
    """
    payload = F.when(F.col("data").startswith("data:"), F.substring_index(F.col("data"), ",", -1)).otherwise(
        F.col("data")
    )
    mime = F.when(
        F.col("data").startswith("data:"), F.regexp_extract(F.col("data"), r"^data:([^;,]*)", 1)
    ).otherwise(F.col("type"))
    decoded = uploads.select(
        "sl",
        safe_name(F.col("name")).alias("name"),
        F.coalesce(mime, F.lit("")).alias("type"),
        F.try_to_binary(F.regexp_replace(payload, r"\s", ""), F.lit("base64")).alias("content"),
        is_blank(F.col("data")).alias("_empty"),
    )
    ok = decoded.filter(F.col("content").isNotNull() & ~F.col("_empty"))
    size, now = F.length("content").cast("long").alias("size"), F.current_timestamp().alias("stored_at")
    stored = ok.select("sl", "name", "type", size, now, "content")
    rejected = decoded.filter(F.col("content").isNull() | F.col("_empty")).select(
        "sl", "name", F.when(F.col("_empty"), F.lit("empty")).otherwise(F.lit("not_base64")).alias("reason")
    )
    return stored, rejected


def store_attachments(uploads: DataFrame, root: str) -> str:
    """Publish the tables ``attachments`` and ``rejected`` together under ``root``; returns the version's folder."""
    stored, rejected = ingest_attachments(uploads)
    return publish({"attachments": stored, "rejected": rejected}, root)[0]


def attachment_inventory(attachments: DataFrame) -> DataFrame:
    """Serial of the bill, name, type, size and time of storing of each attachment; contents are not read."""
    return attachments.select("sl", "name", "type", "size", "stored_at")
