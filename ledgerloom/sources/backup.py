"""Merging an older backup of office records into the current ones, by a policy for each kind of record."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Policy:
    """How records of one kind merge.

    ``key`` names them. Of repeated keys on one side, the first or the last record counts. Where both
    sides have a key, the backup wins or the current record stays. ``needs_body`` skips backup records
    without content; ``emptied`` says whether a full replacement first drops the current records.
    """

    key: str
    last_counts: bool = False
    backup_wins: bool = False
    needs_body: bool = False
    emptied: bool = True


POLICIES = {
    "history": Policy("history_id"),
    "file": Policy("file_id", needs_body=True),
    "setting": Policy("label", last_counts=True, backup_wins=True, emptied=False),
}


def merge_backup(records: DataFrame, policies: dict[str, Policy] = POLICIES, replace: bool = False) -> DataFrame:
    """The records after the merge: kind, record_key, restored, and the columns of ``records``.

    ``records`` has both sides, told apart by ``in_backup``, in the order of ``seq``. Records of other
    kinds or without a key are left out. ``restored`` marks those whose values come from the backup. With
    ``replace``, kinds that their policy empties have only what the backup holds. Merging a backup again
    changes no value. Each side is reduced to one record per key before the shuffle.
    """
    merged = []
    for kind, policy in policies.items():
        own = records.where(F.col("kind") == kind).where(F.col(policy.key).isNotNull())
        if policy.needs_body:
            own = own.where("NOT in_backup OR coalesce(body, '') <> ''")
        if replace and policy.emptied:
            own = own.where("in_backup")
        row = F.struct(*records.columns)
        pick = F.max_by if policy.last_counts else F.min_by
        sides = own.groupBy(F.col(policy.key).cast("string").alias("record_key")).agg(
            pick(F.when(~F.col("in_backup"), row), F.when(~F.col("in_backup"), F.col("seq"))).alias("current"),
            pick(F.when(F.col("in_backup"), row), F.when(F.col("in_backup"), F.col("seq"))).alias("backup"),
        )
        order = ("backup", "current") if policy.backup_wins else ("current", "backup")
        chosen = sides.select("record_key", F.coalesce(*order).alias("row"))
        merged.append(chosen.select("record_key", F.col("row.in_backup").alias("restored"), "row.*"))
    return reduce(DataFrame.unionByName, merged)


def restored_counts(merged: DataFrame) -> DataFrame:
    """Per kind, how many records there are after the merge and how many come from the backup."""
    return merged.groupBy("kind").agg(F.count("*").alias("records"), F.count_if("restored").alias("restored"))
