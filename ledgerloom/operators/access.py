"""Bill history, invoice-request queues and project access."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recent_history(history: DataFrame, k: int = 20) -> DataFrame:
    """The latest k history entries per bill, newest first (ties: highest id).

    A row-number limit per bill lets Spark keep only k rows per bill in each
    partition before the shuffle, so a bill with a very long history sends
    k rows, not all of them.
    """
    w = Window.partitionBy("sl").orderBy(F.col("ts").desc_nulls_last(), F.col("id").desc())
    return history.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)


def request_queue(
    requests: DataFrame, project: int, viewer: int | None = None, admin: bool = False, status: str | None = None
) -> DataFrame:
    """A project's invoice requests: open first, then newest, then highest id.

    Non-admins see only the requests they created. ``position`` numbers the
    queue per project.
    """
    q = requests.filter(F.col("project_id") == F.lit(project))
    if not admin:
        q = q.filter(F.col("created_by_id") == F.lit(viewer))
    if status is not None:
        q = q.filter(F.col("status") == F.lit(status))
    from ledgerloom.operators.positions import with_position

    order = [
        F.when(F.col("status") == "open", F.lit(0)).otherwise(F.lit(1)),
        F.col("created_at").desc_nulls_last(),
        F.col("id").desc(),
    ]
    return with_position(q, order)


def project_access(users: DataFrame, grants: DataFrame, projects: DataFrame) -> DataFrame:
    """The pairs (user_id, project_id) that may be opened.

    Both must be active, and the user an admin or granted the project. Projects are a short list, of
    which every admin gets all.
    """
    active = projects.where("is_active").select(F.col("id").alias("project_id"))
    able = users.where("is_active").select(F.col("id").alias("user_id"), "dept")
    granted = grants.select("user_id", F.col("project_id").cast("long").alias("project_id"))
    granted = granted.join(able, "user_id", "left_semi").join(active, "project_id", "left_semi")
    everything = active.agg(F.collect_set("project_id")).scalar()
    admins = able.where("dept = 'admin'").select("user_id", F.explode(everything).alias("project_id"))
    return granted.select("user_id", "project_id").union(admins).distinct()


def access_review(users: DataFrame, grants: DataFrame, requests: DataFrame, projects: DataFrame) -> DataFrame:
    """Per user: projects that open, granted ones that don't exist or are closed, and queries raised outside.

    ``requests``: (user_id, project_id, created_at). Repeated grants count once.
    """
    pairs = project_access(users, grants, projects)
    opened = pairs.groupBy("user_id").agg(F.count("*").alias("open_projects"))
    active = projects.where("is_active").select(F.col("id").alias("project_id"))
    dead = grants.where("project_id IS NOT NULL").select("user_id", "project_id").distinct().join(active, "project_id", "left_anti")
    dead = dead.groupBy("user_id").agg(F.count("*").alias("dead_grants"))
    asked = requests.join(pairs.withColumn("inside", F.lit(1)), ["user_id", "project_id"], "left").groupBy("user_id").agg(
        F.count("*").alias("requests"), F.count_if(F.col("inside").isNull()).alias("outside_requests"),
        F.max("created_at").alias("last_request"),
    )
    whole = users.select(F.col("id").alias("user_id"))
    for part in (opened, dead, asked):
        whole = whole.join(part, "user_id", "left")
    counts = ["open_projects", "dead_grants", "requests", "outside_requests"]
    return whole.fillna(0, counts).select("user_id", *counts, "last_request")


def waiting_times(history: DataFrame, bills: DataFrame) -> DataFrame:
    """How long live bills stay with each department before they move on, in days.

    ``history``: (sl, seq, label, recorded_at), ``label`` being the department. Entries in a row by one
    department are one stay, which ends when the next one begins; the last stay of a bill is still open.
    """
    live_bills = bills.where("NOT is_deleted").select("sl")
    entries = history.join(live_bills, "sl", "left_semi").select(
        "sl", "seq", "recorded_at", F.coalesce("label", F.lit("")).alias("dept")
    )
    in_order = Window.partitionBy("sl").orderBy("recorded_at", "seq")
    begun = entries.withColumn("before", F.lag("dept").over(in_order)).where("before IS NULL OR before <> dept")
    left = F.lead("recorded_at").over(in_order)
    days = (F.unix_micros(left) - F.unix_micros("recorded_at")) / 86_400_000_000
    return begun.withColumn("days", days).groupBy("dept").agg(
        F.count_distinct("sl").alias("bills"), F.count("days").alias("ended"), F.count_if(F.col("days").isNull()).alias("waiting"),
        F.sum("days").alias("total_days"), F.avg("days").alias("mean_days"), F.max("days").alias("longest_days"),
    )
