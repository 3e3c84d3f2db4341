"""Streaming jobs over the change feed of stat revisions.

No watermark is set: data can arrive arbitrarily late, and a watermark would silently drop late
records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, unix_micros

from bestiary.functions.casts import utc_date
from bestiary.plans.changes.revisions import STAT_KEY_COLUMNS, winning_revisions
from bestiary.sources.warehouse import Warehouse
from bestiary.streaming.runner import RunningStream, start_upserts

LATENESS_THRESHOLD_MICROSECONDS = 3_600_000_000


def start_latest_stats(
    warehouse: Warehouse, revisions: DataFrame, interval: str | None = None
) -> RunningStream:
    """Upsert the latest revision per creature and stat. Deletes are retained as tombstones."""
    return start_upserts(
        warehouse,
        "latest_stats",
        winning_revisions(revisions),
        STAT_KEY_COLUMNS,
        interval,
    )


def start_daily_counts(
    warehouse: Warehouse, revisions: DataFrame, interval: str | None = None
) -> RunningStream:
    """Deduplicate revisions and count them by UTC effective date and stat."""
    delay_micros = unix_micros("received_at") - unix_micros("revised_at")
    counts_df = (
        revisions.dropDuplicates(["revision_id"])
        .groupBy(utc_date(col("revised_at")).alias("revised_on"), "stat_id")
        .agg(
            count("*").alias("revisions"),
            count_if("is_delete").alias("deletes"),
            count_if(delay_micros > LATENESS_THRESHOLD_MICROSECONDS).alias("late"),
        )
    )
    return start_upserts(
        warehouse, "daily_revisions", counts_df, ["revised_on", "stat_id"], interval
    )
