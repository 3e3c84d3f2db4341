"""The main mart kept current under stat edits, by rewriting only the creatures they touch."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from bestiary.functions.casts import utc_date
from bestiary.operators.joins import salted_join
from bestiary.operators.pivot import pivot
from bestiary.plans.models.marts import dim_creature, with_tier
from bestiary.plans.models.rollups import CORE_STATS, STAT_SUMS, get_core_stat_ids
from bestiary.plans.models.staging import build_staging_models
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import scratch_scope
from bestiary.sources.warehouse import DEFAULT, Warehouse

logger = logging.getLogger(__name__)

MART_TABLE = "dim_creature_incremental"

# The column of the log that holds the latest edit of each stat.
_EDIT_COLUMNS = {stat: f"{stat}_edit" for stat in CORE_STATS}


class IncrementalMart:
    """A stored main mart that follows the feed. ``previous_tier`` is each row's starting tier.

    The raw tables are read once, for the starting mart. That keeps each stat's part of the total,
    so an edit can be applied without going back to the stat rows, the largest table of all.

    Beside the mart, a log keeps each batch's latest edits, one row for a creature. A touched
    creature gets the latest of all its logged edits, so batches may come in any order.
    """

    def __init__(self, warehouse: Warehouse, raw: Tables):
        self._staging = build_staging_models(raw)
        self._stat_ids = get_core_stat_ids(self._staging["stg_stats"])
        self._mart = warehouse.table(DEFAULT, MART_TABLE, key=["creature_id"])
        self._log = warehouse.table(DEFAULT, f"{MART_TABLE}_edits")

    def read(self) -> DataFrame:
        return self._mart.read().drop(*STAT_SUMS.values())

    def catch_up(self, revisions: DataFrame) -> None:
        """Apply the feed month by month of arrival, skipping what an earlier run has applied.

        A batch is named by its month and a digest of its revisions. A month is therefore applied
        again whenever the feed has other revisions for it than before, however many.
        """
        self._store_starting_mart()
        month = trunc(utc_date(col("received_at")), "month")
        hashes = F.sum(xxhash64("revision_id").cast("decimal(38,0)"))
        for first_day, total in sorted(revisions.groupBy(month).agg(hashes).collect()):
            batch = f"{first_day:%Y-%m}-{int(total) % 2**64:016x}"
            self.apply(revisions.filter(_received_in_month(first_day)), batch)

    def apply(self, revisions: DataFrame, batch: str) -> None:
        """Upsert the rows of the creatures that ``revisions`` touch, unless already done."""
        self._store_starting_mart()
        if self._mart.has_batch(batch):
            logger.info("Batch %s is already in %s", batch, MART_TABLE)
            return
        self._log.add_batch(self._edits_by_creature(revisions), batch)
        # Once written, the batch has a known size. If it is small, the mart is not shuffled.
        touched = self._log.read_batch(batch).select("creature_id")

        logged = self._log.read().join(touched, "creature_id", "left_semi")
        latest = logged.groupBy("creature_id").agg(
            *[F.max(e).alias(e) for e in _EDIT_COLUMNS.values()]
        )
        # The log holds every edit, so the upserts since the last full write need not be read.
        mart = self._mart.read_last_full_write()
        with scratch_scope():
            rows = salted_join(mart, touched, latest, on="creature_id")
            self._mart.add_batch(_apply_edits(rows).select(mart.columns), batch)

    def _edits_by_creature(self, revisions: DataFrame) -> DataFrame:
        """The latest edit of each core stat. For the mart, a delete just sets the value to null."""
        value = when(~col("is_delete"), col("base_stat")).alias("value")
        edit = struct("revised_at", "revision_id", value)
        columns = {
            _EDIT_COLUMNS[stat]: stat_id for stat, stat_id in self._stat_ids.items()
        }
        matters = isnotnull("creature_id") & col("stat_id").isin(*columns.values())
        return pivot(revisions.filter(matters), "creature_id", "stat_id", edit, columns)

    def _store_starting_mart(self) -> None:
        if not self._mart.exists():
            mart = dim_creature(self._staging, with_sums=True)
            self._mart.replace(mart.withColumn("previous_tier", col("stat_tier")))


def _apply_edits(rows: DataFrame) -> DataFrame:
    """Mart rows after their edits. An edit replaces all values of its stat, and so their sum."""
    replaced = {
        column: expr(
            f"if({_EDIT_COLUMNS[stat]} IS NULL, {column}, {_EDIT_COLUMNS[stat]}.value)"
        )
        for stat in CORE_STATS
        for column in (stat, STAT_SUMS[stat])
    }
    parts = STAT_SUMS.values()
    total = when(coalesce(*parts).isNotNull(), sum(zeroifnull(part) for part in parts))
    return with_tier(rows.withColumns(replaced).withColumn("stat_total", total))


def _received_in_month(month: date) -> Column:
    """A UTC month as a range of instants, by which Parquet can skip the other months."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=UTC)
    return (col("received_at") >= start) & (col("received_at") < end)
