"""Merge the stat table's change feed and build its SCD Type 2 history.

Revisions are ordered by effective time, never by arrival time. Late and duplicate revisions
therefore need no special handling, and applying a revision is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from bestiary.operators.joins import salted_join
from bestiary.operators.merge import latest_per_key, anti_join_keys
from bestiary.operators.ordering import with_next_value
from bestiary.sources.warehouse import QUARANTINE, RAW, Warehouse

STAT_KEY_COLUMNS = ["creature_id", "stat_id"]
STATE_COLUMNS = [
    *STAT_KEY_COLUMNS,
    "revision_id",
    "base_stat",
    "effort",
    "is_delete",
    "revised_at",
]

_LATEST_REVISIONS_TABLE = "winning_revisions"


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per non-null key, including deletes. Also supports streaming."""
    valid_revisions = revisions.dropna(subset=STAT_KEY_COLUMNS).select(STATE_COLUMNS)
    return latest_per_key(
        valid_revisions, STAT_KEY_COLUMNS, ["revised_at", "revision_id"]
    )


def apply_revisions(stats: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Replace or delete all stat rows for each key in ``latest_revisions``.

    ``revision_id`` identifies the revision that produced a row; it is null for unchanged rows.
    """
    columns = [*STAT_KEY_COLUMNS, "base_stat", "effort"]
    unchanged = anti_join_keys(
        stats.select(columns), latest_revisions, STAT_KEY_COLUMNS
    )
    upserts = latest_revisions.filter(~col("is_delete")).select(*columns, "revision_id")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def merge_revisions(
    warehouse: Warehouse, revisions: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Merge a batch of revisions into the stat table, starting from ``initial`` if it is missing.

    The latest revision per key is persisted in a separate state table. Deletes are kept there as
    tombstones, so that an older, late-arriving update cannot restore a deleted row. Revisions with
    a null key column are deduplicated and quarantined.

    The stored table keeps its declared columns. The returned rows also include ``revision_id``.
    """
    null_key_rows = revisions.filter(isnull("creature_id") | isnull("stat_id"))
    quarantined = warehouse.read(QUARANTINE, "stat_revisions", null_key_rows.limit(0))
    warehouse.replace(
        QUARANTINE, "stat_revisions", quarantined.unionByName(null_key_rows).distinct()
    )

    candidates = revisions.select(STATE_COLUMNS)
    candidates = candidates.unionByName(
        warehouse.read(RAW, _LATEST_REVISIONS_TABLE, candidates.limit(0))
    )
    latest_revisions = warehouse.replace(
        RAW, _LATEST_REVISIONS_TABLE, winning_revisions(candidates)
    )
    target = warehouse.read(RAW, "raw_creature_stats", initial)
    merged = apply_revisions(target, latest_revisions).drop("revision_id")
    stored = warehouse.replace(RAW, "raw_creature_stats", merged)
    revision_ids = latest_revisions.groupBy(STAT_KEY_COLUMNS).agg(
        F.max("revision_id").alias("revision_id")
    )
    return salted_join(stored, revision_ids, on=STAT_KEY_COLUMNS, how="left")


def build_stat_history(stats: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per non-null key, with validity ranges ``[valid_from, valid_to)``.

    ``valid_from`` is null for the initial version in ``stats``, and ``valid_to`` is null for the
    current version. A delete closes a version without opening a new one. Ties on effective time
    are resolved in favour of the highest revision id.
    """
    valid_revisions = revisions.dropna(subset=STAT_KEY_COLUMNS).select(STATE_COLUMNS)
    deduplicated = latest_per_key(
        valid_revisions, [*STAT_KEY_COLUMNS, "revised_at"], ["revision_id"]
    )
    revised_versions = (
        with_next_value(deduplicated, STAT_KEY_COLUMNS, "revised_at", "valid_to")
        .filter(~col("is_delete"))
        .withColumnRenamed("revised_at", "valid_from")
        .select(
            *STAT_KEY_COLUMNS,
            "valid_from",
            "valid_to",
            "base_stat",
            "effort",
            "revision_id"
        )
    )
    initial_versions = (
        stats.dropna(subset=STAT_KEY_COLUMNS)
        .groupBy(STAT_KEY_COLUMNS)
        .agg(F.max("base_stat").alias("base_stat"), F.max("effort").alias("effort"))
        .join(
            valid_revisions.groupBy(STAT_KEY_COLUMNS).agg(
                F.min("revised_at").alias("valid_to")
            ),
            STAT_KEY_COLUMNS,
            "left",
        )
    )
    return revised_versions.unionByName(initial_versions, allowMissingColumns=True)


def get_stats_as_of(stats: DataFrame, revisions: DataFrame, as_of: Column) -> DataFrame:
    """Return a point-in-time snapshot of the stats at ``as_of`` (inclusive), keeping duplicates."""
    latest_revisions = winning_revisions(revisions.filter(col("revised_at") <= as_of))
    return apply_revisions(stats, latest_revisions)
