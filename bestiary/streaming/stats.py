"""Streaming marts and data quality checks over stat rows. Creature and lookup tables are static."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from bestiary.functions.tiers import stat_tier
from bestiary.operators.joins import flag_matches
from bestiary.operators.violations import is_unaccepted
from bestiary.plans.models.marts import dim_effort_value
from bestiary.plans.models.rollups import aggregate_core_stats, get_stat_ids
from bestiary.plans.models.staging import build_staging_models
from bestiary.sources.inputs import Tables
from bestiary.sources.warehouse import DEFAULT, Warehouse
from bestiary.streaming.runner import (
    RunningStream,
    start_stream,
    start_upserts,
    store_state_changes,
)

# Each state row holds a creature's per-stat row counts for a block of 2^3 consecutive stat ids.
_STAT_BLOCK_BITS = 3


def start_effort_mart(
    warehouse: Warehouse, stats: DataFrame, raw: Tables, interval: str | None = None
) -> RunningStream:
    """Append each micro-batch to the effort mart, using the same model as a full build."""
    mart_schema = StructType.fromDDL(
        "creature_id bigint, creature_name string, national_dex bigint, stat string,"
        " effort_value bigint"
    )
    mart_table = warehouse.table(
        DEFAULT, "dim_effort_value_streamed", columns=mart_schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        mart_table.add_batch(
            dim_effort_value(build_staging_models(raw, raw_creature_stats=batch_df)),
            batch_id,
        )

    query = start_stream(warehouse, "effort_value", stats, append_batch, interval)
    return RunningStream(query, mart_table.read)


def start_stat_tiers(
    warehouse: Warehouse, stats: DataFrame, raw: Tables, interval: str | None = None
) -> RunningStream:
    """Upsert each creature's six stats, total and tier. State holds only the stats and total."""
    totals_df = aggregate_core_stats(
        build_staging_models(
            raw, raw_creature_stats=stats.filter(isnotnull("creature_id"))
        )
    )
    tiers_df = totals_df.withColumn("stat_tier", stat_tier(col("stat_total")))
    return start_upserts(
        warehouse, "creature_stat_tiers", tiers_df, ["creature_id"], interval
    )


def start_stat_checks(
    warehouse: Warehouse, stats: DataFrame, raw: Tables, interval: str | None = None
) -> RunningStream:
    """Maintain a report of the six data quality checks over all stat rows received so far.

    State holds row counts per creature and stat, so duplicates are detected however late they
    arrive. Only counts with violations are written, and the report is aggregated from those, so
    its cost scales with the number of violations rather than the size of the history.
    """
    creatures_df = raw["raw_creature"].select(col("id").alias("creature_id"))
    counts_df = _aggregate_counts_by_block(
        stats, list(get_stat_ids(build_staging_models(raw)["stg_stats"]).values())
    )
    violations_schema = counts_df.withColumn("has_creature", lit(True)).schema
    violations_table = warehouse.table(
        DEFAULT, "stat_faults", ["creature_id", "stat_block"], violations_schema
    )
    report_table = warehouse.table(
        DEFAULT,
        "stat_check_report",
        columns=_build_check_report(violations_table.read()).schema,
    )

    def update_report(changes_df: DataFrame, batch_id: int) -> None:
        # Persist because a stateful batch must be computed exactly once and the join may sample it.
        changes_df.persist()
        try:
            flagged_df = flag_matches(
                changes_df, creatures_df, "creature_id", "has_creature"
            )
            has_violation = greatest(*_build_failure_expressions().values()) > 0
            store_state_changes(
                violations_table, flagged_df.filter(has_violation), batch_id
            )
        finally:
            changes_df.unpersist()
        report_table.replace(_build_check_report(violations_table.read()))

    query = start_stream(warehouse, "stat_checks", counts_df, update_report, interval)
    return RunningStream(query, report_table.read)


def _aggregate_counts_by_block(
    stats: DataFrame, known_stat_ids: list[int]
) -> DataFrame:
    """Count rows and violations per creature and block of stat ids.

    A creature's stat ids are adjacent, so this needs far fewer state rows than grouping by stat.
    """
    stat_id = col("stat_id")
    block_size = 2**_STAT_BLOCK_BITS
    offset = coalesce(pmod(stat_id, block_size), lit(0))
    duplicate_key_count = sum(
        (count_if(offset == n) > 1).cast("bigint") for n in range(block_size)
    )
    block = shiftright(stat_id, _STAT_BLOCK_BITS).alias("stat_block")
    return stats.groupBy("creature_id", block).agg(
        count("*").alias("rows"),
        count_if(isnull("base_stat")).alias("without_value"),
        count_if(is_unaccepted(stat_id, known_stat_ids)).alias("of_unknown_stats"),
        duplicate_key_count.alias("repeated_pairs"),
    )


def _build_failure_expressions() -> dict[tuple[str, str], Column]:
    """Map each (check kind, column) to its per-block failure count, which is null or 0 if none."""
    row_count = col("rows")
    creature_id = col("creature_id")
    is_orphan = creature_id.isNotNull() & ~col("has_creature")
    return {
        ("not_null", "creature_id"): when(creature_id.isNull(), row_count),
        ("not_null", "stat_id"): when(isnull("stat_block"), row_count),
        ("not_null", "base_stat"): col("without_value"),
        ("relationships", "creature_id"): when(is_orphan, row_count),
        ("relationships", "stat_id"): col("of_unknown_stats"),
        ("unique_combination", "creature_id,stat_id"): col("repeated_pairs"),
    }


def _build_check_report(violations_df: DataFrame) -> DataFrame:
    check_results = [
        struct(lit(kind), lit(column), coalesce(F.sum(failures), lit(0)))
        for (kind, column), failures in _build_failure_expressions().items()
    ]
    report_df = violations_df.agg(inline(array(*check_results))).toDF(
        "check_kind", "column_name", "failures"
    )
    return report_df.withColumn(
        "status", when(col("failures") > 0, "fail").otherwise("pass")
    )
