"""Split the raw tables into clean rows and quarantined rows that violate key constraints.

Violations are rare, so the invalid keys are found first by shuffling only the key columns, and are
materialized. With their count known, a small key set is broadcast and valid rows go from scan to
output without a shuffle. A large key set falls back to a regular join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from bestiary.functions.logic import any_of
from bestiary.operators.checks import Check, NotNull, Relationships, UniqueCombination
from bestiary.operators.frames import repeat_rows, union_all
from bestiary.operators.joins import flag_matches, flag_unmatched
from bestiary.operators.merge import semi_join_keys, anti_join_keys
from bestiary.operators.violations import find_duplicate_combinations
from bestiary.plans.job_result import JobResult
from bestiary.plans.quality.report import collect_results, verdict
from bestiary.session import run_concurrently, job_pool
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import (
    NON_LOOKUP_TABLES,
    LOOKUP_TABLES,
    DEPENDENCY_LEVELS,
    RAW_TABLES,
    RawTable,
)
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import CLEAN, QUARANTINE, Warehouse


def split_raw_layer(warehouse: Warehouse, raw: Tables) -> JobResult:
    """Write each raw row to the ``clean`` schema or, with its ``outcome``, to ``quarantine``.

    Parent tables are validated before their children, so rejecting a species cascades to its
    creatures and their rows. Lookup tables are copied in full, making ``clean`` a complete build
    input. The report counts the written rows by table and outcome. The clean rows are validated
    again after the write, and the job fails if they contain a duplicate key or an orphan.
    """
    spark, clean, quarantined = warehouse.spark, {}, {}
    with job_pool(spark) as submit:
        # Deduplication does not depend on parent tables, so start it for all tables up front.
        dedup_futures = {
            name: submit(_deduplicate_with_counts, raw, RAW_TABLES[name])
            for name in NON_LOOKUP_TABLES
        }

        def split_table(name: str) -> None:
            classified_df = _with_outcome(
                dedup_futures[name].result(), raw[name], RAW_TABLES[name], clean
            )
            outputs = {
                CLEAN: _get_clean_rows(classified_df),
                QUARANTINE: _get_quarantined_rows(classified_df),
            }
            written = run_concurrently(
                spark,
                lambda schema: warehouse.replace(schema, name, outputs[schema]),
                outputs,
            )
            clean[name], quarantined[name] = written[CLEAN], written[QUARANTINE]

        clean |= warehouse.replace_all(
            CLEAN, {name: raw[name] for name in LOOKUP_TABLES}
        )
        for level in DEPENDENCY_LEVELS:
            run_concurrently(spark, split_table, level)

    validation = verdict(spark, collect_results(clean, _build_key_checks()).values())
    return JobResult(_count_outcomes(clean, quarantined), validation.problems)


def _deduplicate_with_counts(raw: Tables, table: RawTable) -> DataFrame:
    """Deduplicate identical rows, counting them in ``copies``; ``differ`` flags key conflicts.

    Rows with a null key column are always quarantined, so they are not deduplicated.
    """
    df, key = raw[table.name], table.key
    duplicate_keys_df = materialize(
        find_duplicate_combinations(df.dropna(subset=key), key).select(*key)
    )
    duplicates_df = semi_join_keys(df, duplicate_keys_df, key)
    versions_df = materialize(
        duplicates_df.groupBy(df.columns).agg(count("*").alias("copies"))
    )
    flagged_df = flag_matches(
        versions_df, find_duplicate_combinations(versions_df, key), key, "differ"
    )
    defaults = {"copies": lit(1), "differ": lit(False)}
    return (
        anti_join_keys(df, duplicate_keys_df, key)
        .withColumns(defaults)
        .unionByName(flagged_df)
    )


def _with_outcome(
    deduped_df: DataFrame, raw_df: DataFrame, table: RawTable, parents: Tables
) -> DataFrame:
    """Label each deduplicated row with the first matching ``outcome``.

    In order of precedence: ``null_key`` for a null in a key or foreign key, ``conflict`` if a
    different row has the same key, and ``orphan`` for a foreign key with no matching id in
    ``parents``. Any other row is labeled ``repeat``: one copy is kept and the rest are quarantined.
    """
    orphan_conditions = []
    for column, parent in table.parents.items():
        parent_ids_df = parents[parent].select(col("id").alias(column))
        if RAW_TABLES[parent].is_lookup:
            deduped_df = flag_matches(
                deduped_df, parent_ids_df, column, f"has_{parent}", keys_like=raw_df
            )
            orphan_conditions.append(~col(f"has_{parent}"))
        else:
            deduped_df = flag_unmatched(
                deduped_df, parent_ids_df, column, f"lacks_{parent}", keys_like=raw_df
            )
            orphan_conditions.append(col(f"lacks_{parent}"))
    outcome = (
        when(any_of(map(isnull, [*table.key, *table.parents])), "null_key")
        .when(col("differ"), "conflict")
        .when(any_of(orphan_conditions), "orphan")
        .otherwise("repeat")
    )
    return deduped_df.select(*raw_df.columns, "copies", outcome.alias("outcome"))


def _get_clean_rows(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(col("outcome") == "repeat").drop("copies", "outcome")


def _get_quarantined_rows(classified_df: DataFrame) -> DataFrame:
    copies = col("copies")
    is_valid = col("outcome") == "repeat"
    single_copy_df = classified_df.filter((copies == 1) & ~is_valid).drop("copies")
    duplicates_df = classified_df.filter(copies > 1).withColumn(
        "copies", copies - is_valid.cast("int")
    )
    # Rebalance to avoid small files, since each input split has only a few invalid rows.
    return single_copy_df.unionByName(repeat_rows(duplicates_df, "copies")).hint(
        "rebalance"
    )


def _count_outcomes(clean: Tables, quarantined: Tables) -> DataFrame:
    outcomes_df = union_all(
        df.select(lit(name).alias("table_name"), "outcome")
        for name in NON_LOOKUP_TABLES
        for df in (clean[name].withColumn("outcome", lit("kept")), quarantined[name])
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count")
    )


def _build_key_checks() -> list[Check]:
    checks = []
    for table in map(RAW_TABLES.get, NON_LOOKUP_TABLES):
        checks.append(UniqueCombination(table.name, ",".join(table.key)))
        for column, parent in table.parents.items():
            checks += [
                NotNull(table.name, column),
                Relationships(table.name, column, parent, "id"),
            ]
    return checks
