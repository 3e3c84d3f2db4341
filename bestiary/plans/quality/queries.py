"""Entry points for running checks, reconciliations and profiling on an input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from bestiary.operators.checks import Check
from bestiary.operators.frames import union_all
from bestiary.operators.profile import profile_columns
from bestiary.operators.sketches import estimate_distinct_counts, find_heavy_hitters
from bestiary.plans.models.catalog import MODELS, get_model_for_counting
from bestiary.plans.models.staging import read_staged_input
from bestiary.plans.quality import listings, reconciliation, suite
from bestiary.plans.quality.dictionary import describe_models, describe_sources
from bestiary.plans.quality.quarantine import split_raw_layer
from bestiary.plans.quality.report import (
    check_tables,
    store_failing_values,
    prepare_check_inputs,
)
from bestiary.plans.quality.sampling import draw_sample, count_rows_per_chain
from bestiary.sources.inputs import raw_tables
from bestiary.sources.schemas import NON_LOOKUP_TABLES, RAW_TABLES
from bestiary.sources.warehouse import RAW, Warehouse

# Foreign keys monitored for skew caused by placeholder ids or excessive fan-out.
MONITORED_KEYS = {
    "raw_creature": ["species_id"],
    "raw_creature_forms": ["creature_id"],
    "raw_creature_stats": ["creature_id"],
    "raw_creature_types": ["creature_id"],
    "raw_creature_abilities": ["creature_id", "ability_id"],
}


def check_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 78 checks across every layer and report the results with their severities."""
    return _build_check_report(spark, data_dir, suite.ALL_CHECKS)


def check_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the failing values from all 78 checks for remediation."""
    return store_failing_values(Warehouse.fresh(spark), raw_tables(spark, data_dir))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the primary and foreign key checks on the raw tables."""
    return _build_layer_report(spark, data_dir, suite.SOURCE_CHECKS)


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys, required values, slots and grain of the staging models."""
    return _build_layer_report(spark, data_dir, suite.STAGING_CHECKS)


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the pivot and both marts, and reconcile the marts against each other."""
    return _build_layer_report(spark, data_dir, suite.MART_CHECKS)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stat rows with a null in a required column."""
    return listings.find_incomplete_stat_rows(read_staged_input(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in each raw table."""
    return listings.find_duplicate_ids(raw_tables(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate composite keys in the creature stats, types and abilities tables."""
    return listings.repeated_pairs(read_staged_input(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose foreign key has no matching parent."""
    return listings.orphans(raw_tables(spark, data_dir))


def check_self_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species whose parent reference does not match any species."""
    return listings.find_invalid_parent_references(read_staged_input(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type slots other than 1 and 2, with their row counts."""
    return listings.find_invalid_type_slots(read_staged_input(spark, data_dir))


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatures with an out-of-range stat total. These are warnings, not errors."""
    return listings.find_out_of_range_totals(read_staged_input(spark, data_dir))


def check_default_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species and creatures that do not have exactly one default."""
    return listings.find_parents_without_one_default(raw_tables(spark, data_dir))


def check_hidden_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ability rows whose hidden flag contradicts the slot, which the main mart relies on."""
    return listings.find_hidden_flag_mismatches(read_staged_input(spark, data_dir))


def reconcile_missing_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return main mart rows whose creature is missing from the effort mart."""
    return reconciliation.find_creatures_without_effort(
        read_staged_input(spark, data_dir)
    )


def reconcile_effort_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatures that are missing from one of the marts or have no effort yield."""
    return reconciliation.find_effort_discrepancies(read_staged_input(spark, data_dir))


def reconcile_stat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatures whose stat total is affected by missing or duplicate stat rows."""
    return reconciliation.find_stat_total_discrepancies(
        read_staged_input(spark, data_dir)
    )


def mart_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows used in or excluded from the main mart, by table and outcome."""
    return reconciliation.reconcile_row_counts(read_staged_input(spark, data_dir))


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw rows with valid keys, quarantine the rest, and count both by outcome."""
    result = split_raw_layer(Warehouse.fresh(spark), raw_tables(spark, data_dir))
    result.raise_on_failure()
    return result.report


def consistent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 10% sample of evolution chains with all their rows, and count rows per chain."""
    return count_rows_per_chain(
        draw_sample(Warehouse.fresh(spark), raw_tables(spark, data_dir))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column with exact counts and min/max statistics."""
    return profile_columns(raw_tables(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model column with its description, lineage, checks and null count."""
    raw = raw_tables(spark, data_dir)
    return describe_models({name: get_model_for_counting(raw, name) for name in MODELS})


def source_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw tables, and list each column with its description, checks and parent table."""
    # The result is read from the catalog, where the default names may belong to another warehouse.
    warehouse = Warehouse.fresh(spark, {RAW: "described_raw"})
    warehouse.replace_all(RAW, raw_tables(spark, data_dir))
    return describe_sources(warehouse)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each id column, as a cheap sanity check after a load."""
    raw = raw_tables(spark, data_dir)
    return union_all(
        estimate_distinct_counts(t, raw[t], _get_id_columns(t))
        for t in NON_LOOKUP_TABLES
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: foreign key values that account for a large share of a table's rows."""
    raw = raw_tables(spark, data_dir)
    return union_all(
        find_heavy_hitters(t, raw[t], columns, share)
        for t, columns in MONITORED_KEYS.items()
    )


def _build_check_report(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> DataFrame:
    return check_tables(
        prepare_check_inputs(spark, raw_tables(spark, data_dir), checks), checks
    )


def _build_layer_report(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> DataFrame:
    return _build_check_report(spark, data_dir, checks).drop("layer", "severity")


def _get_id_columns(table: str) -> list[str]:
    long_columns = [
        f.name for f in RAW_TABLES[table].schema if f.dataType == LongType()
    ]
    return [name for name in long_columns if name == "id" or name.endswith("_id")]
