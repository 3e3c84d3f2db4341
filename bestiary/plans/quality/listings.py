"""Reports of the rows that fail quality checks, for use in fixing the source data."""

import logging
from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from bestiary.functions.casts import as_flag, spelled_integer
from bestiary.operators import violations
from bestiary.operators.checks import AcceptedValues, NotNull, Unique, UniqueCombination
from bestiary.operators.frames import union_all
from bestiary.operators.merge import semi_join_keys
from bestiary.plans.models.marts import build_mart_rows
from bestiary.plans.models.rollups import ABILITY_SLOTS, aggregate_core_stats
from bestiary.plans.quality.suite import (
    STAT_TOTAL_RANGE_CHECK,
    SOURCE_CHECKS,
    STAGING_CHECKS,
)
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import RAW_TABLES
from bestiary.sources.scratch import materialize, materialize_with_counts

logger = logging.getLogger(__name__)


def find_incomplete_stat_rows(staging: Tables) -> DataFrame:
    """Return stat rows with nulls in required columns, once per null column."""
    table = "stg_creature_stats"
    required_columns = [
        c.column
        for c in STAGING_CHECKS
        if isinstance(c, NotNull) and c.relation == table
    ]
    return violations.find_null_rows(staging[table], required_columns)


def find_duplicate_ids(raw: Tables) -> DataFrame:
    """Return the duplicate primary key values in each raw table."""
    return union_all(
        check.violations(raw).select(lit(check.relation).alias("relation"), "*")
        for check in SOURCE_CHECKS
        if isinstance(check, Unique)
    )


def repeated_pairs(staging: Tables) -> DataFrame:
    """Return duplicate (creature, stat) and (creature, slot) composite keys."""
    return union_all(
        check.violations(staging)
        .select(lit(check.relation), "*")
        .toDF("relation", "creature_id", "second_key", "n_records")
        for check in STAGING_CHECKS
        if isinstance(check, UniqueCombination)
    )


def orphans(raw: Tables) -> DataFrame:
    """Return orphaned raw rows, once per foreign key with no matching parent."""
    return union_all(
        violations.find_orphan_rows(raw[name], column, raw[parent], "id").select(
            lit(name).alias("relation"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            col("id" if name == "raw_creature" else "creature_id").alias("creature_id"),
        )
        for name, table in RAW_TABLES.items()
        for column, parent in table.parents.items()
    )


def find_invalid_parent_references(staging: Tables) -> DataFrame:
    """Return species whose parent id is not an integer (``malformed``) or unknown (``missing``)."""
    species = staging["stg_creature_species"]
    foreign_key = "evolves_from_species_id"
    reason = when(spelled_integer(col(foreign_key)).isNull(), "malformed").otherwise(
        "missing"
    )
    orphaned_df = violations.find_orphan_rows(
        species, foreign_key, species, "national_dex"
    )
    return orphaned_df.select(
        "national_dex", "species_name", foreign_key, reason.alias("reason")
    )


def find_invalid_type_slots(staging: Tables) -> DataFrame:
    """Return type slot numbers that have no corresponding column in the main mart."""
    check = next(check for check in STAGING_CHECKS if isinstance(check, AcceptedValues))
    return check.violations(staging)


def find_out_of_range_totals(staging: Tables) -> DataFrame:
    """Return main mart rows whose stat total is ``below`` or ``above`` the expected range.

    These totals may be valid, so they only log a warning. Totals are filtered first, so only
    the few matching creatures are joined to their species.
    """
    totals = aggregate_core_stats(staging).select("creature_id", "stat_total")
    totals = materialize(totals.filter(STAT_TOTAL_RANGE_CHECK.is_broken()))
    creatures = materialize(
        semi_join_keys(staging["stg_creature"], totals, ["creature_id"])
    )
    mart_df = build_mart_rows(ChainMap({"stg_creature": creatures}, staging), totals)
    side = when(col("stat_total") < STAT_TOTAL_RANGE_CHECK.least, "below").otherwise(
        "above"
    )
    outliers, count, _ = materialize_with_counts(
        mart_df.select("creature_id", "creature_name", "stat_total", side.alias("side"))
    )
    if count:
        logger.warning("%d rows of the main mart have an implausible stat total", count)
    return outliers


def find_hidden_flag_mismatches(staging: Tables) -> DataFrame:
    """Return ability rows whose hidden flag is inconsistent with their slot."""
    in_hidden_slot = col("ability_slot") == ABILITY_SLOTS["hidden_ability"]
    problem = when(in_hidden_slot, "flag_missing").otherwise("flag_misplaced")
    mismatches = staging["stg_creature_abilities"].filter(
        in_hidden_slot != col("is_hidden_ability")
    )
    return mismatches.select(
        "creature_id", "ability_id", "ability_slot", problem.alias("problem")
    )


def find_parents_without_one_default(raw: Tables) -> DataFrame:
    """Return species and creatures without exactly one default creature or form, respectively."""
    species = _find_default_count_violations(raw, "raw_creature", "species_id")
    return species.unionByName(
        _find_default_count_violations(raw, "raw_creature_forms", "creature_id")
    )


def _find_default_count_violations(
    raw: Tables, child_table: str, foreign_key: str
) -> DataFrame:
    parent_table = RAW_TABLES[child_table].parents[foreign_key]
    parents = raw[parent_table].select(col("id").alias("parent_id")).dropna().distinct()
    child_counts = (
        raw[child_table]
        .dropna(subset=["id", foreign_key])
        .groupBy(col(foreign_key).alias("parent_id"), "id")
        .agg(bool_or(as_flag(col("is_default"))).alias("is_default"))
        .groupBy("parent_id")
        .agg(
            F.count("*").alias("children"),
            count_if("is_default").alias("default_children"),
        )
    )
    joined_df = parents.join(child_counts, "parent_id", "left").fillna(0)
    return joined_df.filter(col("default_children") != 1).select(
        lit(parent_table).alias("relation"), "*"
    )
