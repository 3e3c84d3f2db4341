"""The 78 data quality checks that run on every build."""

from dataclasses import replace

from bestiary.functions.tiers import STAT_TIERS
from bestiary.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Reconciliation,
    Relationships,
    Unique,
    UniqueCombination,
)
from bestiary.plans.models.rollups import TYPE_SLOTS
from bestiary.plans.models.staging import STAGING_MODEL_BY_SOURCE, STAGING_MODELS
from bestiary.sources.schemas import RAW_TABLES


def _primary_key_checks(relation: str, column: str) -> list[Check]:
    return [Unique(relation, column), NotNull(relation, column)]


def _build_source_checks() -> list[Check]:
    species = "raw_creature_species"
    checks = [Relationships(species, "evolves_from_species_id", species, "id")]
    for table in RAW_TABLES.values():
        if table.key == ("id",):
            checks += _primary_key_checks(table.name, "id")
        for column, parent in table.parents.items():
            checks += [
                NotNull(table.name, column),
                Relationships(table.name, column, parent, "id"),
            ]
    return checks


def _to_staging_check(check: Check) -> Check:
    """Return a copy of a source check that uses the staging table and column names."""

    def get_staging_names(source: str, column: str) -> tuple[str, str]:
        model = STAGING_MODEL_BY_SOURCE[source]
        return model, STAGING_MODELS[model].staged_name(column)

    if isinstance(check, Relationships):
        parent, parent_column = get_staging_names(check.parent, check.parent_column)
        check = replace(check, parent=parent, parent_column=parent_column)
    relation, column = get_staging_names(check.relation, check.column)
    return replace(check, relation=relation, column=column)


STAT_TOTAL_RANGE_CHECK = AcceptedRange(
    "dim_creature", "stat_total", 100, 800, severity="warn"
)

SOURCE_CHECKS = tuple(_build_source_checks())

STAGING_CHECKS = (
    *map(_to_staging_check, SOURCE_CHECKS),
    NotNull("stg_creature_species", "generation_id"),
    NotNull("stg_creature_stats", "base_stat"),
    AcceptedValues("stg_creature_types", "type_slot", tuple(TYPE_SLOTS.values())),
    UniqueCombination("stg_creature_stats", "creature_id,stat_id"),
    UniqueCombination("stg_creature_types", "creature_id,type_slot"),
    UniqueCombination("stg_creature_abilities", "creature_id,ability_slot"),
)

MART_CHECKS = (
    *_primary_key_checks("int_creature_stats_pivoted", "creature_id"),
    NotNull("int_creature_stats_pivoted", "hp"),
    *_primary_key_checks("dim_creature", "creature_id"),
    NotNull("dim_creature", "primary_type"),
    NotNull("dim_creature", "stat_total"),
    STAT_TOTAL_RANGE_CHECK,
    AcceptedValues("dim_creature", "stat_tier", STAT_TIERS),
    Reconciliation("dim_creature", "creature_id", "dim_effort_value", "creature_id"),
    NotNull("dim_effort_value", "creature_id"),
    NotNull("dim_effort_value", "stat"),
    NotNull("dim_effort_value", "effort_value"),
    UniqueCombination("dim_effort_value", "creature_id,stat"),
)

ALL_CHECKS = (*SOURCE_CHECKS, *STAGING_CHECKS, *MART_CHECKS)
