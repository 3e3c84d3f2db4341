"""Staging models: one per raw table, with readable column names and boolean flags.

Staging does not filter, deduplicate or clean data, so the quality checks see every invalid row.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.projection import stage
from bestiary.sources.inputs import LazyTables, Tables, raw_tables


@dataclass(frozen=True)
class StagingModel:
    """A raw table projection. ``columns`` maps staged to raw names; ``flags`` are cast to boolean."""

    source: str
    columns: Mapping[str, str]
    flags: tuple[str, ...] = ()

    def rows(self, raw: Tables) -> DataFrame:
        return stage(raw[self.source], self.columns, self.flags)

    def staged_name(self, raw_column: str) -> str:
        return next(
            name for name, source in self.columns.items() if source == raw_column
        )


STAGING_MODELS = {
    "stg_creature": StagingModel(
        "raw_creature",
        {
            "creature_id": "id",
            "creature_name": "identifier",
            "national_dex": "species_id",
            "height_decimetres": "height",
            "weight_hectograms": "weight",
            "base_experience": "base_experience",
            "national_order": "sort_order",
            "is_default_form": "is_default",
        },
        flags=("is_default_form",),
    ),
    "stg_creature_species": StagingModel(
        "raw_creature_species",
        {
            "national_dex": "id",
            "species_name": "identifier",
            "generation_id": "generation_id",
            "evolves_from_species_id": "evolves_from_species_id",
            "capture_rate": "capture_rate",
            "base_happiness": "base_happiness",
            "is_baby": "is_baby",
            "is_legendary": "is_legendary",
            "is_mythical": "is_mythical",
        },
        flags=("is_baby", "is_legendary", "is_mythical"),
    ),
    "stg_creature_forms": StagingModel(
        "raw_creature_forms",
        {
            "form_id": "id",
            "form_identifier": "form_identifier",
            "creature_id": "creature_id",
            "is_default_form": "is_default",
            "is_battle_only_form": "is_battle_only",
            "is_mega_form": "is_mega",
        },
        flags=("is_default_form", "is_battle_only_form", "is_mega_form"),
    ),
    "stg_creature_stats": StagingModel(
        "raw_creature_stats",
        {
            "creature_id": "creature_id",
            "stat_id": "stat_id",
            "base_stat": "base_stat",
            "effort_value": "effort",
        },
    ),
    "stg_creature_types": StagingModel(
        "raw_creature_types",
        {"creature_id": "creature_id", "type_id": "type_id", "type_slot": "slot"},
    ),
    "stg_creature_abilities": StagingModel(
        "raw_creature_abilities",
        {
            "creature_id": "creature_id",
            "ability_id": "ability_id",
            "ability_slot": "slot",
            "is_hidden_ability": "is_hidden",
        },
        flags=("is_hidden_ability",),
    ),
    "stg_stats": StagingModel(
        "raw_stats", {"stat_id": "id", "stat_name": "identifier"}
    ),
    "stg_types": StagingModel(
        "raw_types",
        {"type_id": "id", "type_name": "identifier", "generation_id": "generation_id"},
    ),
    "stg_abilities": StagingModel(
        "raw_abilities",
        {
            "ability_id": "id",
            "ability_name": "identifier",
            "generation_id": "generation_id",
            "is_main_series": "is_main_series",
        },
        flags=("is_main_series",),
    ),
}

STAGING_MODEL_BY_SOURCE = {model.source: name for name, model in STAGING_MODELS.items()}


def build_staging_models(raw: Tables, **overrides: DataFrame) -> Tables:
    """Build staging models lazily from the raw tables and any ``overrides``. Nothing is stored."""
    sources = ChainMap(overrides, raw)
    names = [STAGING_MODEL_BY_SOURCE[source] for source in sources]
    return LazyTables(names, lambda name: STAGING_MODELS[name].rows(sources))


def read_staged_input(spark: SparkSession, data_dir: str) -> Tables:
    """Build the staging models from the raw tables in ``data_dir``."""
    return build_staging_models(raw_tables(spark, data_dir))
