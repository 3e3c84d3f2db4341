"""Sample the raw layer for development while preserving referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bestiary.functions.draws import is_sampled
from bestiary.operators.frames import union_all
from bestiary.operators.joins import salted_join
from bestiary.operators.merge import semi_join_keys
from bestiary.operators.pivot import pivot
from bestiary.session import run_concurrently
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import CHILD_TABLES, LOOKUP_TABLES
from bestiary.sources.warehouse import SAMPLE, Warehouse

_CHAIN_ID_COLUMN = "evolution_chain_id"
_COUNT_COLUMNS = {
    "species_rows": "raw_creature_species",
    "creature_rows": "raw_creature",
    "form_rows": "raw_creature_forms",
    "stat_rows": "raw_creature_stats",
    "type_rows": "raw_creature_types",
    "ability_rows": "raw_creature_abilities",
}


def draw_sample(
    warehouse: Warehouse, raw: Tables, fraction: float = 0.1, seed: int = 42
) -> Tables:
    """Sample whole evolution chains and write them, with all dependent rows, to ``sample``."""
    species_df = raw["raw_creature_species"].filter(
        is_sampled(col(_CHAIN_ID_COLUMN), fraction, seed)
    )
    root_tables = {
        "raw_creature_species": species_df,
        **{name: raw[name] for name in LOOKUP_TABLES},
    }
    sampled = dict(warehouse.replace_all(SAMPLE, root_tables))

    def write_child_sample(name: str, foreign_key: str, parent: str) -> DataFrame:
        parent_ids_df = sampled[parent].select(col("id").alias(foreign_key))
        return warehouse.replace(
            SAMPLE, name, semi_join_keys(raw[name], parent_ids_df, [foreign_key])
        )

    sampled["raw_creature"] = write_child_sample(
        "raw_creature", "species_id", "raw_creature_species"
    )
    return sampled | run_concurrently(
        warehouse.spark,
        lambda name: write_child_sample(name, "creature_id", "raw_creature"),
        CHILD_TABLES,
    )


def count_rows_per_chain(raw: Tables) -> DataFrame:
    """Count each non-lookup table's rows per chain, without fan-out from duplicate parents."""
    species_df = raw["raw_creature_species"].select(
        col("id").alias("species_id"), _CHAIN_ID_COLUMN
    )
    creatures_df = salted_join(
        raw["raw_creature"], species_df.distinct(), on="species_id"
    )
    chain_members_df = creatures_df.select(
        col("id").alias("creature_id"), _CHAIN_ID_COLUMN
    ).distinct()
    children_df = union_all(
        raw[name].select("creature_id", lit(name).alias("table_name"))
        for name in CHILD_TABLES
    )
    count_dfs = (
        species_df.withColumns(
            {"table_name": lit("raw_creature_species"), "count": lit(1)}
        ),
        creatures_df.withColumns({"table_name": lit("raw_creature"), "count": lit(1)}),
        children_df.groupBy("creature_id", "table_name")
        .count()
        .join(chain_members_df, "creature_id"),
    )
    counts_df = union_all(
        df.select(_CHAIN_ID_COLUMN, "table_name", "count") for df in count_dfs
    )
    return pivot(
        counts_df, _CHAIN_ID_COLUMN, "table_name", "count", _COUNT_COLUMNS, "sum"
    ).fillna(0, list(_COUNT_COLUMNS))
