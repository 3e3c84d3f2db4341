"""Preview the impact of a delivery without modifying any warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from bestiary.operators.compare import compute_column_drift, diff_rows
from bestiary.operators.frames import union_all
from bestiary.operators.merge import upsert_rows, semi_join_keys
from bestiary.plans.changes.deliveries import get_latest_records
from bestiary.plans.models.marts import dim_creature
from bestiary.plans.models.staging import build_staging_models
from bestiary.session import run_concurrently
from bestiary.sources.delivery import get_typed_records
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import CHILD_TABLES, NON_LOOKUP_TABLES, RAW_TABLES, TEXT
from bestiary.sources.scratch import materialize

# Ids and sort positions increase with every delivery, so their drift is not meaningful.
SEQUENTIAL_COLUMNS = (
    "id",
    "species_id",
    "creature_id",
    "evolution_chain_id",
    "sort_order",
    "conquest_order",
)


def measure_drift(lines_df: DataFrame, raw: Tables) -> DataFrame:
    """Compute distribution drift between delivered and stored values for each measure and code.

    This detects issues that pass row-level validation, such as a changed unit, two swapped
    columns or a column that is no longer populated.
    """

    def compute_table_drift(name: str) -> DataFrame:
        table = RAW_TABLES[name]
        numeric_columns = [
            field.name for field in table.schema if field.dataType != TEXT
        ]
        drift_columns = [
            column for column in numeric_columns if column not in SEQUENTIAL_COLUMNS
        ]
        categorical_columns = [
            column for column in drift_columns if column.endswith("_id")
        ]
        drift_df = compute_column_drift(
            raw[name],
            get_typed_records(lines_df, table),
            drift_columns,
            categorical_columns,
        )
        return drift_df.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            lines_df.sparkSession, compute_table_drift, NON_LOOKUP_TABLES
        ).values()
    )


def mart_impact(lines_df: DataFrame, raw: Tables) -> DataFrame:
    """Return the rows that upserting the full delivery would add to or remove from the main mart.

    The mart is computed twice, but only for creatures that the delivery can affect. The large
    tables are only scanned for those creatures' rows.
    """
    spark = lines_df.sparkSession
    updates = run_concurrently(
        spark, lambda t: get_latest_records(lines_df, RAW_TABLES[t]), NON_LOOKUP_TABLES
    )
    affected_ids_df = materialize(_find_affected_creatures(updates, raw))
    before = run_concurrently(
        spark,
        lambda t: _filter_affected_rows(t, raw[t], affected_ids_df),
        NON_LOOKUP_TABLES,
    )
    after = {
        t: upsert_rows(before[t], updates[t], RAW_TABLES[t].key)
        for t in NON_LOOKUP_TABLES
    }
    return diff_rows(
        dim_creature(build_staging_models(raw, **before)),
        dim_creature(build_staging_models(raw, **after)),
    )


def _find_affected_creatures(updates: Tables, raw: Tables) -> DataFrame:
    """Return ids of creatures updated directly, via species, or by gaining or losing child rows."""
    species_df = updates["raw_creature_species"].select(col("id").alias("species_id"))
    creature_dfs = updates["raw_creature"], semi_join_keys(
        raw["raw_creature"], species_df, ["species_id"]
    )
    replaced_forms_df = semi_join_keys(
        raw["raw_creature_forms"], updates["raw_creature_forms"], ["id"]
    )
    child_dfs = replaced_forms_df, *(updates[name] for name in CHILD_TABLES)
    id_dfs = [df.select(col("id").alias("creature_id")) for df in creature_dfs]
    return union_all(
        [*id_dfs, *(df.select("creature_id") for df in child_dfs)]
    ).distinct()


def _filter_affected_rows(
    name: str, df: DataFrame, affected_ids_df: DataFrame
) -> DataFrame:
    """Filter a raw table to the rows needed to build the mart for the affected creatures."""
    df = df.select(RAW_TABLES[name].schema.names)
    if name in CHILD_TABLES:
        return materialize(semi_join_keys(df, affected_ids_df, ["creature_id"]))
    if name == "raw_creature":
        # Creatures with a null id cannot be matched by key, but species updates still affect them.
        null_id_df = df.filter(isnull("id"))
        return materialize(
            semi_join_keys(df, affected_ids_df.toDF("id"), ["id"]).unionByName(
                null_id_df
            )
        )
    return df
