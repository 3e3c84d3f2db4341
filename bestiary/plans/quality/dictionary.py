"""Data dictionary tables for the raw sources and the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit

from bestiary.functions.aggregates import weighted_count
from bestiary.operators.checks import Check, Relationships
from bestiary.operators.frames import create_literal_df, union_all
from bestiary.operators.profile import aggregate_per_column
from bestiary.plans.models.catalog import MODELS
from bestiary.plans.models.descriptions import COLUMN_DESCRIPTIONS
from bestiary.plans.quality.suite import ALL_CHECKS
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import RAW_TABLES
from bestiary.sources.warehouse import RAW, Warehouse

_MODEL_DICTIONARY_SCHEMA = (
    "model_name string, column_name string, ordinal bigint, data_type string, description string,"
    " checks string, layer string, built_from string"
)
_SOURCE_DICTIONARY_SCHEMA = (
    "table_name string, column_name string, ordinal bigint, data_type string,"
    " table_description string, column_description string, checks string, refers_to string"
)


def describe_sources(
    warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Return one row of session catalog metadata per column of each stored raw table.

    In the output, ``checks`` lists the column's check kinds and ``refers_to`` its parent table.
    """
    spark = warehouse.spark
    stored_tables = warehouse.tables(RAW)
    rows = []
    parents = {
        (c.relation, c.column): c.parent for c in checks if isinstance(c, Relationships)
    }
    for table in (name for name in RAW_TABLES if name in stored_tables):
        qualified_name = warehouse.sql_name(RAW, table)
        table_description = spark.catalog.getTable(qualified_name).description
        for ordinal, column in enumerate(spark.table(qualified_name).schema, start=1):
            column_info = table, column.name, ordinal, column.dataType.simpleString()
            constraints = _format_check_kinds(table, column.name, checks), parents.get(
                (table, column.name)
            )
            rows.append(
                (
                    *column_info,
                    table_description,
                    column.metadata.get("comment"),
                    *constraints,
                )
            )
    return create_literal_df(spark, rows, _SOURCE_DICTIONARY_SCHEMA)


def describe_models(models: Tables, checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Return one row per column of ``models`` with its description, checks and null count.

    In the output, ``checks`` lists the column's check kinds, or is null if it has none.
    ``built_from`` lists the model's direct inputs, for tracing lineage.
    A model may be pre-aggregated, with a ``copies`` column as its row weight.
    """
    if not models:
        raise LookupError("There is no model to describe; build one first")

    metadata_rows = [
        (
            name,
            column,
            ordinal,
            data_type,
            COLUMN_DESCRIPTIONS.get(column),
            _format_check_kinds(name, column, checks),
            MODELS[name].layer,
            ", ".join(MODELS[name].inputs),
        )
        for name, df in models.items()
        for ordinal, (column, data_type) in enumerate(df.drop("copies").dtypes, start=1)
    ]
    metrics = union_all(
        _compute_column_metrics(name, df) for name, df in models.items()
    )
    return broadcast(
        create_literal_df(metrics.sparkSession, metadata_rows, _MODEL_DICTIONARY_SCHEMA)
    ).join(
        metrics.withColumnRenamed("table_name", "model_name"),
        ["model_name", "column_name"],
    )


def _compute_column_metrics(model_name: str, df: DataFrame) -> DataFrame:
    weight = col("copies") if "copies" in df.columns else lit(1)

    def build_metrics(column: str) -> dict[str, Column]:
        return {
            "row_count": weighted_count(lit(True), weight),
            "null_count": weighted_count(isnull(column), weight),
        }

    return aggregate_per_column(
        model_name, df, df.drop("copies").columns, build_metrics
    )


def _format_check_kinds(
    relation: str, column: str, checks: Sequence[Check]
) -> str | None:
    kinds = {
        c.kind for c in checks if c.relation == relation and column in c.subject.columns
    }
    return ", ".join(sorted(kinds)) or None
