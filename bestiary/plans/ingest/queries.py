"""Entry points that run the loaders on an input directory, writing to a fresh warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from bestiary.operators.frames import row_counts
from bestiary.operators.profile import compute_control_totals
from bestiary.plans.ingest.full_export import export_raw_layer, reload_raw_layer
from bestiary.plans.ingest.loader import audit_raw_layer, load_raw_layer
from bestiary.plans.ingest.tolerant import (
    REJECTED_LINES,
    build_from_delivery,
    load_with_quarantine,
)
from bestiary.sources.delivery import (
    get_inferred_records,
    inspect_columns,
    get_typed_records,
)
from bestiary.sources.inputs import raw_tables, read_input
from bestiary.sources.schemas import LOOKUP_TABLES, RAW_TABLES, get_tables_for_files
from bestiary.sources.warehouse import DEFAULT, RAW, Warehouse


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery into an empty raw layer and report the status of each declared file."""
    result = load_raw_layer(Warehouse.fresh(spark), _read_export_lines(spark, data_dir))
    return result.report.drop("outcome")


def raw_load_selected(
    spark: SparkSession,
    data_dir: str,
    file_names: Sequence[str] = ("creature.csv", "stats.csv"),
) -> DataFrame:
    """Reload selected files into a populated raw layer and report row counts before and after."""
    get_tables_for_files(file_names)
    warehouse = Warehouse.fresh(spark)
    counts_before = row_counts(warehouse.replace_all(RAW, raw_tables(spark, data_dir)))
    report = load_raw_layer(
        warehouse, _read_export_lines(spark, data_dir), file_names
    ).report
    counts_after = row_counts(warehouse.tables(RAW))
    return (
        counts_before.withColumnRenamed("row_count", "rows_before")
        .join(counts_after.withColumnRenamed("row_count", "rows_after"), "table_name")
        .join(report, "table_name", "left")
        .select(
            "table_name",
            coalesce("status", lit("untouched")).alias("status"),
            "rows_before",
            "rows_after",
        )
    )


def raw_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery into a raw layer seeded with the lookup tables, and audit the result."""
    warehouse = Warehouse.fresh(spark)
    warehouse.replace_all(RAW, raw_tables(spark, data_dir, LOOKUP_TABLES))
    load_raw_layer(warehouse, _read_export_lines(spark, data_dir))
    return audit_raw_layer(warehouse).report


def raw_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the full raw layer through CSV and return the control totals."""
    warehouse = Warehouse.fresh(spark)
    export_dir = f"{warehouse.root}/export"
    export_raw_layer(
        spark, warehouse.replace_all(RAW, raw_tables(spark, data_dir)), export_dir
    )
    return compute_control_totals(reload_raw_layer(warehouse, export_dir)).drop(
        "ordinal"
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each delivered column, to reveal schema drift before a build."""
    return inspect_columns(
        _read_export_lines(spark, data_dir), get_tables_for_files()
    ).drop("broken_records")


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, file_name: str = "creature_forms.csv"
) -> DataFrame:
    """Preview the well-formed records of a delivered file, using inferred types."""
    [table] = get_tables_for_files([file_name])
    return get_inferred_records(_read_export_lines(spark, data_dir), table)


def csv_scan_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered species into typed rows, keeping the numeric parent id as a string."""
    species = RAW_TABLES["raw_creature_species"]
    return get_typed_records(
        _read_export_lines(spark, data_dir), species, species.type_overrides
    )


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records of a delivery, and return the rejected lines with their reasons."""
    return load_with_quarantine(
        Warehouse.fresh(spark), _read_export_lines(spark, data_dir)
    )[REJECTED_LINES]


def export_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the marts from a delivery, and return the stored ``dim_creature``."""
    warehouse = Warehouse.fresh(spark)
    lookups = raw_tables(spark, data_dir, LOOKUP_TABLES)
    build_from_delivery(warehouse, _read_export_lines(spark, data_dir), lookups)
    return warehouse.read(DEFAULT, "dim_creature")


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "export_lines")
