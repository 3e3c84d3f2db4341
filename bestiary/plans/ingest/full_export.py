"""Lossless CSV export and reload of the full raw layer, using the declared schemas."""

from pyspark.sql import SparkSession

from bestiary.session import run_concurrently
from bestiary.sources.csv_files import read_exported_csv, write_csv
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import RAW_TABLES
from bestiary.sources.warehouse import RAW, Warehouse


def export_raw_layer(spark: SparkSession, raw: Tables, folder: str) -> None:
    """Write the declared columns of each raw table as CSV part files, under its file name."""

    def export_table(name: str) -> None:
        table = RAW_TABLES[name]
        write_csv(raw[name].select(table.schema.names), f"{folder}/{table.file_name}")

    run_concurrently(spark, export_table, raw)


def reload_raw_layer(warehouse: Warehouse, folder: str) -> Tables:
    """Overwrite all nine raw tables from a full export, and return the stored tables.

    A missing file aborts the reload before any table changes. A header or record that does not
    match the declared schema also fails the reload, leaving that file's table unchanged.
    """
    exported = {
        name: read_exported_csv(
            warehouse.spark, f"{folder}/{table.file_name}", table.schema
        )
        for name, table in RAW_TABLES.items()
    }
    return warehouse.replace_all(RAW, exported)
