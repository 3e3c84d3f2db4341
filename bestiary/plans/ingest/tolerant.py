"""Tolerant loader that enforces the declared types and quarantines invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bestiary.plans.build.layers import BuildResult, build
from bestiary.session import run_concurrently
from bestiary.sources.delivery import (
    list_delivered_files,
    rejected_lines,
    get_typed_records,
)
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import NON_LOOKUP_TABLES, RAW_TABLES, get_tables_for_files
from bestiary.sources.warehouse import QUARANTINE, RAW, Warehouse

REJECTED_LINES = "rejected_lines"


def load_with_quarantine(
    warehouse: Warehouse, lines: DataFrame, file_names: Sequence[str] | None = None
) -> Tables:
    """Overwrite raw tables with the well-formed records of their files, and quarantine the rest.

    By default every delivered file is loaded, and lines from undeclared files are rejected. If
    ``file_names`` is given, only those files are loaded (a missing file as an empty table) and all
    other lines are ignored. Returns the stored tables, including the quarantine table.
    """
    tables = get_tables_for_files(
        list_delivered_files(lines) if file_names is None else file_names
    )
    if file_names is not None:
        lines = lines.filter(col("file_name").isin(list(file_names)))

    def load_table(name: str) -> DataFrame:
        if name == REJECTED_LINES:
            return warehouse.replace(QUARANTINE, name, rejected_lines(lines))
        return warehouse.replace(RAW, name, get_typed_records(lines, RAW_TABLES[name]))

    return run_concurrently(
        warehouse.spark, load_table, [REJECTED_LINES, *(table.name for table in tables)]
    )


def build_from_delivery(
    warehouse: Warehouse, lines: DataFrame, lookups: Tables
) -> BuildResult:
    """Load the six non-lookup tables from a delivery, add the lookups, and run the full build."""
    file_names = [RAW_TABLES[name].file_name for name in NON_LOOKUP_TABLES]
    loaded = load_with_quarantine(warehouse, lines, file_names)
    return build(warehouse, {**loaded, **warehouse.replace_all(RAW, lookups)})
