"""CSV file loader that derives each table's columns from the file header."""

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from bestiary.operators.frames import create_literal_df
from bestiary.plans.ingest.loader import LOAD_REPORT_SCHEMA
from bestiary.plans.job_result import JobResult
from bestiary.session import run_concurrently
from bestiary.sources.csv_files import read_csv_text, with_inferred_types
from bestiary.sources.delivery_folder import to_source_names, find_delivered_paths
from bestiary.sources.schemas import RawTable, InvalidInputError, get_tables_for_files
from bestiary.sources.warehouse import RAW, Warehouse


def load_by_header(
    warehouse: Warehouse,
    folder: str,
    file_names: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> JobResult:
    """Overwrite raw tables from the given files in ``folder`` (all nine by default).

    Each table gets exactly the columns in its file's header, in order, with inferred types. Quoted
    fields may contain line breaks. Files are read in place, so there is no cached copy to go
    stale. A missing file is reported as ``unavailable``.

    Every file is fully scanned before any table is written. A folder with none of the files, a
    malformed record or part files with mismatched headers therefore raise without changing a table.
    """
    spark = warehouse.spark
    tables = get_tables_for_files(file_names)
    paths = find_delivered_paths(spark, folder, tables, renames)

    def read_table(table: RawTable) -> DataFrame:
        column_mapping = {
            to_source_names(name, renames): name for name in table.schema.names
        }
        try:
            untyped_df = read_csv_text(spark, paths[table]).withColumnsRenamed(
                column_mapping
            )
            return with_inferred_types(untyped_df, table.type_overrides)
        except (PySparkException, Py4JJavaError) as error:
            raise InvalidInputError(
                f"{paths[table]} could not be read: {error}"
            ) from error

    dfs = run_concurrently(spark, read_table, paths)
    counts = run_concurrently(
        spark, lambda t: warehouse.replace(RAW, t.name, dfs[t]).count(), paths
    )
    report = [
        (
            (t.file_name, t.name, "loaded", counts[t], "read_in_place")
            if t in paths
            else (t.file_name, t.name, "unavailable", None, "unavailable")
        )
        for t in tables
    ]
    problems = [
        f"{table.file_name}: unavailable" for table in tables if table not in paths
    ]
    return JobResult(create_literal_df(spark, report, LOAD_REPORT_SCHEMA), problems)
