"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from bestiary.operators.frames import create_literal_df
from bestiary.sources.folders import glob_paths
from bestiary.sources.schemas import INPUT_SCHEMAS, RAW_TABLES
from bestiary.sources.scratch import get_checkpoint_folder
from bestiary.sources.stored_table import StoredTable
from tests.catalogues import STAT_LOOKUP


def collect_row_counts(df, *columns):
    """Collect rows into a Counter of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def table(spark, name, rows):
    """Create a DataFrame for the named input table from dicts. Missing columns are null."""
    schema = INPUT_SCHEMAS[name]
    return create_literal_df(
        spark, [[row.get(c) for c in schema.names] for row in rows], schema
    )


def make_raw_tables(spark, tables):
    """Create DataFrames for all nine raw tables from dicts."""
    return {name: table(spark, name, tables.get(name, [])) for name in RAW_TABLES}


def delivery(spark, **files):
    """Create a delivery DataFrame from each file's lines, keyed by file name without ``.csv``."""
    lines = [
        (f"{stem}.csv", line)
        for stem, file_lines in files.items()
        for line in file_lines
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
    return create_literal_df(spark, rows, INPUT_SCHEMAS["export_lines"])


def append_parquet_file(data_dir, name, rows):
    """Append a Parquet part file to a table in the input directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])), part_path
    )


def write_input_tables(data_dir, tables):
    """Write all input tables to a directory. Omitted tables are empty, except the stat lookup."""
    for name in INPUT_SCHEMAS:
        append_parquet_file(
            data_dir, name, {"raw_stats": STAT_LOOKUP, **tables}.get(name, [])
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the tables in an input directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert _sort_rows(actual) == [
        [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        ]
        for row in _sort_rows(expected)
    ]


def list_scratch_dirs(spark):
    """Return the directories that currently hold the session's intermediate results."""
    return set(
        glob_paths(spark, f"{get_checkpoint_folder(spark)}/bestiary-temporary-*")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stop_at_write(table_name, after_write=False):
    """Inject a failure just before (or after) the table is written and expect the job to raise."""
    original_write = StoredTable._write

    def failing_write(stored_table, df, suffix):
        is_target = stored_table._folder.endswith(f"/{table_name}")
        if after_write or not is_target:
            original_write(stored_table, df, suffix)
        if is_target:
            raise InterruptedError("stopped by the test")

    with patch.object(StoredTable, "_write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sort_rows(arrow_table):
    def sort_key(row):
        return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]

    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in arrow_table.columns
    ]
    return sorted(
        map(list, zip(*(column.to_pylist() for column in columns))), key=sort_key
    )
