"""Strict loader that infers types and stops at the first malformed file, plus a read-only audit."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bestiary.functions.csv_text import is_record
from bestiary.operators.frames import create_literal_df
from bestiary.plans.job_result import JobResult
from bestiary.session import run_concurrently
from bestiary.sources.csv_files import with_overrides
from bestiary.sources.delivery import inspect_columns, parse_records
from bestiary.sources.landing import UNAVAILABLE, LandingZone
from bestiary.sources.schemas import RawTable, get_tables_for_files
from bestiary.sources.warehouse import RAW, Warehouse

LOAD_REPORT_SCHEMA = "file_name string, table_name string, status string, row_count bigint, outcome string"

_SYNC_REPORT_SCHEMA = "file_name string, outcome string, record_count bigint"
_AUDIT_REPORT_SCHEMA = (
    "file_name string, table_name string, file_present boolean, table_present boolean,"
    " row_count bigint, audit_passed boolean"
)


def get_landing_zone(warehouse: Warehouse) -> LandingZone:
    return LandingZone(warehouse.spark, f"{warehouse.root}/landing")


def sync_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    file_names: Sequence[str] | None = None,
    refresh: bool = False,
) -> JobResult:
    """Sync a delivery to the landing zone without loading any tables.

    The report contains each file's ``outcome`` from ``LandingZone.sync`` and the ``record_count``
    of its cached copy, if any. An unavailable file is reported as a problem but does not block
    the other files.
    """
    tables = get_tables_for_files(file_names)
    landing = get_landing_zone(warehouse)
    outcomes = landing.sync(lines, [table.file_name for table in tables], refresh)
    cached_paths = landing.files()

    def count_records(table: RawTable) -> int:
        file_lines = landing.read({table.file_name: cached_paths[table.file_name]})
        return file_lines.filter(is_record(col("line_text"), table.schema)).count()

    available_tables = [table for table in tables if table.file_name in cached_paths]
    counts = run_concurrently(warehouse.spark, count_records, available_tables)
    report = [(t.file_name, outcomes[t.file_name], counts.get(t)) for t in tables]
    problems = [
        f"{name}: {outcome}" for name, outcome, _ in report if outcome == UNAVAILABLE
    ]
    return JobResult(
        create_literal_df(warehouse.spark, report, _SYNC_REPORT_SCHEMA), problems
    )


def load_raw_layer(
    warehouse: Warehouse,
    lines: DataFrame,
    file_names: Sequence[str] | None = None,
    refresh: bool = False,
) -> JobResult:
    """Land the given files of a delivery (all nine by default) and overwrite their raw tables.

    A file with no lines is marked ``unavailable`` and loading continues. The first file with a
    malformed record is marked ``failed``, and subsequent files ``not_run``. Only the tables of
    ``loaded`` files change. All files are validated before any table is written, so concurrent
    writes give the same result as a sequential load. ``outcome`` indicates whether a file was
    reused or fetched, as in ``sync_delivery``.
    """
    tables = get_tables_for_files(file_names)
    landing = get_landing_zone(warehouse)
    outcomes = landing.sync(lines, [table.file_name for table in tables], refresh)
    # A refresh must not fall back to a stale cached copy when the file is unavailable.
    cached_paths = landing.files()
    paths = {
        name: cached_paths[name]
        for name, outcome in outcomes.items()
        if outcome != UNAVAILABLE
    }
    columns = inspect_columns(landing.read(paths), tables).collect() if paths else []
    inferred_types = defaultdict(dict)
    for column in columns:
        inferred_types[column.file_name][column.column_name] = column.data_type
    statuses = _get_load_statuses(
        tables, set(paths), {c.file_name for c in columns if c.broken_records}
    )

    def load_table(table: RawTable) -> int:
        file_lines = landing.read({table.file_name: paths[table.file_name]})
        # inspect_columns has already verified that every record conforms to these types.
        records = file_lines.filter(is_record(col("line_text"), table.schema))
        typed_df = parse_records(
            records, with_overrides(table.schema, inferred_types[table.file_name])
        )
        return warehouse.replace(RAW, table.name, typed_df).count()

    counts = run_concurrently(
        warehouse.spark, load_table, [t for t in tables if statuses[t] == "loaded"]
    )
    report = [
        (t.file_name, t.name, statuses[t], counts.get(t), outcomes[t.file_name])
        for t in tables
    ]
    problems = [f"{t.file_name}: {statuses[t]}" for t in tables if t not in counts]
    return JobResult(
        create_literal_df(warehouse.spark, report, LOAD_REPORT_SCHEMA), problems
    )


def audit_raw_layer(
    warehouse: Warehouse, file_names: Sequence[str] | None = None
) -> JobResult:
    """Report which files have landed and which tables exist, with row counts. Read-only.

    Only a missing table fails the audit: a build needs no files and can run on an empty table.
    """
    tables = get_tables_for_files(file_names)
    landed_files = get_landing_zone(warehouse).files()
    stored = warehouse.tables(RAW)
    existing = [table for table in tables if table.name in stored]
    counts = run_concurrently(
        warehouse.spark, lambda table: stored[table.name].count(), existing
    )
    problems = [
        f"{table.name}: not loaded" for table in tables if table not in existing
    ]
    report = [
        (
            t.file_name,
            t.name,
            t.file_name in landed_files,
            t in existing,
            counts.get(t),
            not problems,
        )
        for t in tables
    ]
    return JobResult(
        create_literal_df(warehouse.spark, report, _AUDIT_REPORT_SCHEMA), problems
    )


def _get_load_statuses(
    tables: list[RawTable], available_files: set[str], malformed_files: set[str]
) -> dict[RawTable, str]:
    statuses = {}
    for table in tables:
        if "failed" in statuses.values():
            statuses[table] = "not_run"
        elif table.file_name in malformed_files:
            statuses[table] = "failed"
        else:
            statuses[table] = (
                "loaded" if table.file_name in available_files else UNAVAILABLE
            )
    return statuses
