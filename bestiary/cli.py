"""CLI for scheduled jobs. Each command prints its report and exits with status 1 on failure."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.frames import create_literal_df, row_counts
from bestiary.operators.profile import compute_control_totals
from bestiary.plans.build.layers import BuildResult, build
from bestiary.plans.build.trial import compare_trial_build
from bestiary.plans.changes.deliveries import upsert_delivery
from bestiary.plans.changes.incremental import MART_TABLE, IncrementalMart
from bestiary.plans.changes.preview import mart_impact, measure_drift
from bestiary.plans.changes.revisions import merge_revisions
from bestiary.plans.ingest.by_header import load_by_header
from bestiary.plans.ingest.full_export import export_raw_layer, reload_raw_layer
from bestiary.plans.ingest.loader import audit_raw_layer, load_raw_layer, sync_delivery
from bestiary.plans.ingest.tolerant import build_from_delivery, load_with_quarantine
from bestiary.plans.job_result import JobResult
from bestiary.plans.models.catalog import (
    DEFAULT_TARGETS,
    MODELS,
    attach_warehouse,
    read_stored_models,
)
from bestiary.plans.quality.dictionary import describe_models, describe_sources
from bestiary.plans.quality.quarantine import split_raw_layer
from bestiary.plans.quality.report import run_suite, store_failing_values
from bestiary.plans.quality.sampling import draw_sample
from bestiary.queries import all_queries
from bestiary.session import create_session
from bestiary.sources.delivery_folder import has_lines_table, read_delivery
from bestiary.sources.inputs import Tables, raw_tables, read_input, stream_input
from bestiary.sources.schemas import (
    DECLARED_FILES,
    LOOKUP_TABLES,
    InvalidInputError,
    get_tables_for_files,
)
from bestiary.sources.warehouse import AUDIT, DEFAULT, RAW, STAGING, Warehouse
from bestiary.streaming.ingest import start_ingest
from bestiary.streaming.revisions import start_daily_counts, start_latest_stats
from bestiary.streaming.stats import (
    start_effort_mart,
    start_stat_checks,
    start_stat_tiers,
)

MAX_DISPLAY_ROWS = 100
MAX_DISPLAY_CHARS = 120

_NAMED_SCHEMAS = (RAW, STAGING, DEFAULT)
_FEED_STREAMS = {
    "ingest": (start_ingest, "export_lines"),
    "latest-stats": (start_latest_stats, "stat_revisions"),
    "daily-revisions": (start_daily_counts, "stat_revisions"),
}
_STAT_STREAMS = {
    "effort-value": start_effort_mart,
    "stat-tiers": start_stat_tiers,
    "stat-checks": start_stat_checks,
}


def _load(spark: SparkSession, args: Namespace) -> JobResult:
    """Load a CSV delivery with inferred types. Fails unless every file is loaded."""
    warehouse = _open_warehouse(spark, args)
    if has_lines_table(spark, args.delivery):
        return load_raw_layer(
            warehouse, _read_delivery_from_args(spark, args), args.files, args.refresh
        )
    return load_by_header(warehouse, args.delivery, args.files, dict(args.rename or ()))


def _sync(spark: SparkSession, args: Namespace) -> JobResult:
    """Fetch missing files into the landing zone without loading. Fails if any is unavailable."""
    lines_df = _read_delivery_from_args(spark, args, args.files)
    return sync_delivery(
        _open_warehouse(spark, args), lines_df, args.files, args.refresh
    )


def _load_tolerant(spark: SparkSession, args: Namespace) -> JobResult:
    """Load a CSV delivery with declared types and quarantine invalid lines."""
    warehouse = _open_warehouse(spark, args)
    lines_df = _read_delivery_from_args(spark, args, args.files)
    return _report_row_counts(load_with_quarantine(warehouse, lines_df, args.files))


def _import_parquet(spark: SparkSession, args: Namespace) -> JobResult:
    """Replace raw tables with the Parquet tables from an input folder."""
    raw = raw_tables(
        spark, args.input, [table.name for table in get_tables_for_files(args.files)]
    )
    return _report_row_counts(_open_warehouse(spark, args).replace_all(RAW, raw))


def _export(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the raw layer to a new folder as CSV."""
    export_raw_layer(spark, _raw(spark, args), args.folder)
    return _report_row_counts(_raw(spark, args))


def _reload(spark: SparkSession, args: Namespace) -> JobResult:
    """Replace the entire raw layer with the output of the export command."""
    reloaded_tables = reload_raw_layer(_open_warehouse(spark, args), args.folder)
    return JobResult(compute_control_totals(reloaded_tables))


def _audit(spark: SparkSession, args: Namespace) -> JobResult:
    """Report on landed files and raw tables without writing. Fails if a table is missing."""
    return audit_raw_layer(_open_warehouse(spark, args), args.files)


def _check(spark: SparkSession, args: Namespace) -> JobResult:
    """Run all quality checks without writing models. Fails on a failed check, not on a warning."""
    return run_suite(spark, _raw(spark, args))


def _failing_values(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the values that fail quality checks to audit.failing_values."""
    return JobResult(
        store_failing_values(_open_warehouse(spark, args), _raw(spark, args))
    )


def _describe(spark: SparkSession, args: Namespace) -> JobResult:
    """List each column of the built models with its description, checks and nulls."""
    return JobResult(describe_models(read_stored_models(_open_warehouse(spark, args))))


def _describe_sources(spark: SparkSession, args: Namespace) -> JobResult:
    """List each column of the raw tables with its description, checks and parent table."""
    warehouse = _open_warehouse(spark, args)
    warehouse.attach(RAW)
    return JobResult(describe_sources(warehouse))


def _trial(spark: SparkSession, args: Namespace) -> JobResult:
    """Build the warehouse and a trial copy with a delivery upserted, then compare check results."""
    trial_warehouse = Warehouse(
        spark, args.trial, dict(zip(_NAMED_SCHEMAS, args.trial_schema_names))
    )
    lines_df = read_input(spark, args.input, "export_lines")
    return JobResult(
        compare_trial_build(_open_warehouse(spark, args), trial_warehouse, lines_df)
    )


def _build(spark: SparkSession, args: Namespace) -> JobResult:
    """Build and validate the models. Fails on a failed check, not on a warning."""
    return build(
        _open_warehouse(spark, args), _raw(spark, args), args.models, args.gated
    )


def _load_and_build(spark: SparkSession, args: Namespace) -> JobResult:
    """Load the six non-lookup tables from a delivery and build with the existing lookup tables."""
    warehouse = _open_warehouse(spark, args)
    lookups = {name: warehouse.read(RAW, name) for name in LOOKUP_TABLES}
    return build_from_delivery(
        warehouse, _read_delivery_from_args(spark, args), lookups
    )


def _quarantine(spark: SparkSession, args: Namespace) -> JobResult:
    """Split the raw tables into the clean and quarantine schemas."""
    return split_raw_layer(_open_warehouse(spark, args), _raw(spark, args))


def _sample(spark: SparkSession, args: Namespace) -> JobResult:
    """Copy a sample of the evolution chains, with all related rows, to the sample schema."""
    warehouse = _open_warehouse(spark, args)
    return _report_row_counts(
        draw_sample(warehouse, _raw(spark, args), args.fraction, args.seed)
    )


def _drift(spark: SparkSession, args: Namespace) -> JobResult:
    """Compare each measure's distribution between the delivery and the stored raw table."""
    return JobResult(
        measure_drift(_read_delivery_from_args(spark, args), _raw(spark, args))
    )


def _impact(spark: SparkSession, args: Namespace) -> JobResult:
    """Preview an upsert's changes to the main mart and write them to audit.mart_impact."""
    changes_df = mart_impact(
        read_input(spark, args.input, "export_lines"), _raw(spark, args)
    )
    return JobResult(
        _open_warehouse(spark, args).replace(AUDIT, "mart_impact", changes_df)
    )


def _upsert(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert a partial delivery into the stored raw tables."""
    warehouse = _open_warehouse(spark, args)
    lines_df = read_input(spark, args.input, "export_lines")
    tables = get_tables_for_files(args.files)
    return _report_row_counts(
        {table.name: upsert_delivery(warehouse, lines_df, table) for table in tables}
    )


def _merge_revisions(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge the revision feed into the stored stats table."""
    revisions_df = read_input(spark, args.input, "stat_revisions")
    merged_df = merge_revisions(_open_warehouse(spark, args), revisions_df)
    return _report_row_counts({"raw_creature_stats": merged_df})


def _refresh_mart(spark: SparkSession, args: Namespace) -> JobResult:
    """Refresh the incremental main mart from the revision feed."""
    mart = IncrementalMart(_open_warehouse(spark, args), _raw(spark, args))
    mart.catch_up(read_input(spark, args.input, "stat_revisions"))
    return _report_row_counts({MART_TABLE: mart.read()})


def _stream(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a streaming query, resuming from its last checkpoint."""
    warehouse = _open_warehouse(spark, args)
    if args.stream in _FEED_STREAMS:
        start_stream, feed_name = _FEED_STREAMS[args.stream]
        stream = start_stream(
            warehouse, stream_input(spark, args.input, feed_name), args.interval
        )
    else:
        stats_df = stream_input(spark, args.input, "raw_creature_stats")
        stream = _STAT_STREAMS[args.stream](
            warehouse, stats_df, _raw(spark, args), args.interval
        )
    return JobResult(stream.finish())


def _compact(spark: SparkSession, args: Namespace) -> JobResult:
    """Compact a table's batches into a single write. Stop its stream first."""
    warehouse, (schema, name) = _open_warehouse(spark, args), args.table
    return _report_row_counts(
        {name: warehouse.replace(schema, name, warehouse.read(schema, name))}
    )


def _superseded(spark: SparkSession, args: Namespace) -> JobResult:
    """List a table's superseded folders that a retention job may remove. Deletes nothing."""
    folders = _open_warehouse(spark, args).table(*args.table).superseded_folders()
    return JobResult(create_literal_df(spark, zip(folders), "folder string"))


def _sql(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a Spark SQL query over the tables and views of the warehouse."""
    attach_warehouse(_open_warehouse(spark, args))
    return JobResult(spark.sql(args.text))


def _query(spark: SparkSession, args: Namespace) -> JobResult:
    """Run a named query on an input folder."""
    return JobResult(all_queries()[args.query](spark, args.input))


_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--schema-names": {
        "nargs": 3,
        "default": (),
        "metavar": ("RAW", "STAGING", "DEFAULT"),
        "help": "the names of the warehouse's schemas in the catalog",
    },
    "--trial": {"required": True, "help": "root folder of the trial warehouse"},
    "--trial-schema-names": {
        "nargs": 3,
        "default": ("trial_raw", "trial_stg", "trial"),
        "metavar": ("RAW", "STAGING", "DEFAULT"),
    },
    "--input": {
        "required": True,
        "help": "folder with one <table>.parquet for each table",
    },
    "--delivery": {
        "required": True,
        "help": "folder with CSV files or export_lines.parquet",
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "metavar": ("DECLARED", "SENT"),
        "help": "the sender's word for a word in the names of files and columns",
    },
    "--table": {"required": True, "nargs": 2, "metavar": ("SCHEMA", "NAME")},
    "--folder": {"required": True, "help": "folder of the CSV export"},
    "--files": {
        "nargs": "+",
        "choices": DECLARED_FILES,
        "metavar": "FILE",
        "help": "default: all",
    },
    "--refresh": {
        "action": "store_true",
        "help": "land files anew that have landed before",
    },
    "--schema": {
        "default": RAW,
        "help": "schema with the raw tables: raw, clean or sample",
    },
    "--models": {
        "nargs": "+",
        "choices": MODELS,
        "metavar": "MODEL",
        "default": DEFAULT_TARGETS,
    },
    "--gated": {
        "action": "store_true",
        "help": "skip the models downstream of a failed check",
    },
    "--fraction": {"type": float, "default": 0.1},
    "--seed": {"type": int, "default": 42},
    "--interval": {
        "help": "keep polling this often, such as '1 minute', instead of ending"
    },
    "--output": {"help": "new folder for the whole report as Parquet"},
    "stream": {"choices": [*_FEED_STREAMS, *_STAT_STREAMS]},
    "text": {
        "help": "such as 'SELECT stat_tier, count(*) FROM dim_creature GROUP BY ALL'"
    },
    "query": {"choices": all_queries(), "metavar": "QUERY", "help": "%(choices)s"},
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], JobResult], str]] = {
    "load": (_load, "--warehouse --delivery --rename --files --refresh"),
    "sync": (_sync, "--warehouse --delivery --rename --files --refresh"),
    "load-tolerant": (_load_tolerant, "--warehouse --delivery --rename --files"),
    "import-parquet": (_import_parquet, "--warehouse --input --files"),
    "export": (_export, "--warehouse --schema --folder"),
    "reload": (_reload, "--warehouse --folder"),
    "audit": (_audit, "--warehouse --files"),
    "check": (_check, "--warehouse --schema"),
    "failing-values": (_failing_values, "--warehouse --schema"),
    "describe": (_describe, "--warehouse"),
    "describe-sources": (_describe_sources, "--warehouse"),
    "trial": (_trial, "--warehouse --trial --trial-schema-names --input"),
    "build": (_build, "--warehouse --schema --models --gated"),
    "load-and-build": (_load_and_build, "--warehouse --delivery --rename"),
    "quarantine": (_quarantine, "--warehouse --schema"),
    "sample": (_sample, "--warehouse --schema --fraction --seed"),
    "drift": (_drift, "--warehouse --schema --delivery --rename"),
    "impact": (_impact, "--warehouse --schema --input"),
    "upsert": (_upsert, "--warehouse --input --files"),
    "merge-revisions": (_merge_revisions, "--warehouse --input"),
    "refresh-mart": (_refresh_mart, "--warehouse --schema --input"),
    "stream": (_stream, "stream --warehouse --schema --input --interval"),
    "compact": (_compact, "--warehouse --table"),
    "superseded": (_superseded, "--warehouse --table"),
    "sql": (_sql, "text --warehouse"),
    "query": (_query, "query --input"),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bestiary").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or create_session(), args)
    except InvalidInputError as error:
        print(f"FAILED {error}", file=sys.stderr)
        return 1
    if isinstance(result, BuildResult):
        result.checks.show(MAX_DISPLAY_ROWS, truncate=False)
    report_df = result.report
    if args.output:
        report_df.write.parquet(args.output)
        report_df = report_df.sparkSession.read.parquet(args.output)
    report_df.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)
    for error in result.problems:
        print(f"FAILED {error}", file=sys.stderr)
    return 1 if result.problems else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bestiary", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in (*arg_names.split(), "--output"):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
            if arg_name == "--warehouse":
                subparser.add_argument("--schema-names", **_ARGUMENTS["--schema-names"])
    return parser


def _read_delivery_from_args(
    spark: SparkSession, args: Namespace, file_names: Sequence[str] | None = None
) -> DataFrame:
    return read_delivery(spark, args.delivery, file_names, dict(args.rename or ()))


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, dict(zip(_NAMED_SCHEMAS, args.schema_names))
    )


def _raw(spark: SparkSession, args: Namespace) -> Tables:
    return _open_warehouse(spark, args).raw_tables(args.schema)


def _report_row_counts(tables: Tables) -> JobResult:
    return JobResult(row_counts(tables))
