"""Materialize models layer by layer, validating each layer as soon as it is built."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.checks import Check
from bestiary.operators.frames import create_literal_df, row_counts
from bestiary.plans.job_result import JobResult
from bestiary.plans.models.catalog import (
    DEFAULT_TARGETS,
    MODELS,
    Model,
    resolve_dependencies,
)
from bestiary.plans.models.staging import STAGING_MODEL_BY_SOURCE, STAGING_MODELS
from bestiary.plans.quality.report import (
    CheckResult,
    materialize_checked_columns,
    collect_results,
    verdict,
)
from bestiary.plans.quality.suite import ALL_CHECKS
from bestiary.session import run_concurrently, job_pool
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import RAW_TABLES, InvalidInputError
from bestiary.sources.warehouse import AUDIT, Warehouse

logger = logging.getLogger(__name__)

CHECK_REPORT = "check_report"

_MODEL_LAYERS = ("staging", "intermediate", "marts")
_MODEL_REPORT = (
    "model_name string, layer string, stored_as string, status string, blocking_checks bigint,"
    " row_count bigint, checks bigint, failed bigint, warned bigint"
)


@dataclass(frozen=True, kw_only=True)
class BuildResult(JobResult):
    """Build output: ``report`` has one row per model, and ``checks`` one row per check."""

    checks: DataFrame


class _LayerValidation(NamedTuple):
    """Check results and row counts for a built layer."""

    results: dict[Check, CheckResult]
    row_counts: dict[str, int]


def build(
    warehouse: Warehouse,
    raw: Tables,
    targets: Sequence[str] = DEFAULT_TARGETS,
    gated: bool = False,
    checks: Sequence[Check] = ALL_CHECKS,
) -> BuildResult:
    """Rebuild ``targets`` and their dependencies, and run the checks that read only those tables.

    By default, failed checks are only reported, so each layer is validated while the next is being
    built. If ``gated``, the build waits for the checks, and a failed check blocks every model that
    depends on all the tables it reads. Blocked models are skipped, along with the checks that read
    them, and any previous version is left in place.

    Check results are also written to ``audit.check_report``. The build fails fast if a raw column
    required by staging is missing or its type has drifted.
    """
    spark = warehouse.spark
    models = resolve_dependencies(targets)
    sources = set().union(*(model.upstream for model in models)) & set(RAW_TABLES)
    in_scope = sources | {model.name for model in models}
    checks = [check for check in checks if check.reads <= in_scope]

    tables = {name: _cast_to_declared_types(name, raw[name]) for name in sources}
    results = collect_results(
        tables, [check for check in checks if check.reads <= sources]
    )
    blocker_counts, validation_futures = {}, []
    with job_pool(spark) as submit:
        for layer in _MODEL_LAYERS:
            layer_models = [model for model in models if model.layer == layer]
            blocker_counts |= {
                model: _count_blocking_checks(model, results) if gated else 0
                for model in layer_models
            }
            built = _materialize_models(
                warehouse,
                tables,
                [model for model in layer_models if not blocker_counts[model]],
            )
            validation_futures.append(
                submit(_validate_layer, spark, tables, built, checks)
            )
            tables = tables | built
            if gated:
                results |= validation_futures[-1].result().results

    model_row_counts = {}
    for validation in (future.result() for future in validation_futures):
        results |= validation.results
        model_row_counts |= validation.row_counts
    all_results = [results.get(check) or CheckResult.skipped(check) for check in checks]
    suite_result = verdict(spark, all_results)
    warehouse.replace(AUDIT, CHECK_REPORT, suite_result.report.coalesce(1))
    summary = [
        _summarize_model(
            model, blocker_counts[model], model_row_counts.get(model.name), all_results
        )
        for model in models
    ]
    report_df = create_literal_df(spark, summary, _MODEL_REPORT)
    return BuildResult(
        report=report_df, problems=suite_result.problems, checks=suite_result.report
    )


def _cast_to_declared_types(name: str, df: DataFrame) -> DataFrame:
    """Enforce the declared types of the raw columns used by staging.

    Loaders cannot infer the type of an all-null column, so it is cast instead of rejected.
    """
    actual_types = dict(df.dtypes)
    for column in STAGING_MODELS[STAGING_MODEL_BY_SOURCE[name]].columns.values():
        declared_type = RAW_TABLES[name].schema[column].dataType.simpleString()
        if column not in actual_types:
            raise InvalidInputError(f"{name} has no column {column}")
        if actual_types[column] != declared_type:
            if not df.dropna(subset=column).isEmpty():
                raise InvalidInputError(
                    f"{name}.{column} is {actual_types[column]} instead of {declared_type}"
                )
            df = df.withColumn(column, df[column].cast(declared_type))
    return df


def _count_blocking_checks(model: Model, results: dict[Check, CheckResult]) -> int:
    failed_checks = [
        check for check, result in results.items() if result.status == "fail"
    ]
    count = sum(check.reads <= model.upstream for check in failed_checks)
    if count:
        logger.warning(
            "Skipping %s, since %d checks of its inputs failed", model.name, count
        )
    return count


def _materialize_models(
    warehouse: Warehouse, inputs: Tables, models: Sequence[Model]
) -> dict[str, DataFrame]:
    materialized = run_concurrently(
        warehouse.spark, lambda model: model.store(warehouse, inputs), models
    )
    return {model.name: df for model, df in materialized.items()}


def _validate_layer(
    spark: SparkSession, upstream: Tables, built: Tables, checks: Sequence[Check]
) -> _LayerValidation:
    """Count rows in the newly ``built`` models and run the checks that have become runnable."""
    if not built:
        return _LayerValidation({}, {})
    available = upstream.keys() | built.keys()
    ready_checks = [
        check
        for check in checks
        if check.reads <= available and check.reads & built.keys()
    ]
    # Materialize views to avoid recomputing them for the row count and for each check.
    built = {
        name: (
            materialize_checked_columns(name, df, ready_checks)
            if MODELS[name].view
            else df
        )
        for name, df in built.items()
    }
    with job_pool(spark) as submit:
        counts_future = submit(row_counts(built).collect)
        return _LayerValidation(
            collect_results({**upstream, **built}, ready_checks),
            dict(counts_future.result()),
        )


def _summarize_model(
    model: Model,
    blocker_count: int,
    row_count: int | None,
    results: Sequence[CheckResult],
) -> tuple:
    statuses = [result.status for result in results if result.relation == model.name]
    return (
        model.name,
        model.layer,
        model.stored_as,
        "skipped" if blocker_count else "built",
        blocker_count,
        row_count,
        len(statuses),
        statuses.count("fail"),
        statuses.count("warn"),
    )
