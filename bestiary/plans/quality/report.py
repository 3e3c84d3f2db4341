"""Run data quality checks on catalog tables and determine whether the run passes."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, substring_index, try_element_at

from bestiary.operators.check_report import WEIGHT, failing_values, run_checks
from bestiary.operators.checks import Check
from bestiary.operators.frames import create_literal_df
from bestiary.plans.job_result import JobResult
from bestiary.plans.models.catalog import (
    LAYER_BY_PREFIX,
    get_model_for_counting,
    get_layer,
    get_lazy_models,
)
from bestiary.plans.quality.suite import ALL_CHECKS
from bestiary.session import run_concurrently
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import AUDIT, Warehouse

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "layer string, relation string, check_kind string, column_name string, severity string,"
    " failures bigint, status string"
)


class CheckResult(NamedTuple):
    """One row of a check report. ``status`` is ``pass``, ``warn``, ``fail`` or ``skipped``."""

    layer: str
    relation: str
    check_kind: str
    column_name: str
    severity: str
    failures: int | None
    status: str

    @classmethod
    def skipped(cls, check: Check) -> Self:
        return cls(
            get_layer(check.relation), *check.label, check.severity, None, "skipped"
        )

    @property
    def message(self) -> str:
        description = f"{self.relation}: {self.check_kind} on {self.column_name}"
        return f"{description} has {self.failures} failures"


def check_tables(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Build the report for ``checks`` on the given tables, including each table's layer."""
    layer_map = create_map(
        *[lit(value) for pair in LAYER_BY_PREFIX.items() for value in pair]
    )
    layer = try_element_at(layer_map, substring_index("relation", "_", 1))
    return run_checks(tables, checks).select(layer.alias("layer"), "*")


def collect_results(
    tables: Tables, checks: Sequence[Check]
) -> dict[Check, CheckResult]:
    """Run ``checks`` eagerly and return the results keyed by check."""
    report = check_tables(tables, checks).collect() if checks else []
    rows_by_label = {
        (row.relation, row.check_kind, row.column_name): row for row in report
    }
    return {
        check: CheckResult(**rows_by_label[check.label].asDict()) for check in checks
    }


def materialize_checked_columns(
    relation: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Materialize the columns of a lazy model that ``checks`` read, if any."""
    columns = _get_required_columns(relation, checks)
    return materialize(df.select(columns)) if columns else df


def prepare_check_inputs(
    spark: SparkSession, raw: Tables, checks: Sequence[Check]
) -> Tables:
    """Build the input tables for ``checks`` from ``raw``, without using a warehouse."""
    models = get_lazy_models(raw)

    def prepare_relation(relation: str) -> DataFrame:
        if relation not in models:
            return raw[relation]
        if get_layer(relation) == "staging":
            return models[relation]
        weighted_df = get_model_for_counting(
            raw, relation, _get_required_columns(relation, checks)
        )
        return materialize(weighted_df.withColumnRenamed("copies", WEIGHT))

    return run_concurrently(
        spark, prepare_relation, set().union(*(check.reads for check in checks))
    )


def verdict(spark: SparkSession, results: Iterable[CheckResult]) -> JobResult:
    """Convert check results to a ``JobResult``. Failures fail the job; warnings are only logged."""
    rows = list(results)
    for row in rows:
        if row.status == "warn":
            logger.warning("%s", row.message)
    problems = [row.message for row in rows if row.status == "fail"]
    return JobResult(create_literal_df(spark, rows, _REPORT_SCHEMA), problems)


def run_suite(
    spark: SparkSession, raw: Tables, checks: Sequence[Check] = ALL_CHECKS
) -> JobResult:
    """Run ``checks`` on the raw tables and the models derived from them."""
    return verdict(
        spark,
        collect_results(prepare_check_inputs(spark, raw, checks), checks).values(),
    )


def store_failing_values(
    warehouse: Warehouse, raw: Tables, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Write the values that fail ``checks`` to ``audit.failing_values`` and return them."""
    failures_df = failing_values(
        prepare_check_inputs(warehouse.spark, raw, checks), checks
    )
    return warehouse.replace(AUDIT, "failing_values", failures_df)


def _get_required_columns(relation: str, checks: Sequence[Check]) -> list[str]:
    subjects = [subject for check in checks for subject in (check.subject, check.key)]
    return sorted(
        {name for s in subjects if s.relation == relation for name in s.columns}
    )
