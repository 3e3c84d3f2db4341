"""Evaluate multiple data quality checks together and report their failure counts.

Running checks separately would shuffle a large table once for its own key and again for every
table that references it. Instead, all checks on a key share one aggregation that counts the rows
per key value in each table. Nulls, duplicates and orphans are all derived from those counts. No
join is needed, and partial aggregation reduces a hot key to one row before the shuffle.

If a table has a ``WEIGHT`` column, each row is counted that many times.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from bestiary.functions.aggregates import weighted_count
from bestiary.functions.logic import any_of
from bestiary.operators.checks import (
    STATUS_BY_SEVERITY,
    Check,
    KeyCheck,
    RowCheck,
    CheckTarget,
    KeyCounts,
)
from bestiary.operators.frames import create_literal_df, union_all
from bestiary.operators.violations import normalize_foreign_key

WEIGHT = "_weight"

SAMPLE_FRACTION = 0.01
MAX_COMMON_VALUES = 8

_LABELS = (
    "number int, relation string, check_kind string, column_name string, severity string,"
    " if_failed string"
)


class _FailureSource(NamedTuple):
    """A DataFrame shared by several checks: either per-key counts or the checked table itself.

    For each check, ``failures`` gives a row's failure count (null if there are none), and
    ``values`` gives the row's checked value as a string.
    """

    rows: DataFrame
    failures: Mapping[Check, Column]
    values: Mapping[Check, Column]


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one report row per check, including passing checks and checks on empty tables.

    The columns are ``relation``, ``check_kind``, ``column_name``, ``severity``, ``failures`` and
    ``status``. The status is ``pass`` if there are no failures, otherwise ``fail`` or ``warn``
    depending on severity.
    """
    numbers = _number_checks(checks)

    def sum_failures(source: _FailureSource) -> DataFrame:
        sums = [(lit(numbers[check]), F.sum(n)) for check, n in source.failures.items()]
        return source.rows.agg(explode(create_map(*chain(*sums)))).toDF(
            "number", "failures"
        )

    report = _with_check_labels(
        union_all(map(sum_failures, _build_failure_sources(tables, checks))), numbers
    )
    status = when(col("failures") > 0, col("if_failed")).otherwise("pass")
    return report.fillna(0, "failures").withColumn("status", status).drop("if_failed")


def failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return failure counts per check and ``value``, at about the same cost as ``run_checks``.

    Values are cast to strings, with composite keys comma-separated. A null value stays null. A
    string foreign key that cannot be parsed as a number is reported as its raw value.
    """
    numbers = _number_checks(checks)

    def explode_failures(source: _FailureSource) -> DataFrame:
        structs = [
            struct(
                lit(numbers[check]).alias("number"),
                source.values[check].alias("value"),
                count.cast("bigint").alias("failures"),
            )
            for check, count in source.failures.items()
        ]
        failing = source.rows.filter(
            any_of(count > 0 for count in source.failures.values())
        )
        return failing.select(inline(array(*structs))).filter(col("failures") > 0)

    by_value = union_all(
        map(explode_failures, _build_failure_sources(tables, checks))
    ).groupBy("number", "value")
    return _with_check_labels(
        by_value.agg(F.sum("failures").alias("failures")), numbers
    ).drop("if_failed")


def _number_checks(checks: Sequence[Check]) -> dict[Check, int]:
    if not checks:
        raise ValueError("There are no checks to run")
    numbers = {check: number for number, check in enumerate(checks)}
    if len({check.label for check in numbers}) < len(numbers):
        raise ValueError(
            "A report cannot tell apart two checks of one kind on the same column"
        )
    return numbers


def _with_check_labels(rows: DataFrame, numbers: Mapping[Check, int]) -> DataFrame:
    """Replace the ``number`` column with the corresponding check's label columns."""
    labels = [
        (n, *c.label, c.severity, STATUS_BY_SEVERITY[c.severity])
        for c, n in numbers.items()
    ]
    labelled = broadcast(create_literal_df(rows.sparkSession, labels, _LABELS)).join(
        rows, "number"
    )
    return labelled.drop("number")


def _as_text(columns: Sequence[str]) -> Column:
    strings = [col(name).cast("string") for name in columns]
    return strings[0] if len(strings) == 1 else array_join(array(*strings), ",", "null")


def _build_failure_sources(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> list[_FailureSource]:
    """Build one aggregation per checked key and one scan per table for the remaining checks."""
    by_key = defaultdict(list)
    by_relation = defaultdict(list)
    key_by_target = {}
    for check in checks:
        if not isinstance(check, RowCheck):
            by_key[check.key].append(check)
            key_by_target |= {check.subject: check.key, check.key: check.key}
    for check in checks:
        if isinstance(check, RowCheck):
            # A check that supports both modes uses a key aggregation only if one already exists.
            if isinstance(check, KeyCheck) and check.subject in key_by_target:
                by_key[key_by_target[check.subject]].append(check)
            else:
                by_relation[check.relation].append(check)
    key_sources = [
        _evaluate_key_checks(tables, key, group) for key, group in by_key.items()
    ]
    return key_sources + [
        _evaluate_row_checks(tables[relation], group)
        for relation, group in by_relation.items()
    ]


def _evaluate_row_checks(rows: DataFrame, checks: Sequence[RowCheck]) -> _FailureSource:
    failures = {check: when(check.is_broken(), _weight(rows)) for check in checks}
    return _FailureSource(
        rows, failures, {check: _as_text(check.subject.columns) for check in checks}
    )


def _evaluate_key_checks(
    tables: Mapping[str, DataFrame], key: CheckTarget, checks: Sequence[KeyCheck]
) -> _FailureSource:
    targets = list(dict.fromkeys([key, *(check.subject for check in checks)]))
    value_names = [f"value_{index}" for index in range(len(key.columns))]

    def project_keys(target: CheckTarget) -> DataFrame:
        rows = tables[target.relation]
        values = [
            normalize_foreign_key(rows, column, tables[key.relation], key_column)
            for column, key_column in zip(target.columns, key.columns)
        ]
        raw_value = col(target.columns[0])
        projection = [
            *values,
            raw_value.isNull(),
            lit(targets.index(target)),
            _weight(rows),
        ]
        malformed = when(values[0].isNull(), raw_value.cast("string"))
        names = *value_names, "is_null", "subject", "weight", "malformed"
        return rows.select(*projection, malformed).toDF(*names)

    def count_target_rows(n: int) -> Column:
        return weighted_count(col("subject") == n, col("weight")).alias(f"rows_{n}")

    # Only string keys can be malformed, so keep the grouping key narrow when there are none.
    has_strings = any(
        dict(tables[t.relation].dtypes)[t.columns[0]] == "string" for t in targets
    )
    raw_cols = ["malformed"] if has_strings else []
    keys_df = union_all(map(project_keys, targets))
    group_by = [*value_names, "is_null", *raw_cols]
    if len(value_names) > 1 and len(targets) == 1:
        counts_df = _count_combinations(keys_df, group_by, value_names[-1], "rows_0")
    else:
        counts_df = keys_df.groupBy(group_by).agg(
            *map(count_target_rows, range(len(targets)))
        )
    value = col("value_0")
    is_null = col("is_null")
    row_counts = {target: col(f"rows_{n}") for n, target in enumerate(targets)}
    failures = {
        check: check.failures(
            KeyCounts(value, is_null, row_counts[check.subject], row_counts[key])
        )
        for check in checks
    }
    display_value = coalesce(*raw_cols, _as_text(value_names))
    return _FailureSource(counts_df, failures, dict.fromkeys(checks, display_value))


def _count_combinations(
    df: DataFrame, keys: Sequence[str], pivot_col: str, name: str
) -> DataFrame:
    """Group by ``keys`` and sum ``weight`` into the column ``name``.

    ``pivot_col``, the last column of the composite key, typically has low cardinality. Its frequent
    values are pivoted into columns so they are shuffled as one row. Other values get a row each.
    """
    value = col(pivot_col)
    other_keys = [column for column in keys if column != pivot_col]
    frequent = _sample_frequent_values(df, pivot_col)
    is_frequent = any_of([lit(False), *map(value.eqNullSafe, frequent)])
    cases = [*((v, value == v) for v in frequent), (col("_rare"), ~is_frequent)]
    pivoted = df.groupBy(*other_keys, when(~is_frequent, value).alias("_rare")).agg(
        *[
            F.sum(when(cond, col("weight"))).alias(f"_{n}")
            for n, (_, cond) in enumerate(cases)
        ]
    )
    counts = [
        struct(v.alias(pivot_col), col(f"_{n}").alias(name))
        for n, (v, _) in enumerate(cases)
    ]
    return pivoted.select(*other_keys, inline(array(*counts))).filter(isnotnull(name))


def _sample_frequent_values(rows: DataFrame, column: str) -> list[Column]:
    """Return the most frequent values in a sample of an integer or string column.

    The selection affects only performance, not correctness.
    """
    dtype = dict(rows.dtypes)[column]
    if dtype not in ("int", "bigint", "string"):
        return []
    counts = (
        rows.select(column)
        .sample(SAMPLE_FRACTION, seed=0)
        .dropna()
        .groupBy(column)
        .count()
    )
    frequent = counts.orderBy(desc("count"), column).take(MAX_COMMON_VALUES)
    return [lit(value).cast(dtype) for value, _ in frequent]


def _weight(rows: DataFrame) -> Column:
    return col(WEIGHT) if WEIGHT in rows.columns else lit(1).cast("bigint")
