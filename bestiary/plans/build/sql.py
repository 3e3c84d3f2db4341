"""DuckDB reference queries for the build reports. Tests compare Spark's output against these."""

from bestiary.plans.changes.sql import after_upsert_sql
from bestiary.plans.models.sql import BUILT_MODELS, WITH_MODELS
from bestiary.plans.quality.sql import (
    CHECK_SUITE_REPORT,
    CHECKS_WITH_DEPENDENCIES,
    union_all,
)

_STAGING = [name for name in BUILT_MODELS if name.startswith("stg_")]


def _with_sources(*staging_models: str) -> list[str]:
    return [*staging_models, *(name.replace("stg_", "raw_") for name in staging_models)]


_UPSTREAM = {
    **{name: [name.replace("stg_", "raw_")] for name in _STAGING},
    "int_creature_stats_pivoted": _with_sources("stg_creature_stats", "stg_stats"),
    "dim_creature": [*_with_sources(*_STAGING), "int_creature_stats_pivoted"],
    "dim_effort_value": _with_sources(
        "stg_creature", "stg_creature_stats", "stg_stats"
    ),
}

_MODEL_SIZES = union_all(
    f"SELECT '{name}' AS model_name, {inputs} AS upstream, count(*) AS row_count FROM {name}"
    for name, inputs in _UPSTREAM.items()
)

_WITH_RESULTS = f"""
{WITH_MODELS},
models AS MATERIALIZED ({_MODEL_SIZES}),
results AS MATERIALIZED ({CHECKS_WITH_DEPENDENCIES})
"""

WAREHOUSE_BUILD = f"""
{_WITH_RESULTS}
SELECT model_name, layer, if(layer = 'intermediate', 'view', 'table') AS stored_as, row_count,
       count(*) AS checks, count(*) FILTER (status = 'fail') AS failed,
       count(*) FILTER (status = 'warn') AS warned
FROM models JOIN results ON relation = model_name GROUP BY ALL
"""


def _blocking_checks_sql(skipped_sql: str) -> str:
    """Build SQL to count blocking checks per model, given the skipped models in ``skipped_sql``."""
    return f"""
    SELECT model_name, row_count, count(relation) AS blocking_checks
    FROM models LEFT JOIN (
        FROM results ANTI JOIN ({skipped_sql}) s ON list_contains(reads, s.model_name)
        WHERE status = 'fail') ON list_has_all(upstream, reads)
    GROUP BY ALL"""


# Each CTE resolves one more layer, since a layer's quality gates depend only on upstream layers.
WAREHOUSE_BUILD_GATED = f"""
{_WITH_RESULTS},
staging_settled AS ({_blocking_checks_sql("FROM models WHERE false")}),
pivot_settled AS ({_blocking_checks_sql("FROM staging_settled WHERE blocking_checks > 0")}),
marts_settled AS ({_blocking_checks_sql("FROM pivot_settled WHERE blocking_checks > 0")})
SELECT model_name, if(blocking_checks > 0, 'skipped', 'built') AS status, blocking_checks,
       if(blocking_checks > 0, NULL, row_count) AS row_count
FROM marts_settled
"""

MODEL_CHAIN_BUILD = f"""
SELECT relation, check_kind, column_name, failures, status FROM ({CHECKS_WITH_DEPENDENCIES})
WHERE list_has_all({["dim_effort_value", *_UPSTREAM["dim_effort_value"]]}, reads)
"""

WAREHOUSE_TRIAL_COMPARE = f"""
SELECT relation, check_kind, column_name, severity,
       a.failures AS current_failures, b.failures AS trial_failures,
       ['better', 'same', 'worse'][2 + sign(b.failures - a.failures)] AS trend
FROM ({CHECK_SUITE_REPORT}) a JOIN ({after_upsert_sql(CHECK_SUITE_REPORT)}) b
USING (relation, check_kind, column_name, severity)
"""
