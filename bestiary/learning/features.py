"""Feature engineering and the train/test split shared by the models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, log1p, when

from bestiary.plans.models.rollups import (
    CORE_STATS,
    get_core_stat_ids,
    aggregate_core_stats,
)
from bestiary.sources.inputs import Tables

HOLDOUT_MODULUS = 5

Bounds = Mapping[str, tuple[int, int]]

# Values outside these bounds are placeholders or data entry errors and would skew a linear model.
PLAUSIBLE_BOUNDS = {"base_stat": (1, 255), "effort_value": (0, 3)}


def is_held_out(id_col: Column) -> Column:
    """Flag holdout rows, which are scored to measure accuracy but excluded from training."""
    return id_col % HOLDOUT_MODULUS == 0


def get_complete_stats(staging: Tables) -> DataFrame:
    """Return the core stats for each non-null creature id that has all six."""
    return aggregate_core_stats(staging).select("creature_id", *CORE_STATS).dropna()


def compute_stat_means(staging: Tables, bounds: Bounds = PLAUSIBLE_BOUNDS) -> DataFrame:
    """Compute each creature's mean base stat and effort value over the core stats.

    Unlike totals, means are robust to missing or duplicate rows. For columns listed in
    ``bounds``, out-of-range values are excluded.
    """

    def nullify_out_of_range(col_name: str) -> Column:
        value = col(col_name)
        return (
            when(value.between(*bounds[col_name]), value)
            if col_name in bounds
            else value
        )

    is_core = col("stat_id").isin(*get_core_stat_ids(staging["stg_stats"]).values())
    by_creature = staging["stg_creature_stats"].filter(is_core).groupBy("creature_id")
    return by_creature.agg(
        avg(nullify_out_of_range("base_stat")).alias("mean_stat"),
        avg(nullify_out_of_range("effort_value")).alias("mean_effort"),
    )


def log_scaled(measure: str) -> Column:
    """Apply ``log1p`` to reduce the influence of outliers. Negative values become null."""
    return when(col(measure) >= 0, log1p(measure))
