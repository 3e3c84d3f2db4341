"""Impute missing base experience from a creature's stats and size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from bestiary.learning.features import (
    PLAUSIBLE_BOUNDS,
    Bounds,
    is_held_out,
    log_scaled,
    compute_stat_means,
)
from bestiary.learning.linear import fit_linear_regression
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize

_SIZE_COLUMNS = ("height_decimetres", "weight_hectograms")


def impute_experience(staging: Tables, bounds: Bounds = PLAUSIBLE_BOUNDS) -> DataFrame:
    """Predict base experience per creature. ``filled`` is the known value, else ``predicted``."""
    creatures_df = materialize(
        staging["stg_creature"]
        .filter(isnotnull("creature_id"))
        .groupBy("creature_id")
        .agg(*[F.max(name).alias(name) for name in ("base_experience", *_SIZE_COLUMNS)])
        .join(compute_stat_means(staging, bounds), "creature_id", "left")
        .withColumn("is_test", is_held_out(col("creature_id")))
    )
    stat = col("mean_stat")
    effort = col("mean_effort")
    features = [
        stat,
        effort,
        stat * stat,
        stat * effort,
        *map(log_scaled, _SIZE_COLUMNS),
    ]
    train_df = creatures_df.filter(~col("is_test") & isnotnull("base_experience"))
    predicted = fit_linear_regression(train_df, features, "base_experience")
    return creatures_df.select(
        "creature_id",
        "base_experience",
        "is_test",
        predicted.alias("predicted"),
        coalesce(col("base_experience").cast("double"), predicted).alias("filled"),
    )
