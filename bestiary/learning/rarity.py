"""Predict whether a species is rare (legendary or mythical) to find likely mislabelled rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, log

from bestiary.functions.casts import as_flag
from bestiary.learning.features import (
    PLAUSIBLE_BOUNDS,
    Bounds,
    is_held_out,
    log_scaled,
    compute_stat_means,
)
from bestiary.learning.linear import fit_logistic_regression
from bestiary.operators.joins import salted_join
from bestiary.plans.models.staging import build_staging_models
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize

MEASURES = ("capture_rate", "base_happiness", "gender_rate", "hatch_counter")
GENDERLESS = -1
# Target encoding smoothing: each growth rate gets this many pseudo-observations at the prior rate.
PRIOR_SPECIES = 10


def compute_rarity_scores(raw: Tables, bounds: Bounds = PLAUSIBLE_BOUNDS) -> DataFrame:
    """Return each species with its ``is_rare`` label and the predicted probability as ``score``."""
    species_df = materialize(
        _target_encode_growth_rate(
            materialize(_aggregate_species_measures(raw, bounds))
        )
    )
    train_df = species_df.filter(~col("is_test"))
    features = [
        *map(log_scaled, MEASURES),
        log_scaled("base_happiness") ** 2,
        col("gender_rate") == GENDERLESS,
        col("weakest"),
        col("strongest"),
        col("growth_odds"),
    ]
    score = fit_logistic_regression(train_df, features, "is_rare")
    return species_df.select("species_id", "is_rare", "is_test", score.alias("score"))


def _target_encode_growth_rate(species_df: DataFrame) -> DataFrame:
    """Encode each growth rate category as its smoothed log-odds of rarity in the training set.

    This yields one feature regardless of cardinality. It is null for categories unseen in training.
    """
    train_df = species_df.filter(~col("is_test"))
    rare_count = count_if("is_rare")
    total_count = count("*")
    prior_rate = train_df.agg((rare_count + 1) / (total_count + 2)).first()[0]
    smoothed_rate = (rare_count + prior_rate * PRIOR_SPECIES) / (
        total_count + PRIOR_SPECIES
    )
    log_odds_df = train_df.groupBy("growth_rate_id").agg(
        log(smoothed_rate / (1 - smoothed_rate)).alias("growth_odds")
    )
    return salted_join(species_df, log_odds_df, on="growth_rate_id", how="left")


def _aggregate_species_measures(raw: Tables, bounds: Bounds) -> DataFrame:
    """Aggregate to one row per species id, taking the maximum of each measure across duplicates."""
    is_rare = as_flag(col("is_legendary")) | as_flag(col("is_mythical"))
    species_df = (
        raw["raw_creature_species"]
        .filter(isnotnull("id"))
        .groupBy(col("id").alias("species_id"))
        .agg(
            (count_if(is_rare) > 0).alias("is_rare"),
            *[F.max(name).alias(name) for name in (*MEASURES, "growth_rate_id")],
        )
    )
    creatures_df = raw["raw_creature"].select(
        col("id").alias("creature_id"), "species_id"
    )
    stat_range_df = (
        salted_join(
            creatures_df,
            compute_stat_means(build_staging_models(raw), bounds),
            on="creature_id",
        )
        .groupBy("species_id")
        .agg(F.min("mean_stat").alias("weakest"), F.max("mean_stat").alias("strongest"))
    )
    features_df = species_df.join(stat_range_df, "species_id", "left")
    return features_df.withColumn("is_test", is_held_out(col("species_id")))
