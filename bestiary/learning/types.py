"""Naive Bayes prediction of a creature's primary type from its abilities and species traits.

Traits are kept in long format rather than assembled into a feature vector. Training and scoring
are then two aggregations, both of which scale to creatures with very many abilities.
"""

from collections.abc import Mapping
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    isnotnull,
    isnull,
    lit,
    log1p,
    zeroifnull,
)

from bestiary.learning.features import is_held_out
from bestiary.operators.joins import salted_join
from bestiary.operators.lookups import collect_lookup, literal_string_array
from bestiary.plans.models.rollups import type_slots
from bestiary.plans.models.staging import build_staging_models
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize

SPECIES_TRAITS = ("color_id", "shape_id", "habitat_id")

# Pseudo-count added to each trait, distributed across types according to the class priors.
SMOOTHING = 10

# Scores are fixed-point integers (millionths), so sums do not depend on aggregation order.
_SCORE_UNIT = 1e-6

_CREATURE_COLUMNS = ["creature_id", "primary_type", "is_test"]
_TRAIT_COLUMNS = ["trait", "value"]


def predict_primary_types(raw: Tables) -> DataFrame:
    """Return each creature's actual ``primary_type`` and predicted ``suggested_type``."""
    # The join co-locates a creature's rows, so scoring can partially aggregate before its shuffle.
    traits_df = materialize(_build_labelled_traits(raw))
    train_df = traits_df.filter(~col("is_test") & isnotnull("primary_type"))
    is_base_row = isnull("trait")
    class_counts = sorted(
        collect_lookup(train_df.filter(is_base_row).groupBy("primary_type").count())
    )
    if not class_counts:
        null_prediction = lit(None).cast("string").alias("suggested_type")
        return traits_df.filter(is_base_row).select(*_CREATURE_COLUMNS, null_prediction)

    n_train = sum(count for _, count in class_counts)
    priors = {name: count / n_train for name, count in class_counts}
    weights_df = materialize(_compute_trait_weights(train_df, priors))
    scores = [
        zeroifnull(F.sum(f"weight_{index}")) + int(log(prior) / _SCORE_UNIT)
        for index, prior in enumerate(priors.values())
    ]
    scored_df = (
        salted_join(traits_df, weights_df, on=_TRAIT_COLUMNS, how="left")
        .groupBy(_CREATURE_COLUMNS)
        .agg(array(*scores).alias("scores"))
    )
    best_position = array_position("scores", array_max("scores")).cast("int")
    prediction = element_at(literal_string_array(list(priors)), best_position)
    return scored_df.select(*_CREATURE_COLUMNS, prediction.alias("suggested_type"))


def _compute_trait_weights(
    train_df: DataFrame, priors: Mapping[str, float]
) -> DataFrame:
    """Compute each trait's smoothed log weight per type, in columns numbered in ``priors`` order."""
    weights = []
    for index, (name, prior) in enumerate(priors.items()):
        log_weight = log1p(count_if(col("primary_type") == name) / (SMOOTHING * prior))
        weights.append(
            (log_weight / _SCORE_UNIT).cast("bigint").alias(f"weight_{index}")
        )
    return train_df.filter(isnotnull("trait")).groupBy(_TRAIT_COLUMNS).agg(*weights)


def _build_labelled_traits(raw: Tables) -> DataFrame:
    """Return labelled rows per creature: one per distinct trait, plus a null-trait base row."""
    creatures_df = raw["raw_creature"].select(
        col("id").alias("creature_id"), "species_id"
    )
    species_df = raw["raw_creature_species"].select(
        col("id").alias("species_id"), *SPECIES_TRAITS
    )
    abilities_df = raw["raw_creature_abilities"]
    ids_df = creatures_df.select("creature_id").dropna()
    # Deduplicate species so that duplicate rows do not fan out the join.
    species_traits_df = salted_join(
        creatures_df, species_df.distinct(), on="species_id"
    )
    traits_df = (
        species_traits_df.unpivot("creature_id", list(SPECIES_TRAITS), *_TRAIT_COLUMNS)
        .unionByName(abilities_df.unpivot("creature_id", "ability_id", *_TRAIT_COLUMNS))
        .dropna()
        .unionByName(ids_df, allowMissingColumns=True)
        .distinct()
    )
    labels_df = ids_df.distinct().join(
        type_slots(build_staging_models(raw)), "creature_id", "left"
    )
    labels_df = labels_df.withColumn("is_test", is_held_out(col("creature_id"))).select(
        _CREATURE_COLUMNS
    )
    return salted_join(traits_df, labels_df, on="creature_id", keys_like=abilities_df)
