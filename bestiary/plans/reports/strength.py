"""Creature strength reports: by tier, by type, across the catalogue and within a species.

Each report builds only the parts of the main mart it needs, to avoid scanning unrelated tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    struct,
)

from bestiary.functions.aggregates import weighted_count, weighted_mean
from bestiary.operators.joins import salted_join, null_safe_join
from bestiary.operators.ordering import (
    cumulative_counts,
    exact_medians,
    rank_descending,
    top_per_group,
)
from bestiary.plans.models.marts import build_weighted_mart_rows, get_distinct_variants
from bestiary.plans.models.rollups import (
    CORE_STATS,
    TYPE_SLOTS,
    aggregate_core_stats,
    type_slots,
)
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize


def compute_tier_shares(staging: Tables) -> DataFrame:
    """Count mart rows by generation and tier, and compute each tier's share of its generation."""
    mart_df = build_weighted_mart_rows(
        staging, ["generation_id", "is_legendary", "is_mythical"]
    )
    weight = col("copies")
    is_rare = col("is_legendary") | col("is_mythical")
    counts = mart_df.groupBy("generation_id", "stat_tier").agg(
        F.sum(weight).alias("creatures"),
        weighted_count(is_rare, weight).alias("rare_creatures"),
        weighted_count(isnull("stat_total"), weight).alias("without_total"),
    )
    generation_total = F.sum("creatures").over(Window.partitionBy("generation_id"))
    return counts.withColumn("generation_share", col("creatures") / generation_total)


def profile_type_pairs(staging: Tables) -> DataFrame:
    """Compute counts, exact median stat total and mean stats per primary/secondary type pair."""
    keys = list(TYPE_SLOTS)
    mart_df = build_weighted_mart_rows(staging, (), type_slots(staging))
    df = materialize(
        mart_df.select(*keys, "national_dex", "copies", "stat_total", *CORE_STATS)
    )
    means = {
        f"avg_{stat}": weighted_mean(col(stat), col("copies")) for stat in CORE_STATS
    }
    summary = df.groupBy(keys).agg(
        F.sum("copies").alias("creatures"),
        *[mean.alias(name) for name, mean in means.items()],
    )
    # Aggregate separately to keep the means' partial sums out of the distinct count's shuffle.
    species_counts = df.groupBy(keys).agg(
        count_distinct("national_dex").alias("species")
    )
    medians = exact_medians(df, keys, "stat_total", "median_total", "copies")
    profile = null_safe_join(
        null_safe_join(summary, species_counts, keys), medians, keys, "left"
    )
    return profile.select(*keys, "creatures", "species", "median_total", *means)


def get_top_creatures_by_type(staging: Tables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stat totals per generation and primary type; creature id breaks ties."""
    group_cols = ["generation_id", "primary_type"]
    output_cols = ["creature_id", "stat_total", "stat_tier"]
    mart_df = build_weighted_mart_rows(staging, ["generation_id"], type_slots(staging))
    candidates = mart_df.select(*group_cols, *output_cols).dropna().distinct()
    top_df = top_per_group(
        candidates, group_cols, [desc("stat_total"), "creature_id"], top_n
    )
    return top_df.select(*group_cols, "place", *output_cols)


def rank_by_stat_total(staging: Tables) -> DataFrame:
    """Compute the rank and cumulative distribution of staged creatures with a non-null total."""
    totals = aggregate_core_stats(staging).select("creature_id", "stat_total").dropna()
    creature_ids = staging["stg_creature"].select("creature_id").distinct()
    matched_df = materialize(totals.join(creature_ids, "creature_id"))
    return rank_descending(
        matched_df, "stat_total", rank="overall_rank", share="share_at_or_below"
    )


def compute_variant_gains(staging: Tables) -> DataFrame:
    """Compare each species' default form (lowest id if there are several) to its other variants."""
    variants = materialize(get_distinct_variants(staging))
    attrs = struct("creature_id", "stat_total", "stat_tier", *TYPE_SLOTS)
    defaults = (
        variants.filter("is_default_form")
        .groupBy("national_dex")
        .agg(F.min(attrs).alias("base"))
    )
    base = col("base")
    base_types = struct(*[base[slot].alias(slot) for slot in TYPE_SLOTS])
    return (
        salted_join(variants, defaults, on="national_dex")
        .filter(col("creature_id") != base["creature_id"])
        .select(
            "national_dex",
            "creature_id",
            base["creature_id"].alias("default_creature_id"),
            (col("stat_total") - base["stat_total"]).alias("total_gain"),
            (col("stat_tier") != base["stat_tier"]).alias("tier_changed"),
            (struct(*TYPE_SLOTS) != base_types).alias("type_changed"),
        )
    )


def compute_stat_quantiles(
    staging: Tables, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute percentiles of each core stat and the stat total per generation.

    Uses histograms because Spark's quantile sketch does not support row weights.
    Stats have low cardinality, so the shuffle is small and the estimates are exact.
    """
    keys = ["generation_id", "measure"]
    measures = [*CORE_STATS, "stat_total"]
    mart_df = build_weighted_mart_rows(staging, ["generation_id"])
    unpivoted_df = mart_df.unpivot(
        ["generation_id", "copies"], measures, "measure", "estimate"
    )
    cutoff = col("pct") * col("total")
    return (
        cumulative_counts(unpivoted_df, keys, "estimate", "copies")
        .withColumn("pct", explode(lit(list(percentiles)).cast("array<bigint>")))
        .filter(
            (100 * col("below") < cutoff) & (cutoff <= 100 * (col("below") + col("at")))
        )
        .select(*keys, "pct", col("total").alias("value_count"), "estimate")
    )
