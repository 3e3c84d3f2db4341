"""Species lineages, ancestors, cycles and families, and the stat gain of each evolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, when

from bestiary.functions.casts import spelled_integer
from bestiary.functions.tiers import stat_tier
from bestiary.operators import hierarchy
from bestiary.operators.joins import salted_join, flag_matches
from bestiary.plans.models.rollups import aggregate_core_stats
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize


def get_parent_edges(species: DataFrame) -> DataFrame:
    """Return a (``node``, ``parent``) edge for each raw species row with a non-null id.

    The parent is null unless the parent reference parses to the id of an existing species.
    """
    parent = spelled_integer(col("evolves_from_species_id")).alias("parent")
    edges = species.filter(isnotnull("id")).select(col("id").alias("node"), parent)
    edges = flag_matches(
        edges, species.select(col("id").alias("parent")), "parent", "exists"
    )
    return edges.select("node", when(col("exists"), col("parent")).alias("parent"))


def build_lineages(species: DataFrame) -> DataFrame:
    """Return each species' root, stage and id path (e.g. ``4>17>9``); null in or below a cycle."""
    lineages = hierarchy.trace_roots(_get_min_parents(species), separator=">")
    return lineages.toDF("species_id", "root_id", "stage", "lineage")


def build_ancestor_bridge(species: DataFrame) -> DataFrame:
    """Build the species-to-ancestor bridge table, following every parent of each species."""
    return hierarchy.ancestors(get_parent_edges(species)).toDF(
        "species_id", "ancestor_id", "distance"
    )


def find_evolution_cycles(species: DataFrame) -> DataFrame:
    """Return each species in a cycle, with the cycle's minimum id and its length."""
    members = hierarchy.cycle_members(_get_min_parents(species)).toDF(
        "species_id", "cycle_id"
    )
    lengths = members.groupBy("cycle_id").agg(count("*").alias("cycle_length"))
    return salted_join(members, lengths, on="cycle_id").select(
        *members.columns, "cycle_length"
    )


def build_families(species: DataFrame) -> DataFrame:
    """Return each species' family (connected component), its size and distinct chain id count."""
    nodes = species.filter(isnotnull("id")).select(
        col("id").alias("node"), "evolution_chain_id"
    )
    components = hierarchy.components(get_parent_edges(species))
    members = materialize(
        salted_join(nodes, components, on="node", how="left").select(
            col("node").alias("species_id"),
            coalesce("component", "node").alias("family_id"),
            "evolution_chain_id",
        )
    )
    sizes = members.groupBy("family_id").agg(
        count_distinct("species_id").alias("family_size"),
        count_distinct("evolution_chain_id").alias("declared_chains"),
    )
    distinct_members = members.select("species_id", "family_id").distinct()
    members_with_sizes = salted_join(
        distinct_members, sizes, on="family_id", keys_like=members
    )
    return members_with_sizes.select("species_id", *sizes.columns)


def compute_evolution_gains(staging: Tables) -> DataFrame:
    """Compare the default creatures' stat totals and tiers for each parent-child species pair."""
    species = staging["stg_creature_species"]
    default_creatures = (
        staging["stg_creature"]
        .filter(col("is_default_form") & isnotnull("creature_id"))
        .groupBy("national_dex")
        .agg(F.min("creature_id").alias("creature_id"))
        .join(species.select("national_dex").distinct(), "national_dex")
    )
    totals = aggregate_core_stats(staging).select("creature_id", "stat_total")
    species_totals = salted_join(
        default_creatures,
        totals,
        on="creature_id",
        how="left",
        keys_like=staging["stg_creature"],
    )
    species_totals = materialize(species_totals.select("national_dex", "stat_total"))

    edges = species.select(
        col("national_dex").alias("species_id"),
        spelled_integer(col("evolves_from_species_id")).alias("parent_id"),
    ).filter(col("species_id") != col("parent_id"))
    steps = edges.distinct()
    for join_key, total_column in (
        ("species_id", "child_total"),
        ("parent_id", "parent_total"),
    ):
        steps = salted_join(
            steps,
            species_totals.toDF(join_key, total_column),
            on=join_key,
            keys_like=edges,
        )
    return steps.select(
        "species_id",
        "parent_id",
        stat_tier(col("child_total")).alias("child_tier"),
        stat_tier(col("parent_total")).alias("parent_tier"),
        (col("child_total") - col("parent_total")).alias("total_gain"),
    )


def _get_min_parents(species: DataFrame) -> DataFrame:
    return (
        get_parent_edges(species).groupBy("node").agg(F.min("parent").alias("parent"))
    )
