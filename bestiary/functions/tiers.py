"""Bin numeric values into labelled tiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Minimum stat total for each strength tier in the marts. All other totals get LOWEST_STAT_TIER.
STAT_TIER_FLOORS = {
    "S - Top tier": 580,
    "A - Strong": 500,
    "B - Balanced": 420,
    "C - Below average": 320,
}
LOWEST_STAT_TIER = "D - Weak"
STAT_TIERS = (*STAT_TIER_FLOORS, LOWEST_STAT_TIER)


def assign_tier(value: Column, thresholds: Mapping[str, float], default: str) -> Column:
    """Return the label of the highest threshold met, or ``default`` for lower or null values."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    tier_exprs = [when(value >= thresholds[label], label) for label in sorted_labels]
    return coalesce(*tier_exprs, lit(default))


def stat_tier(stat_total: Column) -> Column:
    """Return the strength tier for a stat total. A null total maps to the lowest tier."""
    return assign_tier(stat_total, STAT_TIER_FLOORS, LOWEST_STAT_TIER)
