"""Weighted aggregates for rows that each represent multiple records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def weighted_count(condition: Column, weight: Column) -> Column:
    """Return the total weight of the rows matching ``condition``, or 0 if none match."""
    return coalesce(F.sum(when(condition, weight)), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return F.sum(value.cast("double") * weight) / F.sum(when(value.isNotNull(), weight))
