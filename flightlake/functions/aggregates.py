"""Conditional aggregates. A null condition is treated as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.functions.numbers import rounded_percent, rounded_ratio


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_and_count(name: str, condition: Column) -> list[Column]:
    """Return ``<name>_sum`` and ``<name>_count``, the mergeable partial aggregates of a mean."""
    value = F.when(condition, F.col(name))
    return [total(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_count")]


def sum_partials(*names: str) -> list[Column]:
    """Merge partial counts or sums, preserving their column names."""
    return [total(name).alias(name) for name in names]


def conditional_avg(name: str, condition: Column) -> Column:
    """Return the rounded mean of non-null values where ``condition`` is true, or null if none."""
    value = F.when(condition, F.col(name))
    return rounded_ratio(F.sum(value), F.count(value))


def rate_pct(condition: Column, row_filter: Column | None = None) -> Column:
    """Return the rounded percentage of rows matching ``condition``, after any ``row_filter``."""
    if row_filter is None:
        return rounded_percent(F.count_if(condition), F.count("*"))
    return rounded_percent(F.count_if(row_filter & condition), F.count_if(row_filter))
