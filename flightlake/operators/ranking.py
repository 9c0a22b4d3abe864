"""Sorting and top-k selection with explicit null ordering and tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_metric(
    df: DataFrame, metric: str, tiebreak: str, nulls_first: bool = False
) -> DataFrame:
    """Sort by ``metric`` descending, then ``tiebreak``. With a limit, Spark avoids a full sort."""
    order = F.desc_nulls_first(metric) if nulls_first else F.desc_nulls_last(metric)
    return df.orderBy(order, tiebreak)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return top_per_group(df, keys, order, 1, "_position").drop("_position")
