"""Exact percentiles from value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.counts import group_count
from flightlake.operators.sequences import cumulative_window


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Compute exact percentiles of ``value_col`` and its non-null count for each group.

    ``percents`` maps output column names to percentiles (1 to 100). Uses the nearest-rank method:
    the p-th percentile of n values has rank ceil(p * n / 100). Only one count per distinct value
    is shuffled, so for integer minutes each group stays small regardless of data volume.
    """
    histogram_df = group_count(
        df.filter(F.col(value_col).isNotNull()), [*keys, value_col], "_rows"
    )
    cumulative_df = histogram_df.withColumns(
        {
            "_so_far": F.sum("_rows").over(cumulative_window(keys, [value_col])),
            "_all": F.sum("_rows").over(Window.partitionBy(*keys)),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("_rows").alias(count_col),
        *(
            F.min(
                F.when(F.col("_so_far") * 100 >= F.col("_all") * p, F.col(value_col))
            ).alias(name)
            for name, p in percents.items()
        ),
    )
