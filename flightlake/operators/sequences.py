"""Window operators over ordered sequences of rows.

A window processes all rows of a key in one task. For keys of unbounded size, these operators
split the sequence into blocks, process each block separately, and then combine the results using
one or two rows per block. The ``block`` expression must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlake.functions.numbers import floor_div


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add the lagged ``carry`` columns as ``previous_<name>``, dropping each key's first row."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{name}": F.lag(name).over(window) for name in [*carry, "_block"]
        }

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    is_last_in_block = F.lead("_block").over(block_window).isNull()
    lagged_df = df.withColumn("_block", block).withColumns(
        lag_columns(block_window) | {"_last": is_last_in_block}
    )
    previous_block = F.col("previous__block")
    within_block_df = lagged_df.filter(previous_block.isNotNull())
    cross_block_df = (
        lagged_df.filter(previous_block.isNull() | F.col("_last"))
        .withColumns(lag_columns(key_window))
        .filter(previous_block < F.col("_block"))
    )
    return within_block_df.unionByName(cross_block_df).drop(
        "_block", "_last", "previous__block"
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    agg_fn: Callable[[str], Column],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name``: the sum, min or max of ``value_col`` over the key's preceding rows.

    The current row is excluded. ``df`` is read twice, so it should be cached or materialized. The
    aggregate of all earlier blocks is prepended to each block as one extra row.
    """
    blocks_df = df.withColumn("_block", block)
    prefix_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(agg_fn(value_col).alias(value_col))
        .withColumn(
            value_col, agg_fn(value_col).over(preceding_rows_window(keys, ["_block"]))
        )
    )
    return (
        blocks_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumn(
            name,
            agg_fn(value_col).over(preceding_rows_window([*keys, "_block"], [order])),
        )
        .filter(F.col(order).isNotNull())
        .drop("_block")
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    name: str,
    reach: int,
    block: int,
) -> DataFrame:
    """Add column ``name``: the per-key sum of ``value_col`` within +/- ``reach`` of ``time``.

    Time is split into blocks of ``block`` units, and rows near a boundary are replicated to the
    adjacent block. The result is the difference of two running sums, so its cost does not depend
    on ``reach``.
    """
    row_time = F.col(time)
    block_ids = F.sequence(
        floor_div(row_time - reach, block), floor_div(row_time + reach, block)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)

    def running_sum(offset: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value_col).over(frame), F.lit(0))

    return (
        df.withColumn("_block", F.explode(block_ids))
        .withColumn(name, running_sum(reach) - running_sum(-reach - 1))
        .filter(F.col("_block") == floor_div(row_time, block))
        .drop("_block")
    )


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def previous_month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window over the previous calendar month, based on ``year`` and ``month``."""
    month_number = F.col("year") * 12 + F.col("month")
    return Window.partitionBy(*keys).orderBy(month_number).rangeBetween(-1, -1)


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], continues: Column
) -> DataFrame:
    """Add a ``run`` ID that increments at each row where ``continues`` is false or null.

    This uses a plain window with no skew handling, so aggregate the input to a bounded grain first.
    """
    return df.withColumn("run", F.when(continues, 0).otherwise(1)).withColumn(
        "run", F.sum("run").over(cumulative_window(keys, order))
    )
