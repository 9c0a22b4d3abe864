"""Count the matches of a range join without materializing the pairs."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from flightlake.functions.numbers import floor_div
from flightlake.operators.counts import group_count
from flightlake.operators.sequences import cumulative_window

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Larger buckets replicate fewer ranges across tasks; smaller ones spread a hot key more evenly.
BLOCKS_PER_BUCKET = 4


def count_pairs_in_range(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Count the (range, event) pairs per key where the event time falls within the range.

    Each row has the keys, an integer ``time`` and a ``level``. It is an event if ``is_event``, and
    otherwise the range ``[time, time + width)``. In the result, ``pairs`` counts all matches and
    ``reached`` counts those whose event level is at least the range's. Pairs with a null level on
    either side do not count towards ``reached``. Keys with no matches are omitted.

    Duplicate rows are collapsed into one weighted row, and time is split into blocks of ``width``.
    A range covers a suffix of one block (``step`` 0) and a prefix of the next (``step`` 1), split
    at the same offset. It becomes one probe row in each, evaluated with per-block window sums.
    """
    is_event, time, weight, step = map(F.col, ["is_event", "time", "weight", "step"])
    weighted_df = group_count(df, [*keys, is_event, time, "level"], "weight")
    blocks_df = (
        _repartition_by_bucket(weighted_df, keys, width)
        .withColumn("step", F.explode_outer(F.when(~is_event, F.lit([0, 1]))))
        .select(
            *keys,
            "stretch",
            (floor_div(time, width) + F.when(is_event, 0).otherwise(step)).alias(
                "block"
            ),
            F.pmod(time, F.lit(width)).alias("offset"),
            F.coalesce("level", F.when(is_event, LOWEST).otherwise(HIGHEST)).alias(
                "level"
            ),
            weight,
            step,
        )
        .filter(floor_div(F.col("block"), BLOCKS_PER_BUCKET) == F.col("stretch"))
    )
    return (
        _count_events(blocks_df, [*keys, "stretch"], width)
        .groupBy(*keys)
        .agg(
            *(F.sum(weight * F.col(name)).alias(name) for name in ("pairs", "reached"))
        )
        .filter(F.col("pairs") > 0)
    )


def _repartition_by_bucket(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Repartition by key and multi-block bucket (``stretch``), so most ranges are shuffled once.

    The partition count is explicit because AQE would otherwise coalesce partitions by shuffle
    size, which underestimates their compute cost.
    """
    time = F.col("time")
    bucket_width = BLOCKS_PER_BUCKET * width
    spans_buckets = ~F.col("is_event") & (
        F.pmod(time, F.lit(bucket_width)) + width > bucket_width
    )
    bucket_offsets = F.when(spans_buckets, F.lit([0, 1])).otherwise(F.lit([0]))
    exploded_df = df.withColumn("ahead", F.explode(bucket_offsets))
    bucket = floor_div(time, bucket_width) + F.col("ahead")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return exploded_df.repartition(num_partitions, *keys, bucket).withColumn(
        "stretch", bucket
    )


def _count_events(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Count the events each probe covers (``pairs``) and those at or above its level (``reached``).

    Sorting by descending level handles the level predicate. The remaining offset predicate is
    split into a coarse and a fine digit, which takes about ``2 * sqrt(width)`` running sums.
    """
    base = isqrt(width - 1) + 1
    step, offset, coarse = map(F.col, ["step", "offset", "coarse"])
    events = F.when(step.isNull(), F.col("weight")).otherwise(0)
    block_keys = ["block", *keys]
    cell_keys = ["block", *keys, "coarse"]
    order = [F.desc("level"), F.asc_nulls_first("step")]
    cum_block = cumulative_window(block_keys, order)
    cum_cell = cumulative_window(cell_keys, order)
    full_block, full_cell = (
        w.rowsBetween(LOWEST, HIGHEST) for w in (cum_block, cum_cell)
    )

    def prefix_sum(digit: Column, window: WindowSpec) -> Column:
        """Count the events with a lower digit, negating the result for suffix probes."""
        sums = [
            F.sum(F.when(digit < n, events).otherwise(0)).over(window)
            for n in range(1, base)
        ]
        sign = F.when(step == 0, -1).otherwise(1)
        return sign * F.get(F.array(F.lit(0), *sums), digit.cast("int"))

    def count_coarse(w: WindowSpec) -> Column:
        return F.when(step == 0, F.sum(events).over(w)).otherwise(0) + prefix_sum(
            coarse, w
        )

    coarse_counts = {
        "pairs": count_coarse(full_block),
        "reached": count_coarse(cum_block),
    }
    exact_counts = {
        "pairs": F.col("pairs") + prefix_sum(offset % base, full_cell),
        "reached": F.col("reached") + prefix_sum(offset % base, cum_cell),
    }
    # Sort explicitly: the window's implicit sort would carry each sum's input as an extra column.
    return (
        df.sortWithinPartitions(*block_keys, *order)
        .withColumn("coarse", F.floor(offset / base))
        .withColumns(coarse_counts | {"events": F.sum(events).over(full_block)})
        .filter(F.col("events") > 0)
        .sortWithinPartitions(*cell_keys, *order)
        .withColumns(exact_counts)
        .filter(step.isNotNull())
    )
