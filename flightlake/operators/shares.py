"""High-cardinality aggregation, for tables with about as many groups as rows.

A plain ``groupBy`` holds every group of a scan task in memory during partial aggregation, and a
well-compressed file can have millions. This module repartitions first, with a shard count
proportional to the row count.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.counts import group_count

ROWS_PER_SHARE = 250_000
SAMPLES_PER_SHARD = 100


def aggregate_in_shards(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``agg_fn(df)`` in bounded memory. ``agg_fn`` must group by at least ``keys``.

    ``df`` is read more than once, so it should be cached or materialized. The few hot keys skip
    the repartition and use map-side aggregation to avoid skew.
    """
    num_shards = ceil(df.count() / ROWS_PER_SHARE)
    if num_shards <= 1:
        return agg_fn(df)
    is_hot = _is_hot_key(df, keys)
    sharded_df = df.filter(~is_hot).repartition(num_shards, *keys)
    return agg_fn(sharded_df).unionByName(agg_fn(df.filter(is_hot)))


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys that fill about half a shard or more (at most two per shard).

    Detection uses a sample, which only affects where a key is aggregated, never the result.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(SAMPLES_PER_SHARD / ROWS_PER_SHARE, 1.0)
    sample_counts_df = group_count(
        df.sample(fraction, seed=0), [key_hash.alias("digest")]
    )
    hot_keys = sample_counts_df.filter(
        F.col("row_count") >= fraction * ROWS_PER_SHARE / 2
    ).collect()
    return key_hash.isin([row.digest for row in hot_keys])
