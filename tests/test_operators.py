"""Tests for skew-resistant operators against brute-force reference implementations."""

from collections import Counter
from itertools import pairwise, product
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.functions.numbers import floor_div
from flightlake.operators import sampling, sequences, shares
from flightlake.operators.counts import (
    group_count,
    key_violations,
    select_from_distinct,
)
from flightlake.operators.joins import null_safe_join
from flightlake.operators.linear import VariableIndex, solve
from flightlake.operators.pairs import count_pairs_in_range
from flightlake.operators.quantiles import percentiles
from flightlake.sources.workspace import create_local_df
from tests.rows import collect_row_counts

TIMELINE_SCHEMA = "key string, time long, value long"


def generate_timeline_rows(seed: int) -> list[tuple]:
    """Generate dense, sparse and single-row timelines with distinct, possibly negative times."""
    rng = Random(seed)
    rows_per_key = {"dense": 150, "sparse": 8, "single": 1}
    return [
        (key, time, rng.choice([None, *range(-50, 50)]))
        for key, size in rows_per_key.items()
        for time in sorted(rng.sample(range(-100, 100), size))
    ]


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_previous_rows_are_found_across_blocks(spark, block):
    rows = generate_timeline_rows(block)
    block_id = floor_div(F.col("time"), block)
    result_df = sequences.with_previous(
        create_local_df(spark, rows, TIMELINE_SCHEMA),
        ["key"],
        ["time"],
        block_id,
        ["time", "value"],
    )
    assert collect_row_counts(result_df) == Counter(
        row + prev[1:] for prev, row in pairwise(rows) if prev[0] == row[0]
    )


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_preceding_max_spans_block_boundaries(spark, block):
    rows = generate_timeline_rows(block)

    def compute_preceding_max(key, time):
        values = [v for k, t, v in rows if k == key and t < time and v is not None]
        return max(values, default=None)

    block_id = floor_div(F.col("time"), block)
    result_df = sequences.with_preceding_aggregate(
        create_local_df(spark, rows, TIMELINE_SCHEMA),
        ["key"],
        "time",
        block_id,
        F.max,
        "value",
        "most",
    )
    assert collect_row_counts(result_df) == Counter(
        (*row, compute_preceding_max(*row[:2])) for row in rows
    )


@pytest.mark.parametrize("block", [2, 11, 1000])
def test_rolling_sum_spans_block_boundaries(spark, block):
    rows = generate_timeline_rows(block)

    def compute_rolling_sum(key, time):
        return sum(v or 0 for k, t, v in rows if k == key and abs(t - time) <= 5)

    result_df = sequences.with_rolling_sum(
        create_local_df(spark, rows, TIMELINE_SCHEMA),
        ["key"],
        "time",
        "value",
        "sum",
        reach=5,
        block=block,
    )
    assert collect_row_counts(result_df) == Counter(
        (*row, compute_rolling_sum(*row[:2])) for row in rows
    )


@pytest.mark.parametrize("width", [1, 2, 16, 17, 136])
def test_pairs_in_range_are_counted_exactly(spark, width):
    rng = Random(width)

    def generate_rows() -> list[tuple]:
        levels = [None, *range(5)]
        return [
            (
                rng.choice("aab"),
                rng.randrange(-2 * width, 2 * width),
                rng.choice(levels),
            )
            for _ in range(300)
        ]

    ranges = [*generate_rows(), ("alone", 0, 0)]
    events = generate_rows()
    pair_counts = Counter()
    qualifying_counts = Counter()
    for (key, start, min_level), (event_key, time, level) in product(ranges, events):
        if key == event_key and start <= time < start + width:
            pair_counts[key] += 1
            qualifying_counts[key] += (
                None not in (min_level, level) and level >= min_level
            )

    rows = [(False, *row) for row in ranges] + [(True, *row) for row in events]
    df = create_local_df(
        spark, rows, "is_event boolean, key string, time long, level long"
    )
    result_df = count_pairs_in_range(df, ["key"], width)
    assert collect_row_counts(result_df) == Counter(
        (key, pair_counts[key], qualifying_counts[key]) for key in pair_counts
    )


def test_pair_counts_include_duplicates_and_null_keys(spark):
    rows = [(False, None, 38, 1)] * 300 + [
        (True, None, 39, 1),
        (True, None, 47, None),
    ] * 200
    rows += [
        (True, None, 37, 1),
        (True, None, 48, 1),
        (None, None, 39, 1),
        (True, "alone", 39, 1),
    ]
    df = create_local_df(
        spark, rows, "is_event boolean, key string, time long, level long"
    )
    assert count_pairs_in_range(df, ["key"], 10).collect() == [(None, 120_000, 60_000)]
    assert count_pairs_in_range(df.limit(0), ["key"], 10).isEmpty()


def test_percentiles_are_not_interpolated(spark):
    rows = [("a", v) for v in range(1, 11)] + [
        ("a", None),
        (None, 4),
        (None, 4),
        (None, -9),
    ]
    df = create_local_df(spark, rows, "key string, value int")
    result_df = percentiles(
        df, ["key"], "value", {"p10": 10, "p50": 50, "p91": 91}, "rows"
    )
    assert collect_row_counts(result_df) == Counter(
        [("a", 10, 1, 5, 10), (None, 3, -9, 4, 4)]
    )


def test_sample_sizes_are_exact(spark):
    stratum_sizes = {"one": 1, "twenty": 20, "more": 21, None: 999}
    rows = [(key, n) for key, size in stratum_sizes.items() for n in range(size)]
    df = create_local_df(spark, rows, "key string, id int")
    sample_df = sampling.stratified_sample(df, ["key"], "id", one_in=20, seed=3)
    assert collect_row_counts(sample_df, "key", "id") <= Counter(rows)
    assert collect_row_counts(sample_df, "key", "stratum_rows", "weight") == {
        (key, n, n / ceil(n / 20)): ceil(n / 20) for key, n in stratum_sizes.items()
    }


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(4000).withColumn("key", F.col("id") % 2)
    baseline, repartitioned, reseeded = (
        collect_row_counts(
            sampling.stratified_sample(input_df, ["key"], "id", 10, seed), "id"
        )
        for input_df, seed in [(df, 1), (df.repartition(5, "id"), 1), (df, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert np.mean(list(baseline)) == pytest.approx(2000, abs=200)


def test_null_and_duplicate_keys_are_violations(spark):
    codes_df = create_local_df(spark, [("a",), ("b",), ("b",), (None,)], "code string")
    assert collect_row_counts(key_violations(codes_df, ["code"])) == Counter(
        [("b", 2), (None, 1)]
    )


def test_deduplication_considers_unselected_columns(spark):
    # Synthetic strings that collide when concatenated, plus two invalid UTF-8 values.
    byte_strings = [
        None,
        b"",
        b",",
        b"a",
        b"a,",
        b",a",
        b"1:a",
        b"0:,",
        b"\xfe",
        b"\xff",
    ]
    doubles = [None, 0.0, -0.0, 0.3, 0.1 + 0.2, float("nan")]
    rows = (
        list(product(["a", None], byte_strings, byte_strings, doubles, [None, 0])) * 2
    )
    df = create_local_df(
        spark, rows, "key string, x binary, y binary, real double, whole int"
    )
    df = df.withColumns({name: F.col(name).cast("string") for name in "xy"})
    actual = collect_row_counts(select_from_distinct(df, ["key"]))
    assert (
        actual
        == collect_row_counts(df.distinct(), "key")
        == {("a",): 1000, (None,): 1000}
    )
    assert select_from_distinct(df.limit(0), ["key"]).isEmpty()


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_local_df(
        spark, [(1, "a"), (None, "b"), (2, "c")], "key int, name string"
    )
    right_df = create_local_df(spark, [(1, "x"), (None, "y")], "key int, label string")
    assert collect_row_counts(null_safe_join(left_df, right_df, ["key"])) == Counter(
        [(1, "a", "x"), (None, "b", "y")]
    )


@pytest.mark.parametrize("size", [1, 2, 40])
def test_solver_matches_direct_solution(size):
    rng = np.random.default_rng(size)
    matrix = np.eye(size) + rng.normal(size=(size, size)) / size
    rhs = rng.random(size)
    assert solve(matrix.dot, rhs) == pytest.approx(
        np.linalg.solve(matrix, rhs), abs=1e-10
    )


def test_variable_index_rejects_too_many_keys(spark):
    keys_df = spark.range(4).select(F.col("id").cast("string"))
    with pytest.raises(ValueError, match="more than 3"):
        VariableIndex(keys_df, bound=3)


def test_shards_stay_bounded_and_preserve_rows_with_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_SHARE", 100)
    rows = [(str(n % 900), 1.0) for n in range(1000)] + [(None, None)] * 1000
    rows += [("rare", 0.0), ("rare", -0.0), *[("common", 0.0), ("common", -0.0)] * 100]
    df = create_local_df(spark, rows, "name string, value double").coalesce(1)
    max_partition_sizes = []

    def count_and_record_sizes(subset_df):
        by_partition = subset_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        sizes = by_partition.agg(
            F.count("*"), F.count_distinct(F.struct(*df.columns))
        ).collect()
        max_partition_sizes.append([max(size[n] for size in sizes) for n in (1, 2)])
        return group_count(subset_df, df.columns)

    counts_df = shares.aggregate_in_shards(df, df.columns, count_and_record_sizes)
    assert collect_row_counts(counts_df) == Counter(
        (*row, count) for row, count in Counter(rows).items()
    )
    (max_shard_rows, _), (_, hot_key_count) = max_partition_sizes
    assert max_shard_rows <= 100 and hot_key_count == 2
