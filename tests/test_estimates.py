"""Tests for analyses with no SQL equivalent, checked against direct solutions and exact counts."""

from collections import Counter
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightlake.analytics import distributions
from flightlake.queries import analytics
from flightlake.queries.statements import expand_subqueries
from flightlake.session import setting
from flightlake.sources.workspace import materialize
from tests.comparison import connect_duckdb
from tests.rows import collect_row_counts, create_clean_flights_df, make_flight


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def select(folder: str, columns: str, clauses: str = "") -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(
            expand_subqueries(f"SELECT {columns} FROM ${{clean_flights}} {clauses}")
        ).fetchall()


def test_network_rank_matches_stationary_distribution(spark, folder):
    route_columns = "origin_airport, destination_airport"
    flights = select(
        folder,
        route_columns,
        "WHERE NOT cancelled AND origin_airport <> destination_airport",
    )
    codes, edges = np.unique(flights, return_inverse=True)
    adjacency = np.zeros((len(codes), len(codes)))
    np.add.at(adjacency, tuple(edges.T), 1)
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition = 0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / len(codes)

    ranks = (
        analytics.airport_network_rank(spark, folder).toPandas().sort_values("airport")
    )
    assert list(ranks.airport) == list(codes)
    assert list(ranks.departures) == list(adjacency.sum(axis=1))
    assert list(ranks.arrivals) == list(adjacency.sum(axis=0))
    assert list(ranks.score) == pytest.approx(
        np.linalg.matrix_power(transition, 512)[0], rel=1e-9
    )


def test_effects_match_ridge_regression_solution(spark, folder):
    where_clause = "WHERE NOT cancelled AND departure_delay IS NOT NULL"
    rows = select(folder, "airline, origin_airport, departure_delay", where_clause)
    flights = pd.DataFrame(rows, columns=["airline", "airport", "delay"])
    design = pd.get_dummies(flights[["airline", "airport"]], dtype=float)
    mean_delay = flights.delay.mean()
    regularised_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(regularised_gram, design.T @ (flights.delay - mean_delay))

    actual = analytics.airline_airport_effects(spark, folder).toPandas()
    actual = actual.sort_values(["factor", "code"])
    assert list(actual.factor + "_" + actual.code) == list(design.columns)
    assert list(actual.flights) == list(design.sum())
    assert list(actual.raw_delay_min) == pytest.approx(
        list(flights.delay @ design / design.sum())
    )
    assert list(actual.adjusted_delay_min) == pytest.approx(
        mean_delay + effects, rel=1e-7
    )


def test_approx_distinct_aircraft_is_within_tolerance(spark, folder):
    exact_counts = select(
        folder,
        "origin_airport, strftime(flight_date, '%Y-%m'), count(*), count(DISTINCT tail_number)",
        "WHERE NOT cancelled AND flight_date IS NOT NULL AND tail_number IS NOT NULL "
        "GROUP BY GROUPING SETS ((1, 2), (1))",
    )
    estimates = {
        row[:2]: row
        for row in analytics.approx_distinct_aircraft(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for airport, month, flight_count, aircraft_count in exact_counts:
        estimate = estimates[airport, month or "all"]
        assert estimate.flights == flight_count
        assert estimate.aircraft == pytest.approx(aircraft_count, rel=0.05, abs=2)


def test_large_sketches_merge_without_double_counting(spark):
    tail_numbers = F.explode(
        F.sequence(F.col("month") * 20_000, F.col("month") * 20_000 + 59_999)
    )
    months_df = create_clean_flights_df(
        spark, [make_flight(month=1), make_flight(month=2)]
    ).withColumn("number", tail_numbers)
    flights_df = months_df.withColumn("tail_number", F.col("number").cast("string"))
    estimates_df = distributions.estimate_distinct_aircraft(
        distributions.aircraft_sketches(flights_df)
    )
    expected = {"2015-01": 60_000, "2015-02": 60_000, "all": 80_000}
    assert dict(estimates_df.select("period", "aircraft").collect()) == pytest.approx(
        expected, rel=0.05
    )


def test_sample_is_stratified_by_airline_and_month(spark, folder):
    flights = select(folder, ", ".join(distributions.SAMPLE_COLUMNS))
    sample = analytics.stratified_flight_sample(spark, folder).collect()
    assert Counter(row[:-2] for row in sample) <= Counter(flights)
    strata = Counter(row[:2] for row in flights)
    assert Counter(row[:2] for row in sample) == {
        key: ceil(n / 20) for key, n in strata.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(flights))
    [(late_count,)] = select(folder, "count(*)", "WHERE arrival_delay > 0")
    estimate = sum(row.weight for row in sample if (row.arrival_delay or 0) > 0)
    assert abs(estimate - late_count) / len(flights) <= 2.5 / sqrt(len(sample))


def test_duplicates_are_sampled_as_separate_rows(spark):
    flights = [make_flight(flight_number=0)] * 2001 + [
        make_flight(flight_number=n) for n in range(1, 2001)
    ]
    sample_df = distributions.flight_sample(
        materialize(create_clean_flights_df(spark, flights))
    )
    sample_counts = collect_row_counts(sample_df, "flight_number")
    assert sample_counts.total() == ceil(4001 / 20)
    assert sample_counts[(0,)] == pytest.approx(100, abs=40)


def test_sample_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    flights = [make_flight(flight_number=n % 700 * (n % 3 > 0)) for n in range(2000)]
    baseline = collect_row_counts(
        distributions.flight_sample(
            materialize(create_clean_flights_df(spark, flights))
        )
    )
    monkeypatch.setattr("flightlake.operators.sampling.COPIES_PER_BLOCK", 50)
    repartitioned_df = materialize(
        create_clean_flights_df(spark, reversed(flights)).repartition(5)
    )
    assert collect_row_counts(distributions.flight_sample(repartitioned_df)) == baseline
    assert (
        collect_row_counts(distributions.flight_sample(repartitioned_df, seed=1))
        != baseline
    )


def test_sample_is_independent_of_file_splits(spark, data_dir, tmp_path):
    flights = pq.read_table(f"{data_dir}/flights.parquet")
    pq.write_table(flights, tmp_path / "flights.parquet", row_group_size=1000)
    baseline = collect_row_counts(analytics.stratified_flight_sample(spark, data_dir))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "50k"):
        assert (
            collect_row_counts(analytics.stratified_flight_sample(spark, str(tmp_path)))
            == baseline
        )


@pytest.mark.parametrize(
    "query",
    [
        analytics.airport_network_rank,
        analytics.airline_airport_effects,
        analytics.approx_distinct_aircraft,
        analytics.stratified_flight_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert not collect_row_counts(query(spark, empty_dir))
