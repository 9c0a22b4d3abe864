"""Tests for cleaning, KPIs and quality checks against hand-calculated results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlake.plans import cleaning, gold, reports, silver
from flightlake.quality import contract, profiling, rejects
from flightlake.schemas import AIRLINES, AIRPORTS, FLIGHTS
from flightlake.sources.messages import to_bronze_types
from tests.rows import (
    SAMPLE_AIRLINE,
    SAMPLE_AIRPORT,
    collect_row_counts,
    create_clean_flights_df,
    make_flight,
    raw,
)

RAW_FLIGHTS = [
    make_flight(departure_delay=10, arrival_delay=20),
    make_flight(departure_delay=10, arrival_delay=20),
    make_flight(
        airline=" AA ", origin_airport=" aaa ", departure_delay=-5, arrival_delay=0
    ),
    make_flight(departure_delay=30, arrival_delay=""),
    make_flight(cancelled=1, departure_delay=99, arrival_delay=""),
    make_flight(cancelled="", departure_delay=500, arrival_delay=500),
    make_flight(airline="B6", cancelled=1, departure_delay="", arrival_delay=""),
    make_flight(airline="aa", cancelled=2, departure_delay=1, arrival_delay=-3),
    make_flight(origin_airport="10397"),
    make_flight(airline=" "),
]
RAW_AIRLINES = [
    {"iata_code": " aa ", "airline": "Alpha"},
    {"iata_code": "AA", "airline": " Alpha "},
    {"iata_code": "B6", "airline": "Beta"},
    {"iata_code": "XYZ", "airline": "Too long"},
]


@pytest.fixture
def performance(spark):
    airlines_df = cleaning.clean_airlines(raw(spark, AIRLINES, RAW_AIRLINES))
    return gold.airline_performance(
        create_clean_flights_df(spark, RAW_FLIGHTS), airlines_df
    )


def build_silver(spark, flights, airlines=(SAMPLE_AIRLINE,), **options):
    rows_by_dataset = {FLIGHTS: flights, AIRLINES: airlines, AIRPORTS: [SAMPLE_AIRPORT]}
    bronze_dfs = (
        to_bronze_types(raw(spark, dataset, rows), dataset)
        for dataset, rows in rows_by_dataset.items()
    )
    return silver.build_silver(*bronze_dfs, **options)


def test_airline_kpis(performance):
    assert reports.airlines_by_delay(performance).collect() == [
        ("AA", "Alpha", 6, 1, 16.67, 4, 13.33, 11.25, 50.0),
        ("aa", None, 1, 0, 0.0, 1, -3.0, 1.0, 100.0),
        ("B6", "Beta", 1, 1, 100.0, 0, None, None, None),
    ]


def test_rankings_order_airline_without_operated_flights_differently(performance):
    assert [
        row.iata_code for row in reports.top_airlines(performance, 2).collect()
    ] == ["AA", "aa"]
    report_df = reports.airline_delay_report(performance, 2)
    assert [row.airline_name for row in report_df.collect()] == ["Beta", "Alpha"]


def test_most_punctual_airline_ranks_first(performance):
    top_rows = reports.most_punctual_airlines(performance, 2).collect()
    assert top_rows == [(None, "aa", 1, 100.0, 0.0), ("Alpha", "AA", 4, 50.0, 16.67)]


def test_every_raw_flight_is_either_cleaned_or_rejected(spark):
    reject_counts = collect_row_counts(
        rejects.rejected_flights(raw(spark, FLIGHTS, RAW_FLIGHTS)), "reject_reason"
    )
    assert reject_counts == Counter([("bad_origin",), ("missing_airline",)])
    assert create_clean_flights_df(
        spark, RAW_FLIGHTS
    ).count() + reject_counts.total() == len(RAW_FLIGHTS)


def test_raw_risks_are_counted_without_trimming(spark):
    risks_df = profiling.raw_risk_counts(raw(spark, FLIGHTS, RAW_FLIGHTS))
    assert dict(risks_df.collect()) == {
        "cancelled_missing_delay": 2,
        "non_iata_origin": 2,
    }


def test_contract_metrics_are_checked_against_thresholds(spark, performance):
    flight_counts = contract.count_flights(create_clean_flights_df(spark, RAW_FLIGHTS))
    report_inputs = (
        contract.count_raw(raw(spark, FLIGHTS, RAW_FLIGHTS)),
        flight_counts,
        performance,
    )
    report_df = contract.contract_report(
        *report_inputs, {"row_count": contract.Threshold(">", 7)}
    )
    assert set(collect_row_counts(report_df, "metric", "metric_value", "passed")) == {
        ("row_count", 8, True),
        ("flight_date_completeness_pct", 100, True),
        ("iata_uniqueness_pct", 100, True),
        ("rejection_rate_pct", 20, False),
        ("departure_delay_completeness_pct", 100, True),
    }


def test_conformance_detects_schema_grain_and_range_violations(performance):
    invalid_df = (
        performance.union(performance.filter("iata_code = 'AA'"))
        .withColumn("avg_arrival_delay_min", F.col("avg_arrival_delay_min") * 100)
        .withColumn("total_flights", F.col("total_flights").cast("string"))
        .withColumnRenamed("airline_name", "name")
    )
    for df, expected in [(performance, [0, 0, 0]), (invalid_df, [3, 2, 2])]:
        report_df = contract.contract_conformance({gold.AIRLINE_PERFORMANCE: df})
        violations = dict(report_df.select("check_name", "violations").collect())
        assert violations == dict(
            zip(["schema", "grain", "range"], expected, strict=True)
        )


def test_silver_keeps_cancelled_flights_unless_every_column_is_required(spark):
    flights = [make_flight(cancelled=1, arrival_delay="")]
    assert build_silver(spark, flights).count() == 1
    assert build_silver(spark, flights, required=silver.SILVER_COLUMNS).count() == 0


def test_silver_deduplicates_rows_but_keeps_distinct_airline_names(spark):
    silver_df = build_silver(
        spark,
        [make_flight()] * 3,
        [SAMPLE_AIRLINE, SAMPLE_AIRLINE, SAMPLE_AIRLINE | {"airline": "Other"}],
    )
    assert collect_row_counts(silver_df, "airline_name") == Counter(
        [("Alpha",), ("Other",)]
    )


def test_batch_and_silver_kpis_match_on_clean_input(spark):
    flights = [
        make_flight(
            flight_number=n, arrival_delay=n * 7 % 40 - 9, cancelled=int(n % 9 == 0)
        )
        for n in range(50)
    ]
    batch_df = gold.airline_performance(
        create_clean_flights_df(spark, flights), raw(spark, AIRLINES, [SAMPLE_AIRLINE])
    )
    assert collect_row_counts(batch_df) == collect_row_counts(
        silver.airline_performance(build_silver(spark, flights))
    )
