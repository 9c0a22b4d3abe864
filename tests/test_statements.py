"""Tests comparing queries with their reference SQL on typical, edge-case and empty tables."""

from functools import partial
from inspect import getmembers, isfunction

import pytest

from flightlake.queries import analytics, batch, quality, statements, streams, topics
from flightlake.session import run_concurrently
from tests.comparison import assert_matches_sql_ordered, assert_matches_sql

QUERIES = {
    name: query
    for module in (batch, topics, quality, analytics, streams)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and statements.has_statement(name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_dir, odd_dir, empty_dir, name):
    def check_query(input_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, input_dir), statements.load_statement(name), input_dir
        )

    run_concurrently(
        spark,
        [
            partial(check_query, input_dir)
            for input_dir in (data_dir, odd_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        *("read_flights_by_header", "bronze_to_silver", "flight_fact_table"),
        *(
            "monthly_quality_gate",
            "duplicate_flight_report",
            "recover_numeric_airport_codes",
        ),
    ],
)
def test_query_matches_sql_without_broadcast_joins(spark, odd_dir, no_broadcasts, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), statements.load_statement(name), odd_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "airline_performance",
            "airport_delay_summary",
            "delay_by_month_weekday",
            "top_airlines",
        ),
        *(
            "most_punctual_airlines",
            "airline_delay_report",
            "worst_airports",
            "delay_heatmap",
        ),
        "reason_frequencies",
    ],
)
def test_row_order_matches_sql(spark, data_dir, odd_dir, name):
    for input_dir in (data_dir, odd_dir):
        assert_matches_sql_ordered(
            QUERIES[name](spark, input_dir), statements.load_statement(name), input_dir
        )
