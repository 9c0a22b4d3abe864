"""Tests for source and topic reports, using synthetic rows and hand-calculated results."""

import re
from datetime import datetime
from math import log

import pytest

from flightlake.jobs.incremental import compute_backfill_impact
from flightlake.quality import consistency, deliveries, drift, feeds, recovery
from flightlake.schemas import FLIGHTS, MESSAGE_SCHEMA
from flightlake.sources.workspace import create_local_df
from tests.rows import (
    as_json,
    collect_row_counts,
    create_clean_flights_df,
    make_flight,
    create_messages_df,
    raw,
)


def create_flight_messages_df(spark, flights):
    return create_messages_df(spark, map(as_json, flights))


def test_topic_flow_deduplicates_on_all_typed_columns(spark):
    duplicates = [
        make_flight(),
        make_flight(),
        make_flight(month="01", departure_delay="-0", wheels_off=""),
    ]
    distinct_flights = [make_flight(weather_delay=0), make_flight(airline=" AA")]
    distinct_flights += [make_flight(airline=None), make_flight(day=None)]
    report_df = consistency.flow_reconciliation(
        raw(spark, FLIGHTS, duplicates + distinct_flights)
    )
    assert set(collect_row_counts(report_df)) == {
        ("AA", 5, 3, 0, 0, 0, 0),
        ("", 0, 1, 0, 0, None, 0),
    }


def test_revisions_include_reverts_and_exclude_consecutive_duplicates(spark):
    messages_df = create_flight_messages_df(
        spark, [make_flight(arrival_delay=delay) for delay in (10, 50, 50, 10, 70)]
    )
    revisions = collect_row_counts(
        feeds.flight_revisions(messages_df), "previous_arrival_delay", "arrival_delay"
    )
    assert revisions == {(10, 50): 1, (50, 10): 1, (10, 70): 1}


def test_sources_conflict_only_when_outcomes_differ(spark):
    def reconcile(left: list, right: list) -> tuple:
        sources = {
            "one": create_clean_flights_df(spark, left),
            "other": create_clean_flights_df(spark, right),
        }
        return deliveries.reconcile_sources(sources).first()[2:]

    revised = [make_flight(arrival_delay=10), make_flight(arrival_delay=50)]
    unmatched = make_flight(flight_number=2)
    assert reconcile(revised, revised * 2 + [unmatched]) == (2, 1, 2, 1, 0)
    cancelled = make_flight(cancelled=1, arrival_delay=None)
    assert reconcile([cancelled], [make_flight(arrival_delay=90)]) == (1, 1, 1, 1, 1)


def test_source_reconciliation_uses_bounded_partitions(spark, monkeypatch, capsys):
    monkeypatch.setattr("flightlake.operators.shares.ROWS_PER_SHARE", 20)
    left = [make_flight(flight_number=n) for n in range(60)]
    right = [make_flight(flight_number=n, arrival_delay=n % 2) for n in range(40, 100)]
    duplicates = [make_flight(flight_number=1, arrival_delay=n % 2) for n in range(80)]
    sources = {
        "one": create_clean_flights_df(spark, left),
        "other": create_clean_flights_df(spark, right + duplicates),
    }
    report_df = deliveries.reconcile_sources(sources)
    report_df.explain()
    assert re.search(
        r"hashpartitioning\(flight_date.*, 10\), REPARTITION", capsys.readouterr().out
    )
    assert report_df.collect() == [(2015, 1, 100, 60, 61, 21, 11)]


def test_partition_load_reports_hot_key(spark):
    keys = [(0, b"7"), (0, b"7"), (0, b"8"), (1, None)]
    rows = [
        (offset, partition, datetime(2015, 1, 1), key, b"{}")
        for offset, (partition, key) in enumerate(keys)
    ]
    load_df = feeds.partition_load(
        create_local_df(spark, rows, MESSAGE_SCHEMA.toDDL()), FLIGHTS
    )
    assert sorted(row[1:] for row in load_df.collect()) == [
        (0, 3, 6, 2, 2, 75),
        (1, 1, 2, 0, 0, 25),
    ]


def test_field_usage_counts_each_key_once_per_object(spark):
    payloads = [b'{"DAY": "1", "DAY": "2"}', b'{"DAY": "1", "day": "1"}', b'{"GATE": ']
    usage_df = feeds.field_usage(create_messages_df(spark, payloads), FLIGHTS)
    counts = collect_row_counts(usage_df, "field_name", "is_known", "messages")
    assert set(counts) == {("DAY", True, 2), ("day", False, 1)}


def test_latency_is_measured_from_scheduled_departure_to_publish_time(spark):
    # All three messages are published at the following midnight.
    messages_df = create_flight_messages_df(
        spark,
        [make_flight(scheduled_departure=hhmm) for hhmm in ("2300", "2200", "0800")],
    )
    assert feeds.report_latency(messages_df).collect() == [
        ("AA", 3, 120, 960, 960, 960)
    ]


def test_backfill_impact_reports_before_and_after_metrics(spark):
    stored_df = create_clean_flights_df(
        spark, [make_flight(arrival_delay=10), make_flight(month=2, arrival_delay=30)]
    )
    backfill_df = create_clean_flights_df(
        spark,
        [
            make_flight(month=2, arrival_delay=50),
            *[make_flight(month=2, cancelled=1)] * 2,
        ],
    )
    assert compute_backfill_impact(stored_df, backfill_df, 2015, 2).collect() == [
        ("AA", 2, 4, 20, 30, 0, 50)
    ]


def test_exact_duplicates_count_as_one_version(spark):
    flights = [
        make_flight(),
        make_flight(),
        make_flight(day=2),
        make_flight(day=2, taxi_out=9),
        make_flight(day=3),
    ]
    report_df = consistency.duplicate_flight_report(
        create_clean_flights_df(spark, flights)
    )
    assert collect_row_counts(report_df, "reports", "versions") == {
        (2, 1): 1,
        (2, 2): 1,
    }


def test_airport_code_recovery_counts_one_vote_per_service_and_code(spark):
    origins = {
        1: ["10001", "10001", "AAA", "AAA", "CCC"],
        2: ["10001", "CCC"],
        3: ["10002"],
    }
    flights = [
        make_flight(flight_number=n, origin_airport=code)
        for n in origins
        for code in origins[n]
    ]
    votes_df = recovery.recover_numeric_airport_codes(raw(spark, FLIGHTS, flights))
    assert sorted(votes_df.collect()) == [
        ("10001", 3, "CCC", 2, 3),
        ("10002", 1, None, 0, 0),
    ]


def test_drift_compares_consecutive_calendar_months(spark):
    # With additive smoothing of 0.5, two delay bands swap the proportions 1/2 and 1/6.
    flights = [
        make_flight(),
        make_flight(month=2),
        make_flight(month=3, arrival_delay=60),
        make_flight(month=5),
    ]
    monthly_drift = (
        drift.monthly_delay_drift(create_clean_flights_df(spark, flights))
        .orderBy("month")
        .collect()
    )
    assert [row.stability_index for row in monthly_drift] == [
        None,
        0,
        pytest.approx(2 / 3 * log(3)),
        None,
    ]
