"""Tests for the CSV-based jobs: full refresh, backfill, deliveries and the monthly quality gate."""

import logging
from collections import Counter
from decimal import Decimal

import pytest

from flightlake.errors import DataQualityError, IncompleteTableError, MissingSourceError
from flightlake.jobs import incremental, marts
from flightlake.jobs.batch import LAYERS, BatchJob
from flightlake.jobs.gold_runs import GoldRuns
from flightlake.jobs.readmission import reprocess_quarantined_flights
from flightlake.schemas import AIRPORTS, FLIGHTS
from flightlake.sources.catalog import register_views
from flightlake.sources.tables import Lake, Table
from tests.rows import (
    SAMPLE_AIRLINE,
    SAMPLE_AIRPORT,
    collect_row_counts,
    create_clean_flights_df,
    make_flight,
    lines,
    raw,
    write_sources,
)

SAMPLE_FLIGHTS = [
    make_flight(arrival_delay=5),
    make_flight(month=2),
    make_flight(month=2, cancelled=1),
]


def snapshot_tables(lake: Lake) -> dict[str, Counter]:
    return {
        name: collect_row_counts(table.read())
        for name, table in lake.tables(LAYERS).items()
    }


def create_source_lines_df(spark, **files: list[dict]):
    def to_csv_lines(flights: list[dict]) -> list[str]:
        return [
            "header",
            *(",".join(value or "" for value in row.values()) for row in flights),
        ]

    return lines(
        spark, **{name: to_csv_lines(flights) for name, flights in files.items()}
    )


def test_full_refresh_overwrites_all_tables_and_logs_reports(lake, tmp_path, caplog):
    BatchJob(lake).run(write_sources(tmp_path, [make_flight(airline="ZZ", month=9)]))
    with caplog.at_level(logging.INFO, "flightlake"):
        inventory_df = BatchJob(lake, strict=True).run(
            write_sources(tmp_path, SAMPLE_FLIGHTS)
        )

    assert [row.row_count for row in inventory_df.collect()] == [
        1,
        1,
        3,
        1,
        1,
        2,
        1,
        1,
        3,
    ]
    [airline] = lake.read("gold", "airline_performance").collect()
    assert airline[:5] == ("AA", "Alpha", 3, 1, Decimal("33.33"))
    [airport] = lake.read("gold", "airport_delay_summary").collect()
    assert airport[:7] == ("AAA", "First Field", "Onetown", "ON", 3, 0, Decimal("2.50"))
    for message in [
        "raw.flights holds 3",
        "sanity_checks",
        "contract_report",
        "top_airlines",
    ]:
        assert message in caplog.text


@pytest.fixture(scope="module")
def unbroken_run(spark, tmp_path_factory):
    sources = write_sources(tmp_path_factory.mktemp("sources"), SAMPLE_FLIGHTS)
    lake = Lake.scratch(spark)
    BatchJob(lake).run(sources)
    return sources, snapshot_tables(lake)


@pytest.mark.parametrize(
    "stop_in", ["raw/flights", "cleaned/flights", "gold/airline_performance"]
)
def test_restart_skips_published_tables_and_matches_full_run(
    lake, monkeypatch, unbroken_run, stop_in
):
    sources, expected = unbroken_run
    job = BatchJob(lake, run_id="monday")
    original_publish = Table.publish

    def interrupt_publish(table, *args, **kwargs):
        if table.path.endswith(stop_in):
            raise InterruptedError
        return original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", interrupt_publish)
        job.run(sources)
    versions = {name: table.version() for name, table in lake.tables(LAYERS).items()}
    assert len(versions) == {"raw": 0, "cleaned": 5, "gold": 6}[stop_in.split("/")[0]]
    job.run(sources)
    assert snapshot_tables(lake) == expected
    assert all(
        lake.tables()[name].version() == version for name, version in versions.items()
    )


def test_missing_source_fails_before_any_write(lake, tmp_path):
    sources = write_sources(tmp_path, SAMPLE_FLIGHTS) | {
        "airports": f"{tmp_path}/absent.csv"
    }
    with pytest.raises(MissingSourceError):
        BatchJob(lake).run(sources)
    assert not lake.tables()


@pytest.mark.parametrize(
    ("changes", "problem"),
    [
        ({"flights": [make_flight(arrival_delay="1.5")]}, "1.5"),
        ({"flights": [make_flight(month=2, day=30)]}, "2015-2-30"),
        (
            {"airlines": [SAMPLE_AIRLINE, SAMPLE_AIRLINE | {"airline": "Other"}]},
            "airlines are repeated",
        ),
        ({"airports": [SAMPLE_AIRPORT, SAMPLE_AIRPORT]}, "airports are repeated"),
        ({"airports": [SAMPLE_AIRPORT | {"latitude": "north"}]}, "north"),
        ({"airlines": [SAMPLE_AIRLINE | {"airline": "two\nlines"}]}, "malformed lines"),
    ],
)
def test_strict_mode_fails_before_writing_gold(lake, tmp_path, changes, problem):
    sources = write_sources(tmp_path, **{"flights": SAMPLE_FLIGHTS} | changes)
    with pytest.raises(DataQualityError, match=problem):
        BatchJob(lake, strict=True).run(sources)
    assert not lake.tables(["gold"])


def test_backfill_overwrites_only_target_partition(spark, lake):
    def list_january_files() -> list[str]:
        return [
            f for f in lake.read("cleaned", "flights").inputFiles() if "month=1/" in f
        ]

    BatchJob(lake).clean_flights(raw(spark, FLIGHTS, SAMPLE_FLIGHTS))
    files_before = list_january_files()
    backfill_df = create_source_lines_df(
        spark,
        new=[make_flight(month=2, arrival_delay=40), make_flight(arrival_delay=99)],
    )
    for _ in range(2):
        stored_df = incremental.backfill_month(lake, backfill_df, 2015, 2)
        assert collect_row_counts(stored_df, "month", "arrival_delay") == Counter(
            [(1, 5), (2, 40)]
        )
    remaining_df = incremental.backfill_month(
        lake, create_source_lines_df(spark, new=[]), 2015, 2
    )
    assert collect_row_counts(remaining_df, "month") == Counter([(1,)])
    assert list_january_files() == files_before


def test_redelivered_file_is_counted_once(spark, lake):
    def restart_job() -> incremental.IncrementalAirportGold:
        job = incremental.IncrementalAirportGold(
            lake, raw(spark, AIRPORTS, [SAMPLE_AIRPORT])
        )
        job.start(create_clean_flights_df(spark, [make_flight(departure_delay=10)]))
        return job

    first = [make_flight(departure_delay=25)] * 2
    second = [make_flight(origin_airport="NEW")]
    restart_job().deliver(create_source_lines_df(spark, first=first))
    summary_df = restart_job().deliver(
        create_source_lines_df(spark, first=first, second=second)
    )
    actual = collect_row_counts(
        summary_df, "iata_code", "total_departures", "avg_departure_delay_min"
    )
    assert actual == Counter([("AAA", 3, 20), ("NEW", 1, 0)])


def test_refresh_resets_delivery_state(spark, lake):
    BatchJob(lake).clean_airports(raw(spark, AIRPORTS, [SAMPLE_AIRPORT]))
    for stored_count, file_name in [(1, "first"), (10, "second")]:
        BatchJob(lake).clean_flights(
            raw(spark, FLIGHTS, [make_flight()] * stored_count)
        )
        summary_df = incremental.ingest_delivery(
            lake, create_source_lines_df(spark, **{file_name: [make_flight()]})
        )
        assert summary_df.first().total_departures == stored_count + 1


def test_backfill_replaces_deliveries_only_for_target_month(spark, lake):
    def ingest_and_count(**files: list[dict]) -> int:
        return (
            incremental.ingest_delivery(lake, create_source_lines_df(spark, **files))
            .first()
            .total_departures
        )

    BatchJob(lake).clean_airports(raw(spark, AIRPORTS, [SAMPLE_AIRPORT]))
    BatchJob(lake).clean_flights(raw(spark, FLIGHTS, [make_flight()]))
    assert ingest_and_count(first=[make_flight()] * 5) == 6
    incremental.backfill_month(
        lake, create_source_lines_df(spark, march=[make_flight(month=3)]), 2015, 3
    )
    assert ingest_and_count(first=[make_flight()] * 5, second=[make_flight()]) == 8
    incremental.backfill_month(
        lake, create_source_lines_df(spark, january=[make_flight()] * 2), 2015, 1
    )
    assert ingest_and_count(third=[make_flight()]) == 4


def test_incremental_loads_quarantine_malformed_lines_or_fail_in_strict_mode(
    spark, lake
):
    BatchJob(lake).clean_airports(raw(spark, AIRPORTS, [SAMPLE_AIRPORT]))
    BatchJob(lake).clean_flights(raw(spark, FLIGHTS, [make_flight()]))
    short_line_df = lines(spark, short=["header", "2015,1"])
    empty_line_df = lines(spark, empty=["header", ""])
    with pytest.raises(DataQualityError):
        incremental.backfill_month(lake, short_line_df, 2015, 1, strict=True)
    with pytest.raises(DataQualityError):
        incremental.ingest_delivery(lake, empty_line_df, strict=True)
    assert lake.read("cleaned", "flights").count() == 1
    incremental.ingest_delivery(lake, empty_line_df)
    incremental.backfill_month(lake, short_line_df, 2015, 1)
    quarantined = collect_row_counts(
        lake.read("quarantine", "delivery_lines"), "file_name", "line_no", "reason"
    )
    assert quarantined == {("short", 2, "short"): 1, ("empty", 2, "empty"): 1}


def test_gold_rollback_updates_sql_views(spark, lake, tmp_path):
    def query_total_flights() -> int:
        return spark.sql("SELECT total_flights FROM gold.airline_performance").first()[
            0
        ]

    runs = GoldRuns(lake)
    BatchJob(lake).run(write_sources(tmp_path, [make_flight()]))
    register_views(lake, ["gold"])
    runs.write(
        runs.start(),
        "airline_performance",
        runs.read(1, "airline_performance").limit(0),
    )
    assert query_total_flights() == 1
    BatchJob(lake).run(write_sources(tmp_path, SAMPLE_FLIGHTS))
    assert query_total_flights() == 3
    with pytest.raises(IncompleteTableError):
        runs.restore(2)
    runs.restore(1)
    assert (
        query_total_flights() == 1
        and runs.read(3, "airline_performance").first().total_flights == 3
    )
    assert runs.history().collect() == [
        (1, True, True),
        (2, False, False),
        (3, True, False),
    ]


def test_repaired_flights_are_readmitted_once_per_refresh(lake, tmp_path):
    flights = [make_flight(), *[make_flight(origin_airport=" 10001")] * 2]
    flights.append(make_flight(origin_airport="10001", day=""))
    flights.append(make_flight(origin_airport="10002", flight_number=2))
    for _ in range(2):
        BatchJob(lake).run(write_sources(tmp_path, flights))
        for _ in range(2):
            summary_df = reprocess_quarantined_flights(
                lake, lake.read("raw", "flights")
            )
            assert collect_row_counts(
                summary_df, "total_departures", "readmitted_departures"
            ) == {(3, 2): 1}
    still_quarantined = collect_row_counts(
        lake.read("quarantine", "awaiting_repair"), "origin_airport", "reject_reason"
    )
    assert still_quarantined == {
        ("10001", "missing_date"): 1,
        ("10002", "bad_origin"): 1,
    }


def test_quality_gate_quarantines_only_failing_months(spark, lake):
    flights = [
        *SAMPLE_FLIGHTS,
        make_flight(month=2, origin_airport="10397"),
        make_flight(month="x"),
    ]
    marts.publish_passing_months(lake, raw(spark, FLIGHTS, flights))
    assert collect_row_counts(lake.read("published", "flights"), "month") == {(1,): 1}
    assert collect_row_counts(
        lake.read("quarantine", "held_back_flights"), "month"
    ) == {(2,): 2, (None,): 1}
