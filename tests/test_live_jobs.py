"""Tests that streaming job results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from flightlake.jobs.batch import BatchJob
from flightlake.jobs.live import LIVE_JOBS
from flightlake.plans.cleaning import CLEANED_COLUMNS
from flightlake.queries.statements import load_statement
from flightlake.schemas import AIRLINES, FLIGHTS
from flightlake.sources.inputs import DataFolder
from flightlake.sources.tables import Lake, Table
from flightlake.sources.topics import FolderTopics
from flightlake.streaming import cutoff
from tests.comparison import assert_matches_sql
from tests.rows import (
    as_json,
    collect_row_counts,
    create_clean_flights_df,
    make_flight,
    create_messages_df,
    raw,
)

STATEMENTS = {
    "airline_kpis": "stream_airline_kpis",
    "feed_monitor": "stream_feed_monitor",
    "airport_windows": "stream_airport_windows",
    "disruption_incidents": "stream_disruption_sessions",
    "aircraft_status": "stream_aircraft_status",
    "current_flights": "upsert_flight_reports",
    "distinct_flights": "stream_deduplicate_flights",
    "daily_figures": "stream_late_data_cutoff",
}


def delete_checkpoint_commit(lake: Lake, name: str, batch_id: int) -> None:
    """Delete a checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(f"{lake.path('live', name)}.progress", "commits")
    (commits_dir / str(batch_id)).unlink()
    for checksum_file in commits_dir.glob(f"*{batch_id}.crc*"):
        checksum_file.unlink()


def run_in_three_batches(
    name: str, lake: Lake, tmp_path: Path, data_dir: str
) -> DataFrame:
    """Run the job once per micro-batch, replaying the first two batches on restart."""
    spark = lake.spark
    data_folder = DataFolder(spark, data_dir)
    if name == "airline_kpis":
        BatchJob(lake).clean_airlines(data_folder.raw(AIRLINES))
    if name == "current_flights":
        BatchJob(lake).clean_flights(data_folder.raw(FLIGHTS))
    messages = pq.read_table(data_folder.topics.paths[FLIGHTS.name]).sort_by(
        "msg_offset"
    )
    (tmp_path / FLIGHTS.name).mkdir()
    topics = FolderTopics.under(spark, str(tmp_path))

    for batch_id, batch in enumerate(
        [messages[:300], messages[300:800], messages[800:]]
    ):
        pq.write_table(batch, tmp_path / FLIGHTS.name / f"{batch_id}.parquet")
        result_df = LIVE_JOBS[name](topics, lake)
        if batch_id < 2:
            delete_checkpoint_commit(lake, name, batch_id)
    return result_df


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql_across_batches_and_restarts(lake, tmp_path, odd_dir, name):
    result_df = run_in_three_batches(name, lake, tmp_path, odd_dir)
    assert_matches_sql(result_df, load_statement(STATEMENTS[name]), odd_dir)


@pytest.mark.parametrize("name", ["current_flights", "distinct_flights"])
def test_result_matches_sql_without_broadcast_joins(
    lake, tmp_path, odd_dir, no_broadcasts, name
):
    result_df = run_in_three_batches(name, lake, tmp_path, odd_dir)
    assert_matches_sql(result_df, load_statement(STATEMENTS[name]), odd_dir)


@pytest.mark.parametrize(
    "name", ["feed_monitor", "aircraft_status", "distinct_flights"]
)
def test_job_can_start_on_empty_topic(spark, lake, tmp_path, name):
    (tmp_path / FLIGHTS.name).mkdir()
    topics = FolderTopics.under(spark, str(tmp_path))
    assert LIVE_JOBS[name](topics, lake).count() == 0
    topics.publish(FLIGHTS, create_messages_df(spark, [as_json(make_flight())]))
    assert LIVE_JOBS[name](topics, lake).count() == 1


def test_report_is_late_only_after_grace_period(spark, lake, tmp_path):
    topics = FolderTopics.under(spark, str(tmp_path))
    batches = [
        [make_flight(day=3)],
        [
            make_flight(day=2, scheduled_departure="0800"),
            make_flight(day=2, scheduled_departure="0759"),
        ],
        [make_flight(day=1, scheduled_departure="0900")],
    ]
    for batch in batches:
        topics.publish(FLIGHTS, create_messages_df(spark, map(as_json, batch)))
        daily_df = cutoff.close_days(topics.stream(FLIGHTS), lake)
    counts_df = daily_df.orderBy("flight_date").select(
        "accepted_reports", "late_reports"
    )
    assert counts_df.collect() == [(0, 1), (1, 1), (1, 0)]
    late_counts = collect_row_counts(
        lake.read("live", "late_reports"), "day", "scheduled_departure"
    )
    assert late_counts == {(2, 759): 1, (1, 900): 1}
    full_row_counts = collect_row_counts(
        lake.read("live", "late_reports"), *CLEANED_COLUMNS
    )
    assert full_row_counts == collect_row_counts(
        create_clean_flights_df(spark, [batches[1][1], batches[2][0]])
    )


@pytest.mark.parametrize(
    "name", ["current_flights", "aircraft_status", "distinct_flights"]
)
def test_single_message_writes_one_row_and_prunes_other_partitions(
    spark, lake, tmp_path, name
):
    topics = FolderTopics.under(spark, str(tmp_path))
    table = lake.table("live", name)
    january_flights = [
        make_flight(day=day, tail_number=f"N{day}") for day in range(1, 32)
    ]
    BatchJob(lake).clean_flights(raw(spark, FLIGHTS, january_flights))
    topics.publish(FLIGHTS, create_messages_df(spark, map(as_json, january_flights)))
    LIVE_JOBS[name](topics, lake)

    # Corrupt all files except those for the second batch's day or aircraft, so extra reads fail.
    original_files = {
        path: path.read_bytes() for path in Path(table.path).rglob("*.parquet")
    }
    for path in original_files:
        rows = pq.ParquetFile(path).read().to_pylist()
        if "=2015-01-01" not in str(path) and all(
            row.get("tail_number") != "N1" for row in rows
        ):
            path.write_text("made-up damage")
    topics.publish(
        FLIGHTS, create_messages_df(spark, [as_json(make_flight(arrival_delay=20))])
    )
    LIVE_JOBS[name](topics, lake)
    for path, content in original_files.items():
        path.write_bytes(content)

    [new_file] = set(Path(table.path).rglob("*.parquet")) - original_files.keys()
    assert pq.ParquetFile(new_file).metadata.num_rows == 1
    assert collect_row_counts(table.read(), "arrival_delay") == {
        (20,): 1,
        (0,): 30 + (name == "distinct_flights"),
    }


@pytest.mark.parametrize("name", ["aircraft_status", "daily_figures"])
def test_batch_interrupted_before_publish_is_counted_exactly_once(
    spark, lake, tmp_path, monkeypatch, name
):
    topics = FolderTopics.under(spark, str(tmp_path))
    original_publish = Table.publish

    def fail_on_aggregate_publish(table, *manifest):
        if not table.path.endswith("late_reports"):
            raise InterruptedError
        return original_publish(table, *manifest)

    topics.publish(FLIGHTS, create_messages_df(spark, [as_json(make_flight(day=9))]))
    LIVE_JOBS[name](topics, lake)
    topics.publish(FLIGHTS, create_messages_df(spark, [as_json(make_flight(day=1))]))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(Table, "publish", fail_on_aggregate_publish)
        LIVE_JOBS[name](topics, lake)
    result_df = LIVE_JOBS[name](topics, lake)
    if name == "aircraft_status":
        assert collect_row_counts(result_df, "reports") == {(2,): 1}
    else:
        assert collect_row_counts(result_df, "late_reports") == {(0,): 1, (1,): 1}
        assert lake.read("live", "late_reports").count() == 1
