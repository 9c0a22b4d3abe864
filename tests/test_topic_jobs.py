"""Tests for publishing, bronze and silver across reruns. Malformed messages are synthetic."""

from collections import Counter
from datetime import datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from flightlake.errors import MissingSourceError
from flightlake.jobs import topics as jobs
from flightlake.plans.silver import GOLD_PLANS
from flightlake.quality.contract import Threshold
from flightlake.queries.topics import broker_topic_exchange, publish_topics
from flightlake.schemas import DATASETS, FLIGHTS
from flightlake.session import setting
from flightlake.sources import files
from flightlake.sources.tables import Table
from flightlake.sources.topics import NEXT_OFFSETS_FILE, FolderTopics, KafkaTopics
from flightlake.sources.workspace import create_local_df
from flightlake.streaming.bronze import Bronze, monthly_row_counts
from flightlake.streaming.dead_letters import collect_dead_letters
from tests.rows import (
    as_json,
    collect_row_counts,
    make_flight,
    write_uncommitted,
    create_messages_df,
    write_sources,
)


@pytest.fixture
def topics(spark, tmp_path) -> FolderTopics:
    topics = FolderTopics.under(spark, str(tmp_path / "topics"))
    for dataset in DATASETS:
        topics.publish(dataset, create_messages_df(spark, []))
    return topics


def publish_flights(topics: FolderTopics, *flight_numbers: int) -> None:
    payloads = [as_json(make_flight(flight_number=number)) for number in flight_numbers]
    topics.publish(FLIGHTS, create_messages_df(topics.spark, payloads))


def read_bronze_flight_numbers(bronze: Bronze) -> list[str]:
    return sorted(row.flight_number for row in bronze.read(FLIGHTS).collect())


def test_messages_are_ingested_exactly_once_across_restarts_and_replays(lake, topics):
    bronze = Bronze(lake)
    steps = [bronze.ingest, bronze.ingest, bronze.replay, bronze.ingest]
    for flight_number, run_step in enumerate(steps):
        publish_flights(topics, flight_number)
        run_step(topics)
        assert read_bronze_flight_numbers(bronze) == [
            str(n) for n in range(flight_number + 1)
        ]


def test_uncommitted_messages_are_not_visible(topics):
    publish_flights(topics, 1)
    write_uncommitted(topics.read(FLIGHTS), topics.paths[FLIGHTS.name])
    publish_flights(topics, 2)
    assert topics.read(FLIGHTS).count() == 2


def test_offsets_are_consecutive_without_reading_earlier_messages(
    spark, topics, monkeypatch
):
    messages_df = spark.range(0, 600, 1, 5).selectExpr(
        "binary(string(id)) msg_key", "X'' msg_value"
    )
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopics, "read")
        assert [topics.publish(FLIGHTS, messages_df) for _ in range(2)] == [600, 600]
    # Simulate a publisher interrupted after its write, which leaves the next-offsets file empty.
    files.write_text(spark, f"{topics.paths[FLIGHTS.name]}/{NEXT_OFFSETS_FILE}", "")
    topics.publish(FLIGHTS, messages_df)
    offset_counts = collect_row_counts(
        topics.read(FLIGHTS), "msg_partition", "msg_offset"
    )
    partition_sizes = Counter(partition for partition, _ in offset_counts)
    assert offset_counts == {
        (partition, n): 1
        for partition in range(3)
        for n in range(partition_sizes[partition])
    }
    assert partition_sizes.total() == 1800


def test_compaction_merges_only_small_files_and_survives_interruption(
    lake, topics, monkeypatch
):
    bronze = Bronze(lake)
    for flight_number in (1, 1, 2):
        publish_flights(topics, flight_number)
        bronze.ingest(topics)
    original_files = bronze.read(FLIGHTS).inputFiles()
    bronze.compact(target_bytes=100)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", MagicMock(side_effect=InterruptedError))
        bronze.compact()
    assert bronze.read(FLIGHTS).inputFiles() == original_files
    bronze.compact()
    assert len(bronze.read(FLIGHTS).inputFiles()) == 1
    publish_flights(topics, 3)
    bronze.ingest(topics)
    assert read_bronze_flight_numbers(bronze) == ["1", "1", "2", "3"]


def test_compacted_file_is_counted_in_bounded_shards(lake, topics, monkeypatch, capsys):
    monkeypatch.setattr("flightlake.operators.shares.ROWS_PER_SHARE", 20)
    bronze = Bronze(lake)
    for flight_numbers in (range(100), [*range(40), *[7] * 60]):
        publish_flights(topics, *flight_numbers)
        bronze.ingest(topics)
    bronze.compact()
    inventory_df = bronze.inventory()
    monthly_counts_df = monthly_row_counts(bronze.read(FLIGHTS))
    for df in (inventory_df, monthly_counts_df):
        with setting(lake.spark, "spark.sql.debug.maxToStringFields", "100"):
            df.explain()
        assert ", 10), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert ("flights", 200, 100, 1) in inventory_df.collect()
    assert monthly_counts_df.collect() == [(2015, 1, 200, 100)]


def test_topic_flow_writes_quality_report(lake, topics, tmp_path):
    flights = [
        make_flight(),
        make_flight(),
        make_flight(day=32, departure_delay=""),
        make_flight(origin_airport="aaa"),
    ]
    job = jobs.TopicJob(lake, thresholds={"row_count": Threshold(">", 2)})
    jobs.run_topic_flow(write_sources(tmp_path, flights), topics, job)
    report_df = lake.read("reports", "topic_contract_report")
    assert set(collect_row_counts(report_df, "metric", "metric_value", "passed")) == {
        ("row_count", 3, True),
        ("flight_date_completeness_pct", 66.67, False),
        ("iata_uniqueness_pct", 100, True),
        ("rejection_rate_pct", 25, False),
        ("departure_delay_completeness_pct", 66.67, False),
    }


def test_failed_replay_keeps_previous_bronze_version(spark, lake, topics, tmp_path):
    publish_flights(topics, 1)
    Bronze(lake).ingest(topics)
    publish_flights(topics, 2)
    (tmp_path / "topics" / "airports" / "damaged.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="damaged.parquet"):
        Bronze(lake).replay(topics)
    assert read_bronze_flight_numbers(Bronze(lake)) == ["1"]
    assert not spark.streams.active


def test_missing_source_fails_before_any_writes(lake, topics, tmp_path):
    sources = write_sources(tmp_path, [make_flight()]) | {
        "airports": f"{tmp_path}/absent.csv"
    }
    with pytest.raises(MissingSourceError):
        jobs.run_topic_flow(sources, topics, jobs.TopicJob(lake))
    assert topics.read(FLIGHTS).isEmpty() and not lake.tables()


def test_dead_letters_are_stored_unchanged_exactly_once(spark, lake, topics):
    for payload in (b"\xff oops", b"[1]"):
        topics.publish(
            FLIGHTS, create_messages_df(spark, [payload, as_json(make_flight())])
        )
        dead_letters_df = collect_dead_letters(topics, lake)
    assert collect_row_counts(dead_letters_df, "msg_value") == Counter(
        [(b"\xff oops",), (b"[1]",)]
    )


def test_every_published_message_is_consumed(spark, odd_dir):
    expected = dict(publish_topics(spark, odd_dir).collect())
    assert collect_row_counts(broker_topic_exchange(spark, odd_dir)) == Counter(
        (d.name, "folder", expected[d.name], expected[d.name]) for d in DATASETS
    )


@pytest.mark.usefixtures("spark")
def test_kafka_stream_starts_at_earliest_offset_and_tolerates_data_loss():
    session = MagicMock()
    KafkaTopics(session, "broker.invalid:9092", {"minPartitions": "64"}).stream(FLIGHTS)
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "flights",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long"
    kafka_df = create_local_df(spark, [(b"7", b"{}", "flights", 2, 40)], schema)
    session = MagicMock()
    session.read.format().options().load.return_value = kafka_df.withColumn(
        "timestamp", F.lit("2015-01-02 03:04").cast("timestamp")
    )
    result_df = KafkaTopics(session, "broker.invalid:9092").read(FLIGHTS)
    assert result_df.dtypes == create_messages_df(spark, []).dtypes
    assert result_df.collect() == [(40, 2, datetime(2015, 1, 2, 3, 4), b"7", b"{}")]


def test_kafka_writes_wait_for_all_replicas(spark):
    messages_df = MagicMock()
    KafkaTopics(spark, "broker.invalid:9092").publish(FLIGHTS, messages_df)
    assert messages_df.select().write.format("kafka").options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "flights",
        "kafka.acks": "all",
        "kafka.retries": "3",
    }
