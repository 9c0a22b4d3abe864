"""Queries that each run a streaming job until all available messages are consumed."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.queries._tables import airlines, flights
from flightlake.schemas import FLIGHTS
from flightlake.sources.inputs import DataFolder
from flightlake.sources.tables import Lake
from flightlake.streaming import (
    airports,
    cutoff,
    dashboards,
    dead_letters,
    deduplication,
    latest,
)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).topics.stream(FLIGHTS)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages that contain no record to the dead-letter table and return them."""
    topics = DataFolder(spark, data_dir).topics
    rejected = dead_letters.collect_dead_letters(topics, Lake.scratch(spark))
    return rejected.select(
        "topic", "msg_partition", "msg_offset", "published_at", "reason", "value_bytes"
    )


def stream_airline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the airline KPIs over all flight messages."""
    messages = _messages(spark, data_dir)
    return dashboards.update_airline_kpis(
        messages, airlines(spark, data_dir), Lake.scratch(spark)
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of invalid flight messages, with an alert indicator."""
    return dashboards.monitor_feed(_messages(spark, data_dir), Lake.scratch(spark))


def stream_airport_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each airport's departures over three-hour sliding windows."""
    return airports.keep_airport_windows(
        _messages(spark, data_dir), Lake.scratch(spark)
    )


def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each airport's delayed and cancelled departures into incidents."""
    return airports.keep_disruption_incidents(
        _messages(spark, data_dir), Lake.scratch(spark)
    )


def stream_aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known flight for each aircraft."""
    return latest.keep_aircraft_status(_messages(spark, data_dir), Lake.scratch(spark))


def upsert_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest messages into the cleaned flights, keeping one row per flight."""
    messages = _messages(spark, data_dir)
    return latest.upsert_flight_reports(
        flights(spark, data_dir), messages, Lake.scratch(spark)
    )


def stream_deduplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned flight reports."""
    return deduplication.keep_distinct_flights(
        _messages(spark, data_dir), Lake.scratch(spark)
    )


def stream_late_data_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics, excluding reports that arrive more than a day late."""
    return cutoff.close_days(_messages(spark, data_dir), Lake.scratch(spark))
