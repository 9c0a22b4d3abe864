"""Registry of streaming jobs. Each takes the topics and a lake, and returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flightlake.schemas import AIRLINES, FLIGHTS
from flightlake.sources.tables import Lake
from flightlake.sources.topics import Topics
from flightlake.streaming import (
    airports,
    cutoff,
    dashboards,
    dead_letters,
    deduplication,
    latest,
)

LiveJob = Callable[[Topics, Lake], DataFrame]


def _make_flights_job(
    process_stream: Callable[[DataFrame, Lake], DataFrame],
) -> LiveJob:
    return lambda topics, lake: process_stream(topics.stream(FLIGHTS), lake)


def _update_airline_kpis(topics: Topics, lake: Lake) -> DataFrame:
    airlines = lake.read("cleaned", AIRLINES.name)
    return dashboards.update_airline_kpis(topics.stream(FLIGHTS), airlines, lake)


def _upsert_current_flights(topics: Topics, lake: Lake) -> DataFrame:
    flights = lake.read("cleaned", FLIGHTS.name)
    return latest.upsert_flight_reports(flights, topics.stream(FLIGHTS), lake)


LIVE_JOBS: dict[str, LiveJob] = {
    "airline_kpis": _update_airline_kpis,
    "feed_monitor": _make_flights_job(dashboards.monitor_feed),
    "airport_windows": _make_flights_job(airports.keep_airport_windows),
    "disruption_incidents": _make_flights_job(airports.keep_disruption_incidents),
    "aircraft_status": _make_flights_job(latest.keep_aircraft_status),
    "current_flights": _upsert_current_flights,
    "distinct_flights": _make_flights_job(deduplication.keep_distinct_flights),
    "daily_figures": _make_flights_job(cutoff.close_days),
    "dead_letters": dead_letters.collect_dead_letters,
}
