"""Event-time departure aggregates per airport: sliding windows and disruption incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials, sum_and_count
from flightlake.functions.dates import epoch_minute_to_timestamp, month_start
from flightlake.functions.numbers import floor_div
from flightlake.operators.sequences import assign_run_ids, preceding_rows_window
from flightlake.plans.measures import is_cancelled, is_disrupted, is_late, is_operated
from flightlake.sources.tables import Lake
from flightlake.streaming.reports import scheduled_flight_reports
from flightlake.streaming.runs import aggregate_incrementally, live_table

DEPARTURE_COLUMNS = ["cancelled", "departure_delay"]

WINDOW_HOURS = 3
WINDOW_KEY = ["origin_airport", "window_start"]
WINDOW_COUNTS = ["flights", "cancelled_flights", "late_departures"]

INCIDENT_GAP_MINUTES = 120


def keep_airport_windows(messages: DataFrame, lake: Lake) -> DataFrame:
    """Update ``live.airport_windows`` with departures in three-hour windows that slide hourly."""
    flights = scheduled_flight_reports(messages, DEPARTURE_COLUMNS)
    table = live_table(lake, "airport_windows")
    windows = aggregate_incrementally(
        flights,
        table,
        WINDOW_KEY,
        _aggregate_windows,
        _merge_windows,
        partition="month",
    )
    return windows.select(*WINDOW_KEY, *WINDOW_COUNTS, "avg_departure_delay_min")


def _aggregate_windows(flights: DataFrame) -> DataFrame:
    """Pre-aggregate by hour, then explode into windows, to avoid tripling every flight row."""
    hourly_totals = flights.groupBy(
        "origin_airport", floor_div(F.col("due"), 60).alias("hour")
    ).agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
        F.count_if(is_operated() & is_late("departure_delay")).alias("late_departures"),
        *sum_and_count("departure_delay", is_operated()),
    )
    window_starts = F.sequence(F.col("hour") - (WINDOW_HOURS - 1), "hour")
    exploded = hourly_totals.withColumn("start", F.explode(window_starts))
    return _merge_windows(
        exploded.withColumn(
            "window_start", epoch_minute_to_timestamp(F.col("start") * 60)
        )
    )


def _merge_windows(partials: DataFrame) -> DataFrame:
    delay_cols = ["departure_delay_sum", "departure_delay_count"]
    windows = partials.groupBy(*WINDOW_KEY).agg(
        *sum_partials(*WINDOW_COUNTS, *delay_cols)
    )
    return windows.withColumns(
        {
            "avg_departure_delay_min": F.try_divide(*delay_cols),
            "month": month_start("window_start"),
        }
    )


def keep_disruption_incidents(messages: DataFrame, lake: Lake) -> DataFrame:
    """Update ``live.disruption_incidents`` by sessionizing late or cancelled departures per airport.

    A departure scheduled within two hours of the previous one belongs to the same incident, so a
    late-arriving report can merge two existing incidents.
    """
    disrupted = scheduled_flight_reports(messages, DEPARTURE_COLUMNS).filter(
        is_disrupted()
    )
    table = live_table(lake, "disruption_incidents")
    incidents = aggregate_incrementally(
        disrupted, table, ["origin_airport"], _aggregate_incidents, _merge_incidents
    )
    return incidents.drop("first_due", "last_due")


def _aggregate_incidents(flights: DataFrame) -> DataFrame:
    """Pre-aggregate flights into time buckets as wide as the session gap, then merge the buckets.

    Flights in one bucket always belong to the same incident. Bucketing limits each airport to 12
    rows per day, regardless of flight volume.
    """
    time_bucket = floor_div(F.col("due"), INCIDENT_GAP_MINUTES)
    bucket_totals = flights.groupBy("origin_airport", time_bucket.alias("slot")).agg(
        F.min("due").alias("first_due"),
        F.max("due").alias("last_due"),
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
        F.max("departure_delay").alias("max_departure_delay"),
    )
    return _merge_incidents(bucket_totals)


def _merge_incidents(spans: DataFrame) -> DataFrame:
    keys = ["origin_airport"]
    order_by = ["first_due", "last_due"]
    gap = F.col("first_due") - F.max("last_due").over(
        preceding_rows_window(keys, order_by)
    )
    first_due = F.min("first_due")
    last_due = F.max("last_due")
    return (
        assign_run_ids(spans, keys, order_by, continues=gap <= INCIDENT_GAP_MINUTES)
        .groupBy(*keys, "run")
        .agg(
            epoch_minute_to_timestamp(first_due).alias("first_due_at"),
            epoch_minute_to_timestamp(last_due).alias("last_due_at"),
            *sum_partials("flights", "cancelled_flights"),
            F.max("max_departure_delay").alias("max_departure_delay"),
            first_due.alias("first_due"),
            last_due.alias("last_due"),
        )
        .drop("run")
    )
