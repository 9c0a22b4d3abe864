"""Maintain tables of the latest report per aircraft or flight, regardless of arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.dates import epoch_minute_to_timestamp
from flightlake.operators.filters import drop_incomplete
from flightlake.plans.measures import filter_operated
from flightlake.schemas import FLIGHT_KEY, MESSAGE_ORDER
from flightlake.sources.tables import Lake
from flightlake.streaming.reports import flight_reports, scheduled_flight_reports
from flightlake.streaming.runs import aggregate_incrementally, live_table

# Column order is the tie-break order when a flight has several rows in the initial load.
FLIGHT_STATE = ("arrival_delay", "departure_delay", "cancelled", "destination_airport")
AIRCRAFT_BUCKETS = 16


def keep_aircraft_status(messages: DataFrame, lake: Lake) -> DataFrame:
    """Update ``live.aircraft_status`` with each aircraft's latest destination and arrival delay."""
    status_columns = [
        "last_due_at",
        *MESSAGE_ORDER,
        "airline",
        "last_airport",
        "arrival_delay",
    ]
    flights = scheduled_flight_reports(
        messages, ["cancelled", "tail_number", "arrival_delay"]
    )
    reports = filter_operated(flights, "tail_number").withColumns(
        {
            "reports": F.lit(1),
            "last_due_at": epoch_minute_to_timestamp(F.col("due")),
            "last_airport": F.col("destination_airport"),
        }
    )

    def get_latest_status(df: DataFrame) -> DataFrame:
        aircraft = df.groupBy("tail_number").agg(
            F.sum("reports").alias("reports"),
            F.max(F.struct(*status_columns)).alias("status"),
        )
        bucket = F.pmod(F.hash("tail_number"), F.lit(AIRCRAFT_BUCKETS)).alias("bucket")
        return aircraft.select("tail_number", "reports", "status.*", bucket)

    table = live_table(lake, "aircraft_status")
    aircraft = aggregate_incrementally(
        reports,
        table,
        ["tail_number"],
        get_latest_status,
        get_latest_status,
        partition="bucket",
    )
    return aircraft.drop(*MESSAGE_ORDER, "bucket")


def upsert_flight_reports(
    flights: DataFrame,
    messages: DataFrame,
    lake: Lake,
    period: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Upsert each flight's latest message into ``live.current_flights``, one row per flight.

    The cleaned ``flights`` seed the table and are read only if it does not exist yet. Each row
    tracks its source message, so an older message never overwrites it. A batch reads only the
    daily partitions it affects and writes only its own flights. Pass ``dates.month_start`` as
    ``period`` for monthly partitions.
    """

    def get_latest_reports(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*FLIGHT_KEY).agg(
            F.max(F.struct(*MESSAGE_ORDER, *FLIGHT_STATE)).alias("report"),
            F.max("from_start").alias("from_start"),
        )
        last_change = (
            F.when(F.col("report.msg_offset").isNull(), "kept")
            .when(F.col("from_start"), "updated")
            .otherwise("inserted")
        )
        return latest_df.select(
            *FLIGHT_KEY,
            "report.*",
            "from_start",
            last_change.alias("last_change"),
            period("flight_date").alias("period"),
        )

    reports = drop_incomplete(
        flight_reports(messages, FLIGHT_KEY + FLIGHT_STATE), FLIGHT_KEY
    )
    table = live_table(lake, "current_flights")
    null_metadata = {
        name: F.lit(None).cast(reports.schema[name].dataType) for name in MESSAGE_ORDER
    }
    initial_df = drop_incomplete(flights, FLIGHT_KEY).withColumns(
        null_metadata | {"from_start": F.lit(True)}
    )
    reports = reports.withColumn("from_start", F.lit(False))
    return aggregate_incrementally(
        reports,
        table,
        FLIGHT_KEY,
        get_latest_reports,
        get_latest_reports,
        "period",
        initial=initial_df,
    ).select(
        *FLIGHT_KEY,
        "destination_airport",
        "departure_delay",
        "arrival_delay",
        "cancelled",
        "last_change",
    )
