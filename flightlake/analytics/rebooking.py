"""Passenger wait times from a cancelled flight to the next departure on the same route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.dates import MINUTES_PER_DAY
from flightlake.functions.numbers import floor_div
from flightlake.operators.sequences import with_preceding_aggregate
from flightlake.plans.cleaning import with_scheduled_minute
from flightlake.plans.measures import filter_cancelled, is_cancelled, is_operated
from flightlake.schemas import ROUTE
from flightlake.sources.workspace import materialize

MINUTES_PER_BLOCK = 7 * MINUTES_PER_DAY


def rebook_cancelled_flights(flights: DataFrame) -> DataFrame:
    """Match each cancelled flight to the next actual departure on the same route.

    This is a forward as-of join (at or after the scheduled time) that avoids generating flight
    pairs. Each route is aggregated to one row per minute holding its top-ranked departure. A
    running minimum in reverse time order, computed in weekly blocks, then backfills the next
    departure. Ties are broken by the lowest airline code and flight number.
    """
    flights = with_scheduled_minute(flights)
    flight_number = F.col("flight_number")
    is_completed = is_operated() & ~F.col("diverted").eqNullSafe(True)
    actual_departure = F.when(
        is_completed, F.col("due") + F.col("departure_delay")
    ).alias("leaves")
    candidate = F.struct(
        actual_departure,
        "airline",
        flight_number.isNull().alias("has_no_number"),
        flight_number,
    )
    # The lookup matches strictly later minutes, so shift cancelled flights one minute earlier.
    event_minute = F.when(is_cancelled(), F.col("due") - 1).otherwise(actual_departure)
    timeline = (
        flights.withColumn("countdown", -event_minute)
        .filter(F.col("countdown").isNotNull())
        .groupBy(*ROUTE, "countdown")
        .agg(
            F.min(F.when(is_operated(), candidate)).alias("departure"),
            F.max(is_cancelled()).alias("is_asked"),
        )
    )
    week = floor_div(F.col("countdown"), MINUTES_PER_BLOCK)
    next_departures = (
        with_preceding_aggregate(
            materialize(timeline), ROUTE, "countdown", week, F.min, "departure", "next"
        )
        .filter("is_asked")
        .select(*ROUTE, (1 - F.col("countdown")).alias("due"), "next")
    )
    return (
        filter_cancelled(flights)
        .join(next_departures, [*ROUTE, "due"], "left")
        .select(
            *("flight_date", "scheduled_departure", "airline", "flight_number", *ROUTE),
            F.col("next.airline").alias("next_airline"),
            F.col("next.flight_number").alias("next_flight_number"),
            (F.col("next.leaves") - F.col("due")).alias("wait_min"),
        )
    )
