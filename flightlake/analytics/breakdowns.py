"""KPIs by route, region, season, hour and cause."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials, conditional_avg, total
from flightlake.functions.dates import clock_minutes
from flightlake.functions.numbers import rounded_percent, rounded_ratio
from flightlake.operators.columns import explode_rows
from flightlake.operators.counts import group_count
from flightlake.operators.joins import join_labels
from flightlake.plans import measures
from flightlake.plans.measures import (
    AIRLINE_KPIS,
    AIRPORT_KPIS,
    TOTALS,
    kpis,
    filter_operated,
    totals_by,
)
from flightlake.schemas import DELAY_CAUSES, ROUTE

# Display names for the cancellation reason codes.
CANCELLATION_REASONS = {
    "A": "Airline/Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}


def route_performance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute airline KPIs per directed route, with both city names and the airline count."""
    routes = (
        totals_by(flights, *ROUTE, "airline")
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("airline_count"), *sum_partials(*TOTALS))
        .transform(join_labels, airports, "origin_airport", {"city": "origin_city"})
        .transform(
            join_labels, airports, "destination_airport", {"city": "destination_city"}
        )
    )
    return routes.select(
        *ROUTE, "origin_city", "destination_city", "airline_count", *kpis(AIRLINE_KPIS)
    )


def airport_arrival_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarize delays, diversions and taxi time per destination airport."""
    arrivals = flights.groupBy(F.col("destination_airport").alias("iata_code")).agg(
        *measures.total_aggregates(),
        F.count_if("diverted").alias("diverted_flights"),
        conditional_avg("taxi_in", measures.is_operated()).alias("avg_taxi_in_min"),
    )
    return join_labels(
        arrivals, airports, "iata_code", {"airport": "airport_name"}
    ).select(
        "iata_code",
        "airport_name",
        F.col("total_flights").alias("total_arrivals"),
        "cancelled_flights",
        "diverted_flights",
        *kpis(["avg_arrival_delay_min", "avg_taxi_in_min", "on_time_rate_pct"]),
    )


def _ensure_grand_total(subtotals: DataFrame, base_totals: DataFrame) -> DataFrame:
    """Append the grand total row (grain 'all'), which grouping sets would omit for empty input."""
    grand_total = base_totals.agg(
        F.lit("all").alias("grain"), *sum_partials(*base_totals.columns[2:])
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def seasonal_kpis(flights: DataFrame) -> DataFrame:
    """Compute airline KPIs per month, per weekday and overall in a single scan."""
    base_totals = totals_by(flights, "month", "day_of_week")
    is_monthly = F.grouping("month") == 0
    subtotals = base_totals.groupingSets(
        [["month"], ["day_of_week"]], "month", "day_of_week"
    ).agg(
        F.when(is_monthly, "month").otherwise("weekday").alias("grain"),
        *sum_partials(*TOTALS),
    )
    period = F.coalesce("month", "day_of_week").alias("period_no")
    return _ensure_grand_total(subtotals, base_totals).select(
        "grain", period, *kpis(AIRLINE_KPIS)
    )


def state_delay_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up airport KPIs to the city, state and national levels."""
    origin_totals = (
        totals_by(flights, "origin_airport")
        .transform(
            join_labels, airports, "origin_airport", {"state": "state", "city": "city"}
        )
        .select("state", "city", F.lit(1).alias("airport_count"), *TOTALS)
    )
    subtotals = origin_totals.groupingSets(
        [["state", "city"], ["state"]], "state", "city"
    ).agg(
        F.when(F.grouping("city") == 0, "city").otherwise("state").alias("grain"),
        *sum_partials("airport_count", *TOTALS),
    )
    return _ensure_grand_total(subtotals, origin_totals).select(
        "grain", "state", "city", "airport_count", *kpis(AIRPORT_KPIS)
    )


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Count departures per airport and scheduled hour, broken down by delay band."""
    bands = measures.delay_bands("departure_delay")
    hour = (F.floor(clock_minutes(F.col("scheduled_departure")) / 60) % 24).cast("int")
    return (
        filter_operated(flights, "departure_delay")
        .groupBy("origin_airport", hour.alias("departure_hour"))
        .agg(
            F.count("*").alias("flights"),
            *(F.count_if(in_band).alias(band) for band, in_band in bands.items()),
            rounded_ratio(F.sum("departure_delay"), F.count("*")).alias(
                "avg_departure_delay_min"
            ),
        )
    )


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Compute affected flights, delay minutes and share of delay per airline and cause."""
    minutes_by_cause = {
        cause: F.when(F.col(cause) > 0, F.col(cause)) for cause in DELAY_CAUSES
    }
    airline_totals = (
        filter_operated(flights)
        .groupBy("airline")
        .agg(
            *(
                F.count(value).alias(f"{cause}_flights")
                for cause, value in minutes_by_cause.items()
            ),
            *(total(value).alias(cause) for cause, value in minutes_by_cause.items()),
        )
    )
    total_delay = sum(map(F.col, DELAY_CAUSES))
    cause_rows = [
        {
            "cause": F.lit(cause.removesuffix("_delay")),
            "flights_affected": F.col(f"{cause}_flights"),
            "delay_minutes": F.col(cause),
            "share_pct": rounded_percent(cause, total_delay),
        }
        for cause in DELAY_CAUSES
    ]
    return explode_rows(airline_totals, ["airline"], cause_rows)


def cancellation_reason_breakdown(flights: DataFrame) -> DataFrame:
    """Count cancelled flights per month and reason, with each reason's monthly share."""
    reason_map = F.create_map(
        *(F.lit(text) for pair in CANCELLATION_REASONS.items() for text in pair)
    )
    reason = F.coalesce(
        F.try_element_at(reason_map, F.upper("cancellation_reason")), F.lit("Unknown")
    )
    cancelled = measures.filter_cancelled(flights)
    counts = group_count(
        cancelled, ["month", reason.alias("reason_name")], "cancelled_flights"
    )
    monthly_total = F.sum("cancelled_flights").over(Window.partitionBy("month"))
    return counts.withColumn(
        "share_pct", rounded_percent("cancelled_flights", monthly_total)
    )
