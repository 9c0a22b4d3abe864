"""Consumer reports on the gold tables. Ties are always broken by ascending IATA code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.ranking import sort_by_metric

# SQL versions of three reports over the gold views; row_no records the result order.
CONSUMER_SQL = {
    "airline_delay_report": """
        SELECT row_number() OVER (ORDER BY avg_arrival_delay_min DESC NULLS FIRST, iata_code)
                   AS row_no,
               airline_name, avg_arrival_delay_min, on_time_rate_pct, cancellation_rate_pct
        FROM (
            SELECT * FROM gold.airline_performance
            ORDER BY avg_arrival_delay_min DESC NULLS FIRST, iata_code LIMIT 10
        )""",
    "worst_airports": """
        SELECT row_number() OVER (ORDER BY avg_departure_delay_min DESC NULLS FIRST, iata_code)
                   AS row_no,
               airport_name, city, state, avg_departure_delay_min, total_departures
        FROM (
            SELECT * FROM gold.airport_delay_summary
            ORDER BY avg_departure_delay_min DESC NULLS FIRST, iata_code LIMIT 20
        )""",
    "delay_heatmap": """
        SELECT row_number() OVER (ORDER BY month NULLS LAST, day_of_week NULLS LAST) row_no,
               month, day_name, avg_arrival_delay_min, cancellation_rate_pct
        FROM gold.delay_by_month_weekday""",
}


def airlines_by_delay(
    airline_performance: DataFrame, nulls_first: bool = False
) -> DataFrame:
    return sort_by_metric(
        airline_performance, "avg_arrival_delay_min", "iata_code", nulls_first
    )


def airports_by_delay(
    airport_delay_summary: DataFrame, nulls_first: bool = False
) -> DataFrame:
    metric = "avg_departure_delay_min"
    return sort_by_metric(airport_delay_summary, metric, "iata_code", nulls_first)


def sort_by_month_weekday(delay_by_month_weekday: DataFrame) -> DataFrame:
    return delay_by_month_weekday.orderBy(
        *map(F.asc_nulls_last, ["month", "day_of_week"])
    )


def top_airlines(airline_performance: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` airlines with the highest mean arrival delay, nulls last."""
    top_k_df = airlines_by_delay(airline_performance).limit(k)
    return top_k_df.select(
        "airline_name",
        "iata_code",
        "total_flights",
        "avg_arrival_delay_min",
        "on_time_rate_pct",
        "cancellation_rate_pct",
    )


def most_punctual_airlines(airline_performance: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` airlines with the highest on-time rate, which excludes cancelled flights."""
    top_k_df = sort_by_metric(
        airline_performance, "on_time_rate_pct", "iata_code"
    ).limit(k)
    return top_k_df.select(
        "airline_name",
        "iata_code",
        "operated_flights",
        "on_time_rate_pct",
        "cancellation_rate_pct",
    )


def airline_delay_report(airline_performance: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most delayed airlines, with null means (e.g. no operated flights) first."""
    top_k_df = airlines_by_delay(airline_performance, nulls_first=True).limit(k)
    return top_k_df.select(
        "airline_name",
        "avg_arrival_delay_min",
        "on_time_rate_pct",
        "cancellation_rate_pct",
    )


def worst_airports(airport_delay_summary: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` origin airports with the highest mean departure delay, nulls first."""
    top_k_df = airports_by_delay(airport_delay_summary, nulls_first=True).limit(k)
    return top_k_df.select(
        "airport_name", "city", "state", "avg_departure_delay_min", "total_departures"
    )


def delay_heatmap(delay_by_month_weekday: DataFrame) -> DataFrame:
    """Return arrival delay and cancellation rate by month and weekday name, in calendar order."""
    return sort_by_month_weekday(delay_by_month_weekday).select(
        "month", "day_name", "avg_arrival_delay_min", "cancellation_rate_pct"
    )
