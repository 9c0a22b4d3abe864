"""The three gold KPI tables of the batch pipeline.

Flights are aggregated before the lookups are joined. Cleaned lookups have one row per code, so
the result is the same, and the join processes one row per airline or airport instead of per flight.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.dates import weekday_name
from flightlake.operators.joins import join_labels
from flightlake.plans import measures
from flightlake.plans.measures import (
    AIRLINE_KPIS,
    AIRPORT_KPIS,
    CALENDAR_KPIS,
    kpis,
    totals_by,
)

AIRLINE_PERFORMANCE = "airline_performance"
AIRPORT_DELAY_SUMMARY = "airport_delay_summary"
DELAY_BY_MONTH_WEEKDAY = "delay_by_month_weekday"
NAMES = (AIRLINE_PERFORMANCE, AIRPORT_DELAY_SUMMARY, DELAY_BY_MONTH_WEEKDAY)

# Enough precision for the mean of any 32-bit integer minute values.
STORED_KPI_TYPE = "decimal(12,2)"


def airline_performance(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute delay, cancellation and on-time KPIs per carrier; unmatched codes get a null name."""
    return label_airline_totals(totals_by(flights, "airline"), airlines)


def label_airline_totals(totals: DataFrame, airlines: DataFrame) -> DataFrame:
    enriched = join_labels(totals, airlines, "airline", {"airline": "airline_name"})
    return enriched.select(
        F.col("airline").alias("iata_code"), "airline_name", *kpis(AIRLINE_KPIS)
    )


def airport_delay_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute delay and cancellation KPIs per origin airport; unmatched codes get null labels."""
    return label_airport_totals(totals_by(flights, "origin_airport"), airports)


def label_airport_totals(totals: DataFrame, airports: DataFrame) -> DataFrame:
    labels = {"airport": "airport_name", "city": "city", "state": "state"}
    return join_labels(totals, airports, "origin_airport", labels).select(
        F.col("origin_airport").alias("iata_code"),
        *labels.values(),
        *kpis(AIRPORT_KPIS)
    )


def delay_by_month_weekday(flights: DataFrame) -> DataFrame:
    """Compute delay and cancellation KPIs per month and reported weekday, across all years."""
    return label_calendar_totals(totals_by(flights, "month", "day_of_week"))


def label_calendar_totals(totals: DataFrame) -> DataFrame:
    day_name = weekday_name(F.col("day_of_week")).alias("day_name")
    return totals.select("month", "day_of_week", day_name, *kpis(CALENDAR_KPIS))


def gold_totals(flights: DataFrame) -> DataFrame:
    """Compute the totals for all three tables in one scan, tagging each row with ``table_name``."""
    table_name = (
        F.when(F.grouping("airline") == 0, AIRLINE_PERFORMANCE)
        .when(F.grouping("origin_airport") == 0, AIRPORT_DELAY_SUMMARY)
        .otherwise(DELAY_BY_MONTH_WEEKDAY)
    )
    grains = [["airline"], ["origin_airport"], ["month", "day_of_week"]]
    grouped = flights.groupingSets(grains, *(key for grain in grains for key in grain))
    return grouped.agg(table_name.alias("table_name"), *measures.total_aggregates())


def gold_tables(
    totals: DataFrame, airlines: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    """Build the gold tables, keyed by name, from stored ``gold_totals`` and the cleaned lookups."""
    builders = {
        AIRLINE_PERFORMANCE: partial(label_airline_totals, airlines=airlines),
        AIRPORT_DELAY_SUMMARY: partial(label_airport_totals, airports=airports),
        DELAY_BY_MONTH_WEEKDAY: label_calendar_totals,
    }
    return {
        name: build(totals.filter(F.col("table_name") == name))
        for name, build in builders.items()
    }


def kpi_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith(("_pct", "_min"))]


def cast_kpis_to_decimal(df: DataFrame) -> DataFrame:
    """Cast a gold table's means and rates to decimals with a scale of 2."""
    return df.withColumns(
        {name: F.col(name).cast(STORED_KPI_TYPE) for name in kpi_columns(df)}
    )
