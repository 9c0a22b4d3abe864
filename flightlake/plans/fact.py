"""A narrow flight fact table for route and regional analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.geo import great_circle_miles
from flightlake.operators.joins import broadcast_if_small, join_labels
from flightlake.plans.silver import join_airline

FACT_COLUMNS = (
    "year",
    "month",
    "flight_date",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_delay",
    "arrival_delay",
    "cancelled",
    "distance",
)


def flight_facts(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich cleaned flights with the carrier name, airport locations and great-circle distance."""
    facts_df = join_airline(flights.select(*FACT_COLUMNS), airlines)
    airport_lookup = broadcast_if_small(airports)
    coordinate_cols = []
    for prefix in ("origin", "destination"):
        labels = {
            name: f"{prefix}_{name}"
            for name in ("city", "state", "latitude", "longitude")
        }
        facts_df = join_labels(facts_df, airport_lookup, f"{prefix}_airport", labels)
        coordinate_cols += [labels["latitude"], labels["longitude"]]
    miles = great_circle_miles(*map(F.col, coordinate_cols))
    return facts_df.withColumn("great_circle_miles", miles).drop(*coordinate_cols)
