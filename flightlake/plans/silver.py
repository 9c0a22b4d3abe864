"""The streaming pipeline's denormalized silver table and the gold tables built from it.

Unlike the batch pipeline, this one does not normalize values: codes are joined exactly as
received, and only duplicate or incomplete rows are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.filters import drop_incomplete
from flightlake.operators.joins import broadcast_if_small, join_labels
from flightlake.plans import gold
from flightlake.plans.measures import (
    AIRLINE_KPIS,
    AIRPORT_KPIS,
    CALENDAR_KPIS,
    kpis,
    totals_by,
)
from flightlake.schemas import FLIGHTS, MANDATORY_COLUMNS

AIRLINE_LABELS = {"airline": "airline_name"}
ORIGIN_LABELS = {
    "airport": "origin_airport_name",
    "city": "origin_city",
    "state": "origin_state",
    "country": "origin_country",
    "latitude": "origin_latitude",
    "longitude": "origin_longitude",
}
SILVER_COLUMNS = (*FLIGHTS.columns, *AIRLINE_LABELS.values(), *ORIGIN_LABELS.values())


def join_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    return join_labels(flights, broadcast_if_small(airlines), "airline", AIRLINE_LABELS)


def join_origin(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return join_labels(
        flights, broadcast_if_small(airports), "origin_airport", ORIGIN_LABELS
    )


def enrich_flights(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Left join carrier and origin labels: one row per lookup match, or nulls if unmatched."""
    return join_origin(join_airline(flights, airlines), airports)


def build_silver(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    required: Sequence[str] = MANDATORY_COLUMNS,
) -> DataFrame:
    """Deduplicate and enrich bronze flights, dropping rows missing any ``required`` value.

    Requiring all ``SILVER_COLUMNS`` drops nearly every cancelled or on-time flight, since those
    have no delay causes. Deduplicating each input gives the same result as deduplicating after the
    join, but avoids fan-out from a republished lookup and keeps label columns out of the shuffle.
    """
    enriched = enrich_flights(
        flights.distinct(), airlines.distinct(), airports.distinct()
    )
    return drop_incomplete(enriched, required)


def with_cancelled_flag(silver: DataFrame) -> DataFrame:
    """Convert ``cancelled`` from 1/0 to boolean; others become null and count only in the total."""
    flag = F.col("cancelled")
    return silver.withColumn("cancelled", F.when(flag.isin(0, 1), flag == 1))


def _kpis_by(
    silver: DataFrame, keys: Sequence[str], kpi_names: Sequence[str]
) -> DataFrame:
    return totals_by(with_cancelled_flag(silver), *keys).select(*keys, *kpis(kpi_names))


def airline_performance(silver: DataFrame) -> DataFrame:
    return _kpis_by(silver, ["airline", "airline_name"], AIRLINE_KPIS)


def airport_delay_summary(silver: DataFrame) -> DataFrame:
    keys = ["origin_airport", "origin_airport_name", "origin_city", "origin_state"]
    return _kpis_by(silver, keys, AIRPORT_KPIS)


def delay_by_month_weekday(silver: DataFrame) -> DataFrame:
    return _kpis_by(silver, ["month", "day_of_week"], CALENDAR_KPIS)


GOLD_PLANS = {
    gold.AIRLINE_PERFORMANCE: airline_performance,
    gold.AIRPORT_DELAY_SUMMARY: airport_delay_summary,
    gold.DELAY_BY_MONTH_WEEKDAY: delay_by_month_weekday,
}
