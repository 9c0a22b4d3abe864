"""Flight KPI definitions shared by batch, streaming and incremental jobs.

Flights are first aggregated into totals that are additive across groups, batches and deliveries.
KPIs are derived from the totals in the final step, which avoids averaging averages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials, sum_and_count
from flightlake.functions.numbers import rounded_percent, rounded_ratio
from flightlake.operators.filters import drop_incomplete

# Minimum delay, in minutes, for a departure or arrival to count as late.
LATE_MINUTES = 15

TOTALS = (
    "total_flights",
    "cancelled_flights",
    "operated_flights",
    "on_time_flights",
    "arrival_delay_sum",
    "arrival_delay_count",
    "departure_delay_sum",
    "departure_delay_count",
)

AIRLINE_KPIS = (
    "total_flights",
    "cancelled_flights",
    "cancellation_rate_pct",
    "operated_flights",
    "avg_arrival_delay_min",
    "avg_departure_delay_min",
    "on_time_rate_pct",
)
AIRPORT_KPIS = (
    "total_departures",
    "avg_departure_delay_min",
    "avg_arrival_delay_min",
    "cancelled_flights",
    "cancellation_rate_pct",
)
CALENDAR_KPIS = (
    "total_flights",
    "avg_arrival_delay_min",
    "avg_departure_delay_min",
    "cancellation_rate_pct",
)


def is_cancelled() -> Column:
    return F.col("cancelled")


def is_operated() -> Column:
    """Match operated flights. A null ``cancelled`` flag is neither cancelled nor operated."""
    return ~F.col("cancelled")


def is_late(delay_col: str) -> Column:
    return F.col(delay_col) >= LATE_MINUTES


def is_disrupted() -> Column:
    return is_cancelled() | is_late("departure_delay")


def delay_bands(delay_col: str) -> dict[str, Column]:
    """Return predicates that assign every non-null delay to exactly one band."""
    minutes = F.col(delay_col)
    return {
        "on_time": minutes <= 0,
        "late_1_14": minutes.between(1, 14),
        "late_15_59": minutes.between(15, 59),
        "late_60_plus": minutes >= 60,
    }


def filter_cancelled(flights: DataFrame) -> DataFrame:
    return flights.filter(is_cancelled())


def filter_operated(flights: DataFrame, *required_cols: str) -> DataFrame:
    """Keep operated flights that have a value in each of ``required_cols``."""
    return drop_incomplete(flights.filter(is_operated()), required_cols)


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions for the columns in ``TOTALS``.

    Delays are aggregated for operated flights only. An operated flight with a null arrival delay
    counts as on time but is excluded from the mean.
    """
    operated = is_operated()
    on_time = operated & (F.coalesce("arrival_delay", F.lit(0)) <= 0)
    return [
        F.count("*").alias("total_flights"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
        F.count_if(operated).alias("operated_flights"),
        F.count_if(on_time).alias("on_time_flights"),
        *sum_and_count("arrival_delay", operated),
        *sum_and_count("departure_delay", operated),
    ]


def totals_by(flights: DataFrame, *keys: Column | str) -> DataFrame:
    return flights.groupBy(*keys).agg(*total_aggregates())


def merge_totals(partial_totals: DataFrame, *keys: Column | str) -> DataFrame:
    return partial_totals.groupBy(*keys).agg(*sum_partials(*TOTALS))


def mean_of(name: str) -> Column:
    """Return the rounded mean of a column aggregated with ``sum_and_count``."""
    return rounded_ratio(f"{name}_sum", f"{name}_count")


def kpis(names: Sequence[str]) -> list[Column]:
    """Derive the named KPIs from totals; names of total columns are selected unchanged."""
    derived = {
        "total_departures": F.col("total_flights"),
        "cancellation_rate_pct": rounded_percent("cancelled_flights", "total_flights"),
        "on_time_rate_pct": rounded_percent("on_time_flights", "operated_flights"),
        "avg_arrival_delay_min": mean_of("arrival_delay"),
        "avg_departure_delay_min": mean_of("departure_delay"),
    }
    return [
        derived[name].alias(name) if name in derived else F.col(name) for name in names
    ]
