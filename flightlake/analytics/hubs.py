"""Airport congestion and missed connection risk, computed without self-joining flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials, sum_and_count
from flightlake.functions.dates import MINUTES_PER_DAY
from flightlake.operators.columns import explode_rows
from flightlake.operators.pairs import count_pairs_in_range
from flightlake.operators.sequences import with_rolling_sum
from flightlake.plans.cleaning import with_scheduled_minute
from flightlake.plans.measures import is_cancelled, is_operated, mean_of

NEARBY_MINUTES = 30
MINUTES_PER_BLOCK = 7 * MINUTES_PER_DAY

# Scheduled layover range for a connection, and the minimum actual layover needed to make it.
SHORTEST_PLANNED_GAP = 45
LONGEST_PLANNED_GAP = 180
MIN_ACTUAL_CONNECTION_MINUTES = 30


def departure_congestion(flights: DataFrame) -> DataFrame:
    """Compute mean taxi time and departure delay by airport and congestion level.

    Congestion is the number of other departures scheduled within ``NEARBY_MINUTES``. Flights are
    pre-aggregated per minute and partitioned by week, which limits a window partition to about
    10,000 rows even at the busiest hub.
    """
    minute_totals = (
        with_scheduled_minute(flights)
        .groupBy("origin_airport", "due")
        .agg(
            F.count("*").alias("flights"),
            *sum_and_count("taxi_out", is_operated()),
            *sum_and_count("departure_delay", is_operated()),
        )
    )
    keys = ["origin_airport", "nearby_departures"]
    rolling_counts = with_rolling_sum(
        minute_totals,
        ["origin_airport"],
        "due",
        "flights",
        "nearby",
        NEARBY_MINUTES,
        MINUTES_PER_BLOCK,
    )
    return (
        rolling_counts.withColumn("nearby_departures", F.col("nearby") - 1)
        .groupBy(*keys)
        .agg(*sum_partials(*minute_totals.columns[2:]))
        .select(
            *keys,
            "flights",
            mean_of("taxi_out").alias("avg_taxi_out_min"),
            mean_of("departure_delay").alias("avg_departure_delay_min"),
        )
    )


def missed_connection_risk(flights: DataFrame) -> DataFrame:
    """Count scheduled and missed connections per airport and airline.

    A connection is missed if either flight is cancelled, the inbound flight is diverted, or delays
    reduce the layover below the minimum connection time.
    """
    scheduled = with_scheduled_minute(flights).fillna(
        {
            "departure_delay": 0,
            "arrival_delay": 0,
            "cancelled": False,
            "diverted": False,
        }
    )
    scheduled_arrival = F.col("due") + F.col("scheduled_time")
    ready_time = (
        scheduled_arrival + F.col("arrival_delay") + MIN_ACTUAL_CONNECTION_MINUTES
    )
    inbound = {
        "is_event": F.lit(False),
        "airport": F.col("destination_airport"),
        "time": F.when(
            F.col("scheduled_time") > 0, scheduled_arrival + SHORTEST_PLANNED_GAP
        ),
        "level": F.when(~is_cancelled() & ~F.col("diverted"), ready_time),
    }
    outbound = {
        "is_event": F.lit(True),
        "airport": F.col("origin_airport"),
        "time": F.col("due"),
        "level": F.when(~is_cancelled(), F.col("due") + F.col("departure_delay")),
    }
    movements = explode_rows(scheduled, ["airline"], [inbound, outbound]).filter(
        F.col("time").isNotNull()
    )
    keys = ["airport", "airline"]
    range_width = LONGEST_PLANNED_GAP - SHORTEST_PLANNED_GAP + 1
    missed_count = F.col("pairs") - F.col("reached")
    return count_pairs_in_range(movements, keys, range_width).select(
        *keys,
        F.col("pairs").alias("connections"),
        missed_count.alias("missed_connections"),
        (missed_count * 100.0 / F.col("pairs")).alias("missed_pct"),
    )
