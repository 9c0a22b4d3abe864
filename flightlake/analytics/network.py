"""Graph analytics on the airport network: PageRank, shortest paths and reachability."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials
from flightlake.functions.dates import clock_minutes
from flightlake.functions.text import POSSIBLE_AIRPORT_CODES
from flightlake.operators.columns import evaluate_once, explode_rows
from flightlake.operators.counts import group_count
from flightlake.operators.linear import VariableIndex, solve
from flightlake.plans.measures import filter_operated
from flightlake.schemas import ROUTE
from flightlake.sources.workspace import truncate_lineage, materialize

CONNECTION_MINUTES = 45


def _drop_self_loops(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("origin_airport") != F.col("destination_airport"))


def airport_network_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by the number of operated flights.

    The scores are proportional to the solution of x = 1 + damping * inflow(x),
    which also handles dangling nodes (airports with no departures).
    """
    routes = truncate_lineage(
        group_count(_drop_self_loops(filter_operated(flights)), ROUTE, "flights")
    )
    flight_count, zero = F.col("flights"), F.lit(0)
    endpoints = [
        {
            "airport": F.col("origin_airport"),
            "departures": flight_count,
            "arrivals": zero,
        },
        {
            "airport": F.col("destination_airport"),
            "departures": zero,
            "arrivals": flight_count,
        },
    ]
    movements = explode_rows(routes, [], endpoints)
    airport_index = VariableIndex(movements.select("airport"), POSSIBLE_AIRPORT_CODES)
    departures = np.maximum(
        airport_index.sums(routes, "origin_airport", flight_count), 1
    )

    def compute_inflow(scores: np.ndarray) -> np.ndarray:
        contributions = airport_index.attach(
            routes, "origin_airport", "per_flight", scores / departures
        )
        return airport_index.sums(
            contributions, "destination_airport", flight_count * F.col("per_flight")
        )

    scores = solve(
        lambda x: x - damping * compute_inflow(x), np.ones(len(airport_index))
    )
    traffic = movements.groupBy("airport").agg(*sum_partials("departures", "arrivals"))
    return airport_index.attach(traffic, "airport", "score", scores / scores.sum())


def _find_shortest_paths(
    initial_paths: DataFrame,
    extend_paths: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Extend paths one leg at a time until ``minutes`` converges for every key (Bellman-Ford).

    Returns the minimum ``minutes`` per key, the fewest ``legs`` that achieve it, and the
    ``fewest_legs`` of any path. Only paths that improved in one iteration are extended in the next.
    Each iteration is materialized, so Spark knows its size and broadcasts it if it is small enough.
    """
    one = F.lit(1)
    direct_paths = initial_paths.groupBy(*keys).agg(F.min("minutes").alias("minutes"))
    best_paths = materialize(
        direct_paths.withColumns({"legs": one, "fewest_legs": one})
    )
    min_aggs = [
        F.min(name).alias(name) for name in ("minutes", "legs", "fewest_legs", "longer")
    ]
    is_improved = F.col("minutes").isNull() | (F.col("longer") < F.col("minutes"))
    num_legs = 1
    while not (frontier := best_paths.filter(F.col("legs") == num_legs)).isEmpty():
        num_legs += 1
        candidates = extend_paths(frontier).select(
            *keys, F.col("minutes").alias("longer")
        )
        best_paths = materialize(
            best_paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*min_aggs)
            .select(
                *keys,
                F.least("minutes", "longer").alias("minutes"),
                F.when(is_improved, num_legs).otherwise(F.col("legs")).alias("legs"),
                F.coalesce("fewest_legs", F.lit(num_legs)).alias("fewest_legs"),
            )
        )
    return best_paths


def fastest_itineraries(flights: DataFrame) -> DataFrame:
    """Find the shortest scheduled travel time, including layovers, per connected airport pair."""
    valid_flights = _drop_self_loops(filter_operated(flights)).filter(
        F.col("scheduled_time") > 0
    )
    routes = materialize(
        valid_flights.groupBy(*ROUTE).agg(
            F.min("scheduled_time").cast("long").alias("minutes")
        )
    )
    next_legs = routes.toDF("via", "destination_airport", "leg_minutes")

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended = paths.withColumnRenamed("destination_airport", "via").join(
            next_legs, "via"
        )
        minutes = F.col("minutes") + CONNECTION_MINUTES + F.col("leg_minutes")
        return _drop_self_loops(extended).select(*ROUTE, minutes.alias("minutes"))

    return _find_shortest_paths(routes, extend_paths, ROUTE).select(
        *ROUTE, F.col("minutes").alias("travel_minutes"), "legs"
    )


def find_busiest_origin(flights: DataFrame) -> str | None:
    origin_counts = group_count(flights, ["origin_airport"])
    busiest = origin_counts.orderBy(F.desc("row_count"), "origin_airport").first()
    return busiest and busiest.origin_airport


def same_day_reachability(flights: DataFrame, hub: str | None = None) -> DataFrame:
    """Find the earliest possible arrival from ``hub`` for each airport and day.

    Uses actual times, in minutes since midnight. The hub defaults to the busiest origin.
    When several flights depart on a route in the same minute, only the fastest is considered.
    """
    hub = F.lit(hub or find_busiest_origin(flights))
    actual_departure = clock_minutes(F.col("scheduled_departure")) + F.col(
        "departure_delay"
    )
    is_completed = (F.col("elapsed_time") > 0) & ~F.col("diverted").eqNullSafe(True)
    timetable = materialize(
        filter_operated(flights, "flight_date")
        .filter(is_completed & (F.col("destination_airport") != hub))
        .transform(evaluate_once, "leaves", actual_departure)
        .filter(F.col("leaves").isNotNull())
        .groupBy("flight_date", *ROUTE, "leaves")
        .agg(F.min("elapsed_time").alias("elapsed"))
        .select(
            "flight_date",
            F.col("origin_airport").alias("via"),
            F.col("destination_airport").alias("airport"),
            "leaves",
            (F.col("leaves") + F.col("elapsed")).alias("minutes"),
        )
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        ready_time = (F.col("minutes") + CONNECTION_MINUTES).alias("ready")
        layovers = paths.select(
            "flight_date", F.col("airport").alias("via"), ready_time
        )
        next_legs = timetable.join(layovers, ["flight_date", "via"])
        return next_legs.filter(F.col("leaves") >= F.col("ready"))

    keys = ["flight_date", "airport"]
    return _find_shortest_paths(
        timetable.filter(F.col("via") == hub), extend_paths, keys
    ).select(*keys, F.col("minutes").alias("earliest_arrival_min"), "fewest_legs")
