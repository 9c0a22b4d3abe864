"""Airline comparisons adjusted for differences in route and airport mix."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.aggregates import total
from flightlake.functions.numbers import rounded_ratio
from flightlake.functions.text import POSSIBLE_AIRPORT_CODES
from flightlake.operators.linear import VariableIndex, solve
from flightlake.operators.ranking import top_per_group
from flightlake.plans.measures import filter_operated
from flightlake.schemas import ROUTE
from flightlake.sources.workspace import truncate_lineage


def _aggregate_delays(flights: DataFrame, delay_col: str, *keys: str) -> DataFrame:
    return (
        filter_operated(flights, delay_col)
        .groupBy(*keys)
        .agg(F.count("*").alias("flights"), F.sum(delay_col).alias("minutes"))
    )


def worst_routes_per_airline(
    flights: DataFrame, k: int = 5, min_flights: int = 10
) -> DataFrame:
    """Return each airline's ``k`` routes with the highest mean arrival delay."""
    routes = (
        _aggregate_delays(flights, "arrival_delay", "airline", *ROUTE)
        .filter(F.col("flights") >= min_flights)
        .withColumn("avg_arrival_delay_min", rounded_ratio("minutes", "flights"))
    )
    order_by = [F.desc("avg_arrival_delay_min"), *map(F.asc, ROUTE)]
    return top_per_group(routes, ["airline"], order_by, k, "route_rank").select(
        "airline", "route_rank", *ROUTE, "flights", "avg_arrival_delay_min"
    )


def route_adjusted_airline_delay(flights: DataFrame) -> DataFrame:
    """Compare each airline's mean arrival delay with competitors on the same routes and months.

    Competitor totals are the market totals minus the airline's own, which avoids a self-join.
    """
    market_keys = [*ROUTE, "year", "month"]
    dated_flights = flights.filter(F.col("flight_date").isNotNull())
    own_flights = F.col("flights")
    own_minutes = F.col("minutes")
    market_window = Window.partitionBy(*market_keys)
    competitor_delay = F.try_divide(
        F.sum(own_minutes).over(market_window) - own_minutes,
        F.sum(own_flights).over(market_window) - own_flights,
    )
    totals = _aggregate_delays(
        dated_flights, "arrival_delay", *market_keys, "airline"
    ).withColumn("rival", competitor_delay)
    has_competitors = F.col("rival").isNotNull()
    compared_count = total(F.when(has_competitors, own_flights))
    return totals.groupBy("airline").agg(
        F.sum(own_flights).alias("flights"),
        compared_count.alias("compared_flights"),
        F.try_divide(F.sum(F.when(has_competitors, own_minutes)), compared_count).alias(
            "own_delay_min"
        ),
        F.try_divide(F.sum(F.col("rival") * own_flights), compared_count).alias(
            "rival_delay_min"
        ),
    )


def airline_airport_effects(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Decompose departure delay into airline and airport effects using ridge regression.

    ``adjusted_delay_min`` is the overall mean plus the effect; ``penalty`` shrinks the effects of
    infrequent codes towards zero. Airline effects have a closed form given the airport effects,
    so the linear system covers only airports: at most 26**3 unknowns, one per code.
    """
    origin_col = "origin_airport"
    totals = truncate_lineage(
        _aggregate_delays(flights, "departure_delay", "airline", origin_col)
    )
    airport_index = VariableIndex(totals.select(origin_col), POSSIBLE_AIRPORT_CODES)
    weight = F.col("flights")
    minutes = F.col("minutes")
    effect = F.col("effect")
    counts, delays = (
        airport_index.sums(totals, origin_col, value) for value in (weight, minutes)
    )
    mean = float(delays.sum() / max(counts.sum(), 1))
    centered_delay = minutes - mean * weight

    def sum_airline_effects(df: DataFrame, delay: Column) -> np.ndarray:
        """Fit airline effects to ``delay`` and return their flight-weighted sum per airport."""
        airline_window = Window.partitionBy("airline")
        airline_effect = F.sum(delay).over(airline_window) / (
            F.sum(weight).over(airline_window) + penalty
        )
        return airport_index.sums(
            df.withColumn("effect", airline_effect), origin_col, weight * effect
        )

    def matvec(x: np.ndarray) -> np.ndarray:
        df = airport_index.attach(totals, origin_col, "effect", x)
        return x - sum_airline_effects(df, weight * effect) / (counts + penalty)

    rhs = (delays - mean * counts - sum_airline_effects(totals, centered_delay)) / (
        counts + penalty
    )
    airport_effects = solve(matvec, rhs)
    fitted = airport_index.attach(totals, origin_col, "effect", airport_effects)

    def summarize_factor(name: str, code_col: str, effect_expr: Column) -> DataFrame:
        return fitted.groupBy(
            F.lit(name).alias("factor"), F.col(code_col).alias("code")
        ).agg(
            F.sum(weight).alias("flights"),
            (F.sum(minutes) / F.sum(weight)).alias("raw_delay_min"),
            effect_expr.alias("effect"),
        )

    residual_sum = F.sum(centered_delay - weight * effect)
    airline_effects = summarize_factor(
        "airline", "airline", residual_sum / (F.sum(weight) + penalty)
    )
    # Only the penalty determines the offset between the two factors, and with many flights it is
    # lost to floating-point error. Recover it by equalizing their sums, which match at the optimum.
    airline_count, airline_sum = airline_effects.agg(
        F.count("*"), total(effect)
    ).first()
    offset = float(airport_effects.sum() - airline_sum) / max(
        airline_count + len(airport_index), 1
    )
    corrected_effect = effect + F.when(F.col("factor") == "airline", offset).otherwise(
        -offset
    )
    all_effects = airline_effects.unionByName(
        summarize_factor("airport", origin_col, F.first(effect))
    )
    return all_effects.withColumn("adjusted_delay_min", mean + corrected_effect).drop(
        "effect"
    )
