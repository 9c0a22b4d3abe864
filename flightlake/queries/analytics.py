"""Analytical queries over the cleaned flights."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.analytics import (
    breakdowns,
    comparisons,
    distributions,
    hubs,
    network,
    rebooking,
    rotations,
    trends,
    variance,
)
from flightlake.jobs import marts
from flightlake.queries._tables import airports, flights
from flightlake.sources.tables import Lake


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per route, with origin and destination city names."""
    return breakdowns.route_performance(
        flights(spark, data_dir), airports(spark, data_dir)
    )


def airport_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays, diversions and taxi time per destination airport."""
    return breakdowns.airport_arrival_summary(
        flights(spark, data_dir), airports(spark, data_dir)
    )


def state_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up departure KPIs to city, state and national level."""
    return breakdowns.state_delay_rollup(
        flights(spark, data_dir), airports(spark, data_dir)
    )


def seasonal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per month, per weekday and overall."""
    return breakdowns.seasonal_kpis(flights(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departure delays by airport and hour of day."""
    return breakdowns.hourly_departure_profile(flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes by airline and cause."""
    return breakdowns.delay_cause_breakdown(flights(spark, data_dir))


def cancellation_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cancellations by month and reason."""
    return breakdowns.cancellation_reason_breakdown(flights(spark, data_dir))


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's daily arrival delay, with seven-day rolling metrics."""
    return trends.daily_delay_trend(flights(spark, data_dir))


def monthly_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by on-time rate within each month."""
    return trends.monthly_airline_ranking(flights(spark, data_dir))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that are late or cancelled on most days."""
    return trends.chronically_late_flights(flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days with widespread disruption at an airport."""
    return trends.airport_disruption_spells(flights(spark, data_dir))


def airline_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and upper-percentile arrival delays per airline."""
    return distributions.airline_delay_percentiles(flights(spark, data_dir))


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and upper-percentile departure delays per airport and month."""
    return distributions.airport_delay_percentiles(flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cardinality sketches per airport and month, then estimate distinct aircraft."""
    sketches = marts.store_aircraft_sketches(
        Lake.scratch(spark), flights(spark, data_dir)
    )
    return distributions.estimate_distinct_aircraft(sketches)


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 5% sample of flights, stratified by airline and month."""
    return distributions.flight_sample(flights(spark, data_dir))


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's five routes with the highest mean arrival delay."""
    return comparisons.worst_routes_per_airline(flights(spark, data_dir))


def route_adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's arrival delay with that of competitors on the same routes."""
    return comparisons.route_adjusted_airline_delay(flights(spark, data_dir))


def airline_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each airline and each airport on departure delay."""
    return comparisons.airline_airport_effects(flights(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled turnaround time and delay propagation rate per airport."""
    return rotations.aircraft_turnarounds(flights(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays back to the originating flight."""
    return rotations.knock_on_delay_chains(flights(spark, data_dir))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize taxi time and delay by the number of departures scheduled around the same time."""
    return hubs.departure_congestion(flights(spark, data_dir))


def missed_connection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airport and airline."""
    return hubs.missed_connection_risk(flights(spark, data_dir))


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by centrality in the flight network."""
    return network.airport_network_rank(flights(spark, data_dir))


def fastest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest scheduled travel time between each pair of airports."""
    return network.fastest_itineraries(flights(spark, data_dir))


def same_day_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest hub on each day."""
    return network.same_day_reachability(flights(spark, data_dir))


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled flight to the next operated flight on its route, with the wait time."""
    return rebooking.rebook_cancelled_flights(flights(spark, data_dir))


def delay_variance_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of delay variance that airline, airport, month and weekday each explain."""
    return variance.delay_variance_by_factor(flights(spark, data_dir))
