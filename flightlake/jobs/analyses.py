"""Run named analyses on the cleaned layer and write their results."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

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
from flightlake.models import clusters
from flightlake.quality import consistency, drift
from flightlake.session import run_concurrently
from flightlake.sources.tables import Lake

LAYER = "marts"

# Maps each analysis to the cleaned lookup tables it takes after the flights argument.
LOOKUPS = {
    breakdowns.route_performance: ["airports"],
    breakdowns.airport_arrival_summary: ["airports"],
    breakdowns.state_delay_rollup: ["airports"],
    breakdowns.seasonal_kpis: [],
    breakdowns.hourly_departure_profile: [],
    breakdowns.delay_cause_breakdown: [],
    breakdowns.cancellation_reason_breakdown: [],
    trends.daily_delay_trend: [],
    trends.monthly_airline_ranking: [],
    trends.chronically_late_flights: [],
    trends.airport_disruption_spells: [],
    distributions.airline_delay_percentiles: [],
    distributions.airport_delay_percentiles: [],
    distributions.aircraft_sketches: [],
    distributions.flight_sample: [],
    comparisons.worst_routes_per_airline: [],
    comparisons.route_adjusted_airline_delay: [],
    comparisons.airline_airport_effects: [],
    rotations.aircraft_turnarounds: [],
    rotations.knock_on_delay_chains: [],
    rebooking.rebook_cancelled_flights: [],
    variance.delay_variance_by_factor: [],
    hubs.departure_congestion: [],
    hubs.missed_connection_risk: [],
    network.airport_network_rank: [],
    network.fastest_itineraries: [],
    network.same_day_reachability: [],
    clusters.airport_delay_clusters: [],
    consistency.consistency_checks: [],
    consistency.duplicate_flight_report: [],
    consistency.unmatched_codes: ["airlines", "airports"],
    drift.monthly_delay_drift: [],
}
ANALYSES = {analysis.__name__: analysis for analysis in LOOKUPS}


def store_analyses(lake: Lake, names: Iterable[str]) -> list[DataFrame]:
    """Run the named ``ANALYSES``, overwrite each ``marts.<name>`` and return the written tables."""

    def run_analysis(name: str) -> DataFrame:
        analysis = ANALYSES[name]
        input_dfs = [
            lake.read("cleaned", table) for table in ["flights", *LOOKUPS[analysis]]
        ]
        return lake.table(LAYER, name).replace(analysis(*input_dfs))

    return run_concurrently(
        lake.spark, [partial(run_analysis, name) for name in dict.fromkeys(names)]
    )
