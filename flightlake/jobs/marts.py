"""Data marts and other tables derived from raw or cleaned flights."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from flightlake.analytics.distributions import aircraft_sketches
from flightlake.plans.cleaning import clean_flights
from flightlake.plans.fact import flight_facts
from flightlake.quality import contract, gate, rejects
from flightlake.session import run_concurrently
from flightlake.sources.tables import Lake


def store_fact_table(
    lake: Lake, flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Overwrite ``marts.flight_facts``, partitioned by year and month, including null values."""
    facts = flight_facts(flights, airlines, airports)
    return lake.table("marts", "flight_facts").replace(facts, ["year", "month"])


def store_aircraft_sketches(lake: Lake, flights: DataFrame) -> DataFrame:
    """Overwrite ``marts.aircraft_sketches``, used to count aircraft over any set of months."""
    return lake.table("marts", "aircraft_sketches").replace(aircraft_sketches(flights))


def quarantine_rejected_flights(lake: Lake, raw_flights: DataFrame) -> DataFrame:
    """Overwrite ``quarantine.rejected_flights`` with the rows dropped during cleaning."""
    rejected = rejects.rejected_flights(raw_flights)
    return lake.table("quarantine", "rejected_flights").replace(rejected)


def publish_passing_months(
    lake: Lake,
    raw_flights: DataFrame,
    thresholds: Mapping[str, contract.Threshold] = contract.THRESHOLDS,
) -> DataFrame:
    """Validate each month and overwrite ``published.flights`` and ``quarantine.held_back_flights``.

    Returns the quality check results, which are written before anything is published.
    """
    results = gate.check_monthly_quality(raw_flights, thresholds)
    stored_results = lake.table("reports", "monthly_verdicts").replace(results)
    passed, failed = gate.split_by_quality(clean_flights(raw_flights), stored_results)
    write_tasks = [
        partial(lake.table("published", "flights").replace, passed),
        partial(lake.table("quarantine", "held_back_flights").replace, failed),
    ]
    run_concurrently(lake.spark, write_tasks)
    return stored_results
