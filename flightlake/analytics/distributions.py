"""Delay percentiles, approximate distinct aircraft counts and stratified samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.dates import month_start
from flightlake.operators.quantiles import percentiles
from flightlake.operators.sampling import number_duplicates, stratified_sample
from flightlake.plans.measures import filter_operated

PERCENTILES = {"p50_min": 50, "p90_min": 90, "p99_min": 99}

# 4,096 buckets per sketch give a standard error of about 1.6 percent.
SKETCH_BITS = 12

SAMPLE_COLUMNS = (
    "airline",
    "month",
    "flight_date",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "arrival_delay",
    "cancelled",
)


def airline_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum arrival delay per airline."""
    percentile_levels = PERCENTILES | {"max_min": 100}
    return percentiles(
        filter_operated(flights),
        ["airline"],
        "arrival_delay",
        percentile_levels,
        "flights",
    )


def airport_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 departure delay per airport and month.

    Delays are whole minutes, so an exact histogram is as compact as a quantile sketch.
    """
    keys = ["origin_airport", "month"]
    return percentiles(
        filter_operated(flights), keys, "departure_delay", PERCENTILES, "flights"
    )


def aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count departures and build a HyperLogLog sketch of tail numbers per airport and month."""
    return (
        filter_operated(flights, "flight_date", "tail_number")
        .groupBy("origin_airport", month_start("flight_date").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg("tail_number", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport, both monthly and overall (period 'all')."""
    monthly = sketches.withColumn("period", F.date_format("month", "yyyy-MM")).drop(
        "month"
    )
    overall = sketches.groupBy("origin_airport", F.lit("all").alias("period")).agg(
        F.sum("flights").alias("flights"), F.hll_union_agg("sketch").alias("sketch")
    )
    return monthly.unionByName(overall).select(
        "origin_airport",
        "period",
        "flights",
        F.hll_sketch_estimate("sketch").alias("aircraft"),
    )


def flight_sample(flights: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Return a weighted sample of one in ``one_in`` flights, stratified by airline and month.

    The sample is deterministic for a given input and seed, regardless of storage layout.
    """
    df = number_duplicates(flights.select(*SAMPLE_COLUMNS))
    df = df.select(*SAMPLE_COLUMNS, F.to_json(F.struct("*")).alias("identity"))
    return stratified_sample(df, ["airline", "month"], "identity", one_in, seed).drop(
        "identity"
    )
