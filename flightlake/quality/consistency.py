"""Check cleaned flights for consistency, referential integrity and batch/streaming differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import conditional_avg
from flightlake.operators.columns import explode_rows
from flightlake.operators.counts import group_count, select_from_distinct
from flightlake.operators.filters import drop_incomplete
from flightlake.operators.joins import broadcast_if_small
from flightlake.plans.cleaning import CLEANED_COLUMNS, clean_flights
from flightlake.plans.measures import is_cancelled, is_operated
from flightlake.schemas import DELAY_CAUSES, FLIGHT_KEY, FLIGHTS
from flightlake.sources.messages import to_bronze_types
from flightlake.sources.workspace import materialize


def _sum_as_long(*cols: str) -> Column:
    return sum((F.col(name) for name in cols[1:]), F.col(cols[0]).cast("long"))


def _rules() -> dict[str, Column]:
    """Return a predicate per rule: true on pass, false on fail, null if it cannot be evaluated."""
    return {
        "weekday": F.col("day_of_week") == F.weekday("flight_date") + 1,
        "elapsed": F.col("elapsed_time")
        == _sum_as_long("taxi_out", "air_time", "taxi_in"),
        "arrival": _sum_as_long("arrival_delay", "scheduled_time")
        == _sum_as_long("departure_delay", "elapsed_time"),
        "causes": F.col("arrival_delay") == _sum_as_long(*DELAY_CAUSES),
        "reason": F.col("cancellation_reason").isNotNull() == is_cancelled(),
    }


def consistency_checks(flights: DataFrame) -> DataFrame:
    """Count the checked and failed rows for each airline and rule."""
    rules = _rules()
    results_df = flights.select(
        "airline", *(rule.alias(name) for name, rule in rules.items())
    )
    counts_df = results_df.groupBy("airline").agg(
        *(F.count(name).alias(f"{name}_checked") for name in rules),
        *(F.count_if(~F.col(name)).alias(f"{name}_failed") for name in rules),
    )
    rows = [
        {
            "rule_name": F.lit(name),
            "checked_rows": F.col(f"{name}_checked"),
            "failed_rows": F.col(f"{name}_failed"),
        }
        for name in rules
    ]
    return explode_rows(counts_df, ["airline"], rows)


def duplicate_flight_report(flights: DataFrame) -> DataFrame:
    """Report duplicate flight keys; more than one version means the records conflict.

    Duplicates are rare, so keys are counted first and full rows are shuffled only for duplicates.
    """
    flights = drop_incomplete(flights, FLIGHT_KEY)
    dup_keys = (
        group_count(flights, FLIGHT_KEY).filter("row_count > 1").select(*FLIGHT_KEY)
    )
    dups_df = flights.join(
        broadcast_if_small(materialize(dup_keys)), list(FLIGHT_KEY), "left_semi"
    )
    return (
        group_count(dups_df, CLEANED_COLUMNS, "copies")
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("copies").alias("reports"),
            F.count("*").alias("versions"),
            F.min("arrival_delay").alias("min_arrival_delay"),
            F.max("arrival_delay").alias("max_arrival_delay"),
        )
    )


def unmatched_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Report carrier and airport codes in ``flights`` that are missing from the cleaned lookups."""
    roles = {
        "airline": "airline",
        "origin": "origin_airport",
        "destination": "destination_airport",
    }
    codes_df = explode_rows(
        flights,
        ["flight_date"],
        (
            {"code_role": F.lit(role), "code": F.col(name)}
            for role, name in roles.items()
        ),
    )
    usage_df = codes_df.groupBy("code_role", "code").agg(
        F.count("*").alias("flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    lookup_df = airlines.select(
        "iata_code", F.lit(True).alias("is_airline")
    ).unionByName(airports.select("iata_code", F.lit(False).alias("is_airline")))
    same_type = (F.col("code_role") == "airline") == F.col("is_airline")
    return usage_df.join(
        lookup_df, same_type & (F.col("code") == F.col("iata_code")), "left_anti"
    )


def flow_reconciliation(raw_flights: DataFrame) -> DataFrame:
    """Compare per-airline metrics for the same raw flights under the batch and streaming rules.

    The batch pipeline keeps duplicates and drops invalid airport codes; the streaming pipeline
    does the opposite.
    """

    def summarize(
        flights: DataFrame, prefix: str, cancelled: Column, operated: Column
    ) -> DataFrame:
        return flights.groupBy(F.trim("airline").alias("airline")).agg(
            F.count("*").alias(f"{prefix}_flights"),
            F.count_if(cancelled).alias(f"{prefix}_cancelled"),
            conditional_avg("arrival_delay", operated).alias(
                f"{prefix}_arrival_delay_min"
            ),
        )

    bronze = to_bronze_types(raw_flights, FLIGHTS).fillna("")
    complete_df = drop_incomplete(bronze, ["year", "month", "day"])
    silver = select_from_distinct(
        complete_df, ["airline", "cancelled", "arrival_delay"]
    )
    flag = F.col("cancelled")
    batch_metrics = summarize(
        clean_flights(raw_flights), "batch", is_cancelled(), is_operated()
    )
    stream_metrics = summarize(silver, "stream", flag == 1, flag == 0)
    count_cols = [
        "batch_flights",
        "stream_flights",
        "batch_cancelled",
        "stream_cancelled",
    ]
    return (
        batch_metrics.join(stream_metrics, "airline", "full")
        .fillna(0, count_cols)
        .select(
            "airline",
            *count_cols,
            "batch_arrival_delay_min",
            "stream_arrival_delay_min",
        )
    )
