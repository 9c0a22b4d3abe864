"""Infer IATA codes for the five-digit airport codes that cause cleaning to reject flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.counts import group_count
from flightlake.operators.joins import broadcast_if_small
from flightlake.plans.cleaning import clean_flights, type_flights
from flightlake.schemas import ROUTE
from flightlake.sources.workspace import materialize

SERVICE_KEY = ["airline", "flight_number", "scheduled_departure"]


def recover_numeric_airport_codes(raw_flights: DataFrame) -> DataFrame:
    """Suggest an IATA code for each numeric code by plurality vote of the services that use it.

    A service flies the same route from day to day, so each (service, endpoint) pair with a numeric
    code votes once for every IATA code it has on other days. Only those services' flights are
    shuffled. Each pair's IATA codes (at most 26^3) are collected into one array, and the joined
    rows are rebalanced before the explode to avoid skew from placeholder services.
    """

    def unpivot_endpoints(flights: DataFrame, code_column: str) -> DataFrame:
        return flights.unpivot(SERVICE_KEY, list(ROUTE), "end", code_column)

    numeric_codes = (
        unpivot_endpoints(type_flights(raw_flights), "numeric_code")
        .withColumn("numeric_code", F.trim("numeric_code"))
        .filter(F.col("numeric_code").rlike(r"\A[0-9]{5}\z"))
    )
    usage = materialize(
        group_count(numeric_codes, ["numeric_code", *SERVICE_KEY, "end"], "uses")
    )
    join_keys = [*SERVICE_KEY, "end"]
    known_codes = (
        unpivot_endpoints(clean_flights(raw_flights), "iata_code")
        .join(
            broadcast_if_small(usage.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(F.collect_set("iata_code").alias("iata_codes"))
    )
    candidates = usage.join(materialize(known_codes), join_keys).hint("rebalance")
    votes = candidates.select(
        "numeric_code", F.explode("iata_codes").alias("iata_code")
    )
    vote_counts = group_count(votes, ["numeric_code", "iata_code"], "votes")
    best_matches = vote_counts.groupBy("numeric_code").agg(
        F.min_by("iata_code", F.struct(-F.col("votes"), "iata_code")).alias(
            "iata_code"
        ),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )
    code_totals = usage.groupBy("numeric_code").agg(F.sum("uses").alias("uses"))
    return code_totals.join(best_matches, "numeric_code", "left").fillna(
        0, ["votes", "total_votes"]
    )
