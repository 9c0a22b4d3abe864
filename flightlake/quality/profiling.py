"""Data profiling of raw flights, before any cleaning or casting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import total
from flightlake.operators.counts import group_count
from flightlake.sources.workspace import create_local_df


def raw_risk_counts(raw_flights: DataFrame) -> DataFrame:
    """Count two known issues: cancelled flights with no arrival delay, and non-IATA origins."""
    origin = F.col("origin_airport")
    missing_delay = F.coalesce("arrival_delay", F.lit("")) == ""
    counts = raw_flights.agg(
        F.count_if((F.col("cancelled") == "1") & missing_delay).alias(
            "cancelled_missing_delay"
        ),
        F.count_if((F.length(origin) != 3) | origin.rlike("[0-9]")).alias(
            "non_iata_origin"
        ),
    )
    return counts.unpivot([], counts.columns, "risk", "row_count")


def reason_frequencies(raw_flights: DataFrame) -> DataFrame:
    """Count rows per cancellation reason, most frequent first. Null and '' count separately."""
    reason_counts = group_count(raw_flights, ["cancellation_reason"])
    return reason_counts.orderBy(F.desc("row_count"), "cancellation_reason")


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, maximum length and mode.

    All columns are counted in a single scan, with partial aggregation before the shuffle.
    """
    values = raw_df.unpivot([], raw_df.columns, "column_name", "value")
    counts = group_count(values, ["column_name", "value"], "rows")
    # Ensure every column appears in the profile, even when the table is empty.
    zero_counts = create_local_df(
        raw_df.sparkSession,
        [(name, None, 0) for name in raw_df.columns],
        counts.schema.toDDL(),
    )
    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(F.trim(value) != "", F.struct((-row_count).alias("rank"), value))
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            total(F.when(value.isNull(), row_count)).alias("null_count"),
            total(F.when(F.trim(value) == "", row_count)).alias("blank_count"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
        )
    )
