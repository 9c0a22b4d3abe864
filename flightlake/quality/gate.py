"""Quality gate applying contract thresholds per month, so a failing month does not block others."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import rate_pct
from flightlake.operators.filters import all_of
from flightlake.operators.joins import broadcast_if_small, null_safe_join
from flightlake.plans.cleaning import type_flights
from flightlake.quality import contract
from flightlake.quality.rejects import reject_reason

MONTH_KEY = ["year", "month"]


def check_monthly_quality(
    raw_flights: DataFrame,
    thresholds: Mapping[str, contract.Threshold] = contract.THRESHOLDS,
) -> DataFrame:
    """Compute quality metrics per year and month of raw flights, and flag whether all pass."""
    limits = contract.THRESHOLDS | dict(thresholds)
    flagged_flights = raw_flights.withColumns(
        {"kept": reject_reason().isNull(), "invalid_code": contract.has_invalid_code()}
    )
    is_valid = F.col("kept")
    metrics = {
        "rejection_rate_pct": rate_pct(F.col("invalid_code")),
        "flight_date_completeness_pct": contract.date_completeness(is_valid),
        "departure_delay_completeness_pct": contract.delay_completeness(is_valid),
    }
    monthly = (
        type_flights(flagged_flights)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid).alias("cleaned_rows"),
            *(value.alias(name) for name, value in metrics.items()),
        )
    )
    return monthly.withColumn(
        "published", all_of(limits[n].is_met(F.col(n)) for n in metrics)
    )


def split_by_quality(
    flights: DataFrame, gate_results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split cleaned flights into those from months that passed the gate and all others."""
    passed_months = broadcast_if_small(
        gate_results.filter("published").select(*MONTH_KEY)
    )
    return (
        null_safe_join(flights, passed_months, MONTH_KEY, "left_semi"),
        null_safe_join(flights, passed_months, MONTH_KEY, "left_anti"),
    )
