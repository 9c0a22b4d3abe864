"""Source data audits: pre-load CSV validation and cross-source reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.counts import union_all
from flightlake.operators.filters import drop_incomplete
from flightlake.operators.shares import aggregate_in_shards
from flightlake.schemas import FLIGHT_KEY, OUTCOME_COLUMNS, Dataset
from flightlake.sources import csv
from flightlake.sources.workspace import materialize


def csv_file_audit(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate each file's header and count its data lines by error type.

    Positional loading ignores headers, so reordered columns would silently load incorrectly.
    """
    is_header, error = csv.is_header(), F.col("fault")
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in dataset.field_names)
    checked = lines.withColumn("fault", F.when(~is_header, csv.line_error(dataset)))
    header_ok = (
        F.count_if(is_header & F.col("line_text").rlike(rf"\A{header_pattern}\z")) > 0
    )
    return checked.groupBy(F.lit(dataset.name).alias("dataset"), "file_name").agg(
        header_ok.alias("header_ok"),
        *(F.count_if(error == kind).alias(f"{kind}_lines") for kind in csv.LINE_ERRORS),
        F.count_if(~is_header & error.isNull()).alias("loadable_lines"),
    )


def reconcile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each cleaned source's flights per month, along with shared and conflicting flights.

    A flight is shared if it appears in more than one source, and conflicting if one of those
    reports an outcome (delays and cancellation flag) that another does not. The comparison is
    null-safe. Sources are unioned and grouped, so duplicates cannot cause join fan-out.
    """
    reports = union_all(
        drop_incomplete(flights, FLIGHT_KEY).select(
            *FLIGHT_KEY, *OUTCOME_COLUMNS, F.lit(1 << bit).alias("sources")
        )
        for bit, flights in enumerate(sources.values())
    )
    flights = aggregate_in_shards(materialize(reports), FLIGHT_KEY, _compare_reports)
    is_shared = F.bit_count("sources") > 1
    month_key = [
        F.year("flight_date").alias("year"),
        F.month("flight_date").alias("month"),
    ]
    return flights.groupBy(*month_key).agg(
        F.count("*").alias("flights"),
        *(
            F.sum(F.bit_get("sources", F.lit(n))).alias(f"in_{s}")
            for n, s in enumerate(sources)
        ),
        F.count_if(is_shared).alias("shared_flights"),
        F.count_if(is_shared & F.col("differs")).alias("conflicting_flights"),
    )


def _compare_reports(reports: DataFrame) -> DataFrame:
    """Return each flight's ``sources`` bitmask and a ``differs`` flag for conflicting outcomes."""
    outcomes = reports.groupBy(*FLIGHT_KEY, *OUTCOME_COLUMNS).agg(
        F.bit_or("sources").alias("sources")
    )
    return outcomes.groupBy(*FLIGHT_KEY).agg(
        F.bit_or("sources").alias("sources"),
        (F.bit_and("sources") != F.bit_or("sources")).alias("differs"),
    )
