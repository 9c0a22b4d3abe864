"""Data quality audits of the CSV files, raw layer and topics, written to the ``reports`` layer."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from flightlake.operators.counts import row_counts, union_all
from flightlake.quality import (
    consistency,
    deliveries,
    feeds,
    profiling,
    recovery,
    rejects,
)
from flightlake.schemas import AIRPORTS, DATASETS, FLIGHTS
from flightlake.session import run_concurrently
from flightlake.sources import csv
from flightlake.sources.tables import Lake
from flightlake.sources.topics import Topics

LAYER = "reports"


def audit_files(
    sources: Mapping[str, str], lake: Lake, multiline: bool = False
) -> DataFrame:
    """Store and return each CSV file's header check and its counts of malformed lines."""
    lines = csv.read_sources(lake.spark, sources, multiline)
    audit_df = union_all(
        deliveries.csv_file_audit(lines[dataset], dataset) for dataset in DATASETS
    )
    return lake.table(LAYER, "csv_files").replace(audit_df)


def audit_raw_layer(lake: Lake) -> DataFrame:
    """Write profiling and cleaning reports for the raw tables. Return each report's row count."""
    flights, airports = (
        lake.read("raw", dataset.name) for dataset in (FLIGHTS, AIRPORTS)
    )
    reports = {
        "column_profile": profiling.column_profile(flights),
        "risk_evidence": profiling.raw_risk_counts(flights),
        "reason_frequencies": profiling.reason_frequencies(flights),
        "rejected_flights": rejects.rejected_flights(flights),
        "cast_errors": rejects.cast_error_report(flights, airports),
        "numeric_airport_codes": recovery.recover_numeric_airport_codes(flights),
        "flow_reconciliation": consistency.flow_reconciliation(flights),
    }
    return _store(reports, lake)


def audit_topics(
    topics: Topics, lake: Lake, consecutive_offsets: bool = True
) -> DataFrame:
    """Write topic completeness, skew and latency reports. Return each report's row count.

    Offset gaps indicate data loss only with ``consecutive_offsets``; compacted topics have gaps
    by design.
    """
    audits = [feeds.partition_load, feeds.field_usage]
    if consecutive_offsets:
        audits.append(feeds.offset_gaps)
    reports = {
        audit.__name__: union_all(
            audit(topics.read(dataset), dataset) for dataset in DATASETS
        )
        for audit in audits
    }
    for audit in (feeds.report_latency, feeds.flight_revisions):
        reports[audit.__name__] = audit(topics.read(FLIGHTS))
    return _store(reports, lake)


def _store(reports: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    tasks = [
        partial(lake.table(LAYER, name).replace, df) for name, df in reports.items()
    ]
    written_reports = zip(reports, run_concurrently(lake.spark, tasks), strict=True)
    return row_counts({f"{LAYER}.{name}": df for name, df in written_reports})
