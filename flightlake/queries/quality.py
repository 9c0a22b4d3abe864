"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.jobs import marts
from flightlake.jobs.batch import BatchJob
from flightlake.operators.counts import union_all
from flightlake.plans import cleaning
from flightlake.quality import (
    consistency,
    contract,
    deliveries,
    drift,
    feeds,
    profiling,
    recovery,
    rejects,
)
from flightlake.queries._tables import (
    airlines,
    airports,
    flights,
    raw_airlines,
    raw_airports,
    raw_flights,
)
from flightlake.schemas import DATASETS, FLIGHT_KEY, FLIGHTS, OUTCOME_COLUMNS
from flightlake.sources.csv import HeaderReader
from flightlake.sources.inputs import DataFolder
from flightlake.sources.tables import Lake
from flightlake.sources.workspace import materialize
from flightlake.streaming.reports import flight_reports


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five data contract metrics against their thresholds."""
    counts = materialize(contract.count_by_airline(raw_flights(spark, data_dir)))
    active_airlines = counts.filter("flights > 0").selectExpr("airline AS iata_code")
    enriched = active_airlines.join(airlines(spark, data_dir), "iata_code", "left")
    return contract.contract_report(counts, counts, enriched)


def contract_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables and validate their columns, grain and numeric ranges."""
    lookups = airlines(spark, data_dir), airports(spark, data_dir)
    gold_tables = BatchJob(Lake.scratch(spark)).build_gold(
        flights(spark, data_dir), *lookups
    )
    return contract.contract_conformance(gold_tables)


def cleaned_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned flights and count those with a missing date or a malformed origin."""
    cleaned = BatchJob(Lake.scratch(spark)).clean_flights(raw_flights(spark, data_dir))
    return contract.sanity_checks(contract.count_flights(cleaned))


def monthly_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the months that meet the quality thresholds and return each month's result."""
    return marts.publish_passing_months(
        Lake.scratch(spark), raw_flights(spark, data_dir)
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations in the airline and airport lookup tables."""
    lookups = raw_airlines(spark, data_dir), raw_airports(spark, data_dir)
    return rejects.primary_key_violations(*lookups)


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw flights that cleaning drops, with the rejection reason."""
    return marts.quarantine_rejected_flights(
        Lake.scratch(spark), raw_flights(spark, data_dir)
    )


def cast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that would cause cast errors during strict cleaning."""
    return rejects.cast_error_report(
        raw_flights(spark, data_dir), raw_airports(spark, data_dir)
    )


def raw_risk_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw flights that are cancelled with no delay value, or have a numeric origin."""
    return profiling.raw_risk_counts(raw_flights(spark, data_dir))


def reason_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw flights by cancellation reason."""
    return profiling.reason_frequencies(raw_flights(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality and length for every raw flight column."""
    return profiling.column_profile(raw_flights(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV file's header check and its malformed lines."""
    folder = DataFolder(spark, data_dir)
    return union_all(deliveries.csv_file_audit(folder.lines(d), d) for d in DATASETS)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic."""
    topics = DataFolder(spark, data_dir).topics
    return union_all(feeds.offset_gaps(topics.read(d), d) for d in DATASETS)


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the partition skew of each topic."""
    topics = DataFolder(spark, data_dir).topics
    return union_all(feeds.partition_load(topics.read(d), d) for d in DATASETS)


def message_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys used in each topic, including those not in the schema."""
    topics = DataFolder(spark, data_dir).topics
    return union_all(feeds.field_usage(topics.read(d), d) for d in DATASETS)


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from scheduled departure to flight report, per airline."""
    return feeds.report_latency(DataFolder(spark, data_dir).topics.read(FLIGHTS))


def flight_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports that revised a flight's delays or cancellation status."""
    return feeds.flight_revisions(DataFolder(spark, data_dir).topics.read(FLIGHTS))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flights table, the CSV files and the topic by month."""
    folder = DataFolder(spark, data_dir)
    sources = {
        "table": flights(spark, data_dir),
        "csv": cleaning.clean_flights(
            HeaderReader(folder.lines(FLIGHTS), FLIGHTS).rows()
        ),
        "topic": flight_reports(
            folder.topics.read(FLIGHTS), FLIGHT_KEY + OUTCOME_COLUMNS
        ),
    }
    return deliveries.reconcile_sources(sources)


def monthly_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-over-month drift in each airline's arrival delays."""
    return drift.monthly_delay_drift(flights(spark, data_dir))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are referenced by flights but missing from the lookup tables."""
    lookups = airlines(spark, data_dir), airports(spark, data_dir)
    return consistency.unmatched_codes(flights(spark, data_dir), *lookups)


def duplicate_flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights that are reported more than once."""
    return consistency.duplicate_flight_report(flights(spark, data_dir))


def flight_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flights that fail cross-field consistency checks, per airline."""
    return consistency.consistency_checks(flights(spark, data_dir))


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the batch and topic pipeline rules, per airline."""
    return consistency.flow_reconciliation(raw_flights(spark, data_dir))


def recover_numeric_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely IATA code for each five-digit airport code."""
    return recovery.recover_numeric_airport_codes(raw_flights(spark, data_dir))
