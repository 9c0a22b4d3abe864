"""Batch pipeline queries: the raw, cleaned and gold layers, and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.aggregates import total
from flightlake.jobs import incremental, marts
from flightlake.jobs.batch import BatchJob
from flightlake.jobs.gold_runs import GoldRuns
from flightlake.jobs.readmission import reprocess_quarantined_flights
from flightlake.operators.columns import decimals_to_double
from flightlake.operators.counts import row_counts, union_with_label, union_all
from flightlake.plans import gold, reports
from flightlake.queries._tables import (
    airlines,
    airports,
    flights,
    raw_airlines,
    raw_airports,
    raw_flights,
)
from flightlake.schemas import DATASETS, FLIGHTS
from flightlake.sources.catalog import run_sql_queries
from flightlake.sources.inputs import DataFolder
from flightlake.sources.tables import Lake


def batch_elt_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job from the CSV sources and list the nine tables it writes."""
    return BatchJob(Lake.scratch(spark)).run(DataFolder(spark, data_dir).csv_paths)


def batch_elt_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a batch job interrupted before the gold layer and return its gold airline table."""
    lake = Lake.scratch(spark)
    sources = DataFolder(spark, data_dir).csv_paths
    interrupted_job = BatchJob(lake, run_id="refresh")
    interrupted_job.load_raw(sources)
    interrupted_job.build_cleaned(*interrupted_job.stored("raw"))
    BatchJob(lake, run_id="refresh").run(sources)
    return decimals_to_double(lake.read("gold", gold.AIRLINE_PERFORMANCE))


def load_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV sources into the raw layer by column position and return the raw flights."""
    lake = Lake.scratch(spark)
    BatchJob(lake).load_raw(DataFolder(spark, data_dir).csv_paths)
    return lake.read("raw", FLIGHTS.name)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed, filtered flights."""
    return BatchJob(Lake.scratch(spark)).clean_flights(raw_flights(spark, data_dir))


def clean_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the carrier lookup table, deduplicated by code."""
    return BatchJob(Lake.scratch(spark)).clean_airlines(raw_airlines(spark, data_dir))


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the airport lookup table, deduplicated by code."""
    return BatchJob(Lake.scratch(spark)).clean_airports(raw_airports(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer and count each table's rows before and after cleaning."""
    lake = Lake.scratch(spark)
    folder = DataFolder(spark, data_dir)
    raw = {f"raw.{d.name}": folder.raw(d) for d in DATASETS}
    BatchJob(lake).build_cleaned(*raw.values())
    cleaned = {f"cleaned.{d.name}": lake.read("cleaned", d.name) for d in DATASETS}
    return row_counts(raw | cleaned)


def _store_gold(name: str, table: DataFrame) -> DataFrame:
    return decimals_to_double(
        BatchJob(Lake.scratch(table.sparkSession)).store_gold(name, table)
    )


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold KPIs per airline, sorted by delay descending."""
    table = gold.airline_performance(
        flights(spark, data_dir), airlines(spark, data_dir)
    )
    return reports.airlines_by_delay(_store_gold(gold.AIRLINE_PERFORMANCE, table))


def airport_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold KPIs per origin airport, sorted by delay descending."""
    table = gold.airport_delay_summary(
        flights(spark, data_dir), airports(spark, data_dir)
    )
    return reports.airports_by_delay(_store_gold(gold.AIRPORT_DELAY_SUMMARY, table))


def delay_by_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold KPIs per month and weekday, in calendar order."""
    table = gold.delay_by_month_weekday(flights(spark, data_dir))
    return reports.sort_by_month_weekday(
        _store_gold(gold.DELAY_BY_MONTH_WEEKDAY, table)
    )


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the highest mean arrival delay."""
    table = gold.airline_performance(
        flights(spark, data_dir), airlines(spark, data_dir)
    )
    return reports.top_airlines(table)


def most_punctual_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the highest on-time rate."""
    table = gold.airline_performance(
        flights(spark, data_dir), airlines(spark, data_dir)
    )
    return reports.most_punctual_airlines(table)


def airline_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed airlines, sorting those with no operated flights first."""
    table = gold.airline_performance(
        flights(spark, data_dir), airlines(spark, data_dir)
    )
    return reports.airline_delay_report(table)


def worst_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty origin airports with the highest mean departure delay."""
    table = gold.airport_delay_summary(
        flights(spark, data_dir), airports(spark, data_dir)
    )
    return reports.worst_airports(table)


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay and cancellation rate by month and weekday."""
    return reports.delay_heatmap(gold.delay_by_month_weekday(flights(spark, data_dir)))


def flight_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flights enriched with carrier, origin and destination details."""
    lookups = airlines(spark, data_dir), airports(spark, data_dir)
    return marts.store_fact_table(
        Lake.scratch(spark), flights(spark, data_dir), *lookups
    )


def backfill_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned flights, backfill March 2015 from CSV, and return monthly totals."""
    lake = Lake.scratch(spark)
    folder = DataFolder(spark, data_dir)
    BatchJob(lake).clean_flights(folder.raw(FLIGHTS))
    updated_flights = incremental.backfill_month(
        lake, folder.lines(FLIGHTS), year=2015, month=3
    )
    return incremental.monthly_summary(updated_flights)


def backfill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how backfilling March 2015 from CSV would change each airline's KPIs."""
    lines = DataFolder(spark, data_dir).lines(FLIGHTS)
    march = incremental.load_month(Lake.scratch(spark), lines, year=2015, month=3)
    return incremental.compute_backfill_impact(
        flights(spark, data_dir), march, year=2015, month=3
    )


def _run_batch_to_gold(spark: SparkSession, data_dir: str) -> BatchJob:
    job = BatchJob(Lake.scratch(spark))
    job.build_gold(
        flights(spark, data_dir), airlines(spark, data_dir), airports(spark, data_dir)
    )
    return job


def gold_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer and run the three consumer SQL queries against ``gold.*``."""
    results = run_sql_queries(
        _run_batch_to_gold(spark, data_dir).lake,
        reports.CONSUMER_SQL.values(),
        ["gold"],
    )
    combined = union_with_label(
        dict(zip(reports.CONSUMER_SQL, results, strict=True)), "question"
    )
    return decimals_to_double(combined).select(
        *(
            "question",
            "row_no",
            "airline_name",
            "airport_name",
            "city",
            "state",
            "month",
        ),
        *(
            "day_name",
            "total_departures",
            "avg_arrival_delay_min",
            "avg_departure_delay_min",
        ),
        *("on_time_rate_pct", "cancellation_rate_pct"),
    )


def gold_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize published gold after initial, interrupted and completed runs, then a rollback."""
    job = _run_batch_to_gold(spark, data_dir)
    runs, snapshots = GoldRuns(job.lake), []

    def record_snapshot(step: int) -> None:
        for name in gold.NAMES:
            table = job.lake.read("gold", name)
            count_column = next(
                column for column in table.columns if column.startswith("total_")
            )
            summary = table.agg(
                F.lit(step).alias("step_no"),
                F.lit(name).alias("table_name"),
                F.lit(runs.visible_run(name)).alias("visible_run"),
                F.count("*").alias("row_count"),
                total(count_column).alias("flight_total"),
                F.max("avg_arrival_delay_min")
                .cast("double")
                .alias("worst_arrival_delay_min"),
            )
            snapshots.append(summary)

    record_snapshot(1)
    job.load_raw(DataFolder(spark, data_dir).csv_paths)
    job.build_cleaned(*job.stored("raw"))
    cleaned = job.stored("cleaned")
    runs.write(
        runs.start(), gold.AIRLINE_PERFORMANCE, gold.airline_performance(*cleaned[:2])
    )
    record_snapshot(2)
    job.build_gold(*cleaned)
    record_snapshot(3)
    runs.restore(1)
    record_snapshot(4)
    return union_all(snapshots)


def readmit_rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reprocess flights with numeric airport codes, and return the gold airport table.

    Reprocessing runs twice to exercise idempotency.
    """
    lake = Lake.scratch(spark)
    folder = DataFolder(spark, data_dir)
    BatchJob(lake).build_cleaned(*map(folder.raw, DATASETS))
    reprocess_quarantined_flights(lake, folder.raw(FLIGHTS))
    return decimals_to_double(reprocess_quarantined_flights(lake, folder.raw(FLIGHTS)))
