"""Incremental loads and backfills from new CSV files, without a full refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import total
from flightlake.functions.numbers import parse_int
from flightlake.jobs.loading import load_delivery
from flightlake.operators.columns import explode_rows
from flightlake.operators.joins import broadcast_if_small
from flightlake.plans import gold
from flightlake.plans.cleaning import clean_flights
from flightlake.plans.measures import (
    TOTALS,
    is_cancelled,
    kpis,
    merge_totals,
    totals_by,
)
from flightlake.schemas import AIRPORTS, FLIGHTS
from flightlake.sources.tables import Lake, Table
from flightlake.sources.workspace import materialize, create_local_df

STATES = ("before", "after")
COMPARED_KPIS = ("total_flights", "avg_arrival_delay_min", "cancellation_rate_pct")
LEDGER_KEY = ("origin_airport", "year", "month")


def _in_month(year: int, month: int) -> Column:
    return F.col("year").eqNullSafe(year) & F.col("month").eqNullSafe(month)


def load_month(
    lake: Lake, lines: DataFrame, year: int, month: int, strict: bool = False
) -> DataFrame:
    """Load and clean one month of flights from CSV. See ``load_delivery`` for malformed lines."""
    in_month = (parse_int(F.col("year")) == year) & (parse_int(F.col("month")) == month)
    return clean_flights(load_delivery(lake, lines, strict, in_month))


def backfill_month(
    lake: Lake, lines: DataFrame, year: int, month: int, strict: bool = False
) -> DataFrame:
    """Overwrite one monthly partition of cleaned flights with the matching rows in CSV ``lines``.

    No other partition is read or rewritten. If no rows match, the partition becomes empty.
    Readers see the existing partition until the new one is fully written.
    """
    backfill_df = load_month(lake, lines, year, month, strict)
    table = lake.table("cleaned", FLIGHTS.name)
    return table.replace_partition(backfill_df, {"year": year, "month": month})


def compute_backfill_impact(
    flights: DataFrame, backfill_df: DataFrame, year: int, month: int
) -> DataFrame:
    """Compare each airline's main KPIs before and after replacing the month with ``backfill_df``.

    Use this to detect an incomplete delivery before the existing partition is overwritten.
    """
    in_month = _in_month(year, month)
    existing_totals = totals_by(
        flights, "airline", F.lit(True).alias("before"), (~in_month).alias("after")
    )
    backfill_totals = totals_by(backfill_df, "airline", F.lit(True).alias("after"))
    partial_totals = existing_totals.unionByName(
        backfill_totals, allowMissingColumns=True
    )
    state_projections = [
        {"state": F.lit(state)}
        | {name: F.when(F.col(state), F.col(name)) for name in TOTALS}
        for state in STATES
    ]
    totals = merge_totals(
        explode_rows(partial_totals, ["airline"], state_projections), "airline", "state"
    )
    pivot_exprs = [
        F.max(F.when(F.col("state") == state, F.col(kpi))).alias(f"{kpi}_{state}")
        for kpi in COMPARED_KPIS
        for state in STATES
    ]
    kpi_df = totals.select("airline", "state", *kpis(COMPARED_KPIS))
    return kpi_df.groupBy("airline").agg(*pivot_exprs)


def monthly_summary(flights: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciliation before and after a backfill."""
    return flights.groupBy("year", "month").agg(
        F.count("*").alias("total_flights"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
        total("arrival_delay").alias("arrival_delay_sum"),
    )


class IncrementalAirportGold:
    """Incrementally update the gold airport table as new files arrive.

    The ledger is a state table with one row of totals per airport and month, and one row per
    processed source. Both are updated in a single atomic write, so a failure cannot leave them
    out of sync. ``snapshot_id`` identifies the initial flights snapshot; each snapshot gets its
    own ledger.
    """

    def __init__(self, lake: Lake, airports: DataFrame, snapshot_id: str = "first"):
        self._lake, self._airports = lake, airports
        self._ledger = lake.table("state", f"airport_ledger_{snapshot_id}")
        self._gold = lake.table("gold", gold.AIRPORT_DELAY_SUMMARY)

    def start(self, flights: DataFrame) -> DataFrame:
        """Initialize the ledger from the cleaned ``flights`` if needed, then refresh gold."""
        if not self._ledger.is_complete():
            null_file_name = F.lit(None).cast("string")
            self._ledger.replace(
                totals_by(flights, *LEDGER_KEY).withColumn("file_name", null_file_name)
            )
        return self._refresh_gold()

    def deliver(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Ingest flights from ``lines``, skipping files that have already been processed."""
        new_files = materialize(self._uncounted(lines.select("file_name").distinct()))
        if not new_files.isEmpty():
            new_lines = lines.join(
                broadcast_if_small(new_files), "file_name", "left_semi"
            )
            self._record(
                new_files, clean_flights(load_delivery(self._lake, new_lines, strict))
            )
        return self._refresh_gold()

    def follow(self, flights_table: Table) -> None:
        """Apply unprocessed backfills and appends made to ``flights_table`` since its full refresh."""
        manifest = flights_table.manifest()
        write_ids = [(write["id"],) for write in manifest["writes"][1:]]
        changes = create_local_df(flights_table.spark, write_ids, "file_name string")
        pending_ids = {write_id for (write_id,) in self._uncounted(changes).collect()}
        for write in (
            write for write in manifest["writes"] if write["id"] in pending_ids
        ):
            source = changes.filter(F.col("file_name") == write["id"])
            flights = flights_table.read(manifest | {"writes": [write]})
            self._record(source, flights, write.get("replaces"))
        self._refresh_gold()

    def _uncounted(self, sources: DataFrame) -> DataFrame:
        return sources.join(self._ledger.read(), "file_name", "left_anti")

    def _record(
        self,
        sources: DataFrame,
        flights: DataFrame,
        replaced_partition: dict | None = None,
    ) -> None:
        retained_totals = (
            self._totals().filter(~_in_month(**replaced_partition))
            if replaced_partition
            else self._totals()
        )
        totals = merge_totals(
            retained_totals.unionByName(totals_by(flights, *LEDGER_KEY)), *LEDGER_KEY
        )
        processed_sources = (
            self._ledger.read().select("file_name").dropna().unionByName(sources)
        )
        self._ledger.replace(
            totals.unionByName(processed_sources, allowMissingColumns=True)
        )

    def _totals(self) -> DataFrame:
        return self._ledger.read().filter(F.col("file_name").isNull()).drop("file_name")

    def _refresh_gold(self) -> DataFrame:
        version = self._ledger.version()
        if self._gold.label() == version:
            return self._gold.read()
        totals = merge_totals(self._totals(), "origin_airport")
        summary_df = gold.label_airport_totals(totals, self._airports)
        return self._gold.replace(gold.cast_kpis_to_decimal(summary_df), label=version)


def ingest_delivery(lake: Lake, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Ingest CSV files into the gold airport table, using the cleaned flights as the baseline.

    The files must not contain flights already in the cleaned table. A backfill overwrites only its
    own month, including any flights ingested here. A full refresh overwrites everything.
    """
    flights_table = lake.table("cleaned", FLIGHTS.name)
    manifest = flights_table.manifest()
    base_write = manifest["writes"][0]
    job = IncrementalAirportGold(
        lake, lake.read("cleaned", AIRPORTS.name), base_write["id"]
    )
    job.start(flights_table.read(manifest | {"writes": [base_write]}))
    job.follow(flights_table)
    return job.deliver(lines, strict)
