"""Batch pipeline from CSV to raw, cleaned and gold. Each layer reads the stored upstream layer."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from flightlake.jobs.gold_runs import GoldRuns
from flightlake.jobs.loading import Loader
from flightlake.plans import cleaning, gold, reports
from flightlake.quality import contract, rejects
from flightlake.schemas import AIRLINES, AIRPORTS, DATASETS, FLIGHTS, Dataset
from flightlake.session import run_concurrently
from flightlake.sources import csv
from flightlake.sources.catalog import table_inventory
from flightlake.sources.tables import Lake, Manifest, Table
from flightlake.sources.workspace import materialize

log = logging.getLogger(__name__)

LAYERS = ("raw", "cleaned", "gold")


@dataclass(frozen=True)
class BatchJob:
    """Run a full refresh of the lake, or its individual steps.

    In ``strict`` mode, a malformed line, cast error or duplicate lookup key fails the job before
    the affected table is overwritten; otherwise the bad data is excluded and the job continues.
    Tables already committed under the same ``run_id`` are skipped, so a restart resumes where it
    stopped. With ``multiline``, quoted CSV fields may contain line breaks.
    """

    lake: Lake
    strict: bool = False
    run_id: str | None = None
    thresholds: Mapping[str, contract.Threshold] = field(default_factory=dict)
    multiline: bool = False

    def run(self, sources: Mapping[str, str]) -> DataFrame:
        """Refresh all layers from CSV paths keyed by dataset name. Return the table inventory."""
        self.load_raw(sources)
        self.build_cleaned(*self.stored("raw"))
        self.build_gold(*self.stored("cleaned"))
        self.report()
        return table_inventory(self.lake, LAYERS)

    def stored(self, layer: str) -> list[DataFrame]:
        """Read the flights, airlines and airports tables from the raw or cleaned layer."""
        return [self.lake.read(layer, dataset.name) for dataset in DATASETS]

    def load_raw(self, sources: csv.Sources) -> None:
        """Overwrite the raw tables atomically. Fail before reading if any source is missing."""
        pending = [d for d in DATASETS if not self._has_finished("raw", d.name)]
        if not pending:
            log.info("Keeping the raw layer, which run %s has finished", self.run_id)
            return
        lines = csv.read_sources(self.lake.spark, sources, self.multiline)
        staged_tables = run_concurrently(
            self.lake.spark, [partial(self._load, d, lines[d]) for d in pending]
        )
        self.lake.publish_together(dict(staged_tables), self.run_id)

    def build_cleaned(
        self, flights: DataFrame, airlines: DataFrame, airports: DataFrame
    ) -> None:
        """Rebuild the three cleaned tables from the raw tables."""
        tasks = [
            partial(self.clean_flights, flights),
            partial(self.clean_airlines, airlines),
            partial(self.clean_airports, airports),
        ]
        run_concurrently(self.lake.spark, tasks)

    def clean_flights(self, raw_df: DataFrame) -> DataFrame:
        """Clean and write flights, partitioned by month for single-month reads and backfills."""
        if self.strict:
            rejects.raise_on_violations(
                rejects.flight_cast_errors(raw_df), "Flights hold unreadable values"
            )
        cleaned_df = cleaning.clean_flights(raw_df)
        return self._store_and_count(
            "cleaned", FLIGHTS, cleaned_df, partition_by=("year", "month")
        )

    def clean_airlines(self, raw_df: DataFrame) -> DataFrame:
        self._check_key(AIRLINES, rejects.airline_key_violations(raw_df))
        return self._store_and_count(
            "cleaned", AIRLINES, cleaning.clean_airlines(raw_df)
        )

    def clean_airports(self, raw_df: DataFrame) -> DataFrame:
        self._check_key(AIRPORTS, rejects.airport_key_violations(raw_df))
        if self.strict:
            rejects.raise_on_violations(
                rejects.airport_cast_errors(raw_df), "Airports hold unreadable values"
            )
        return self._store_and_count(
            "cleaned", AIRPORTS, cleaning.clean_airports(raw_df)
        )

    def build_gold(
        self, flights: DataFrame, airlines: DataFrame, airports: DataFrame
    ) -> dict[str, DataFrame]:
        """Atomically overwrite the three gold tables as a new run and return the written tables."""
        if not all(self._has_finished("gold", name) for name in gold.NAMES):
            tables = gold.gold_tables(
                materialize(gold.gold_totals(flights)), airlines, airports
            )
            GoldRuns(self.lake).refresh(tables, self.run_id)
        return {name: self.lake.read("gold", name) for name in gold.NAMES}

    def store_gold(self, name: str, df: DataFrame) -> DataFrame:
        return self._store("gold", name, gold.cast_kpis_to_decimal(df))

    def report(self) -> None:
        """Write and log the sanity checks, data contract metrics and most delayed airlines.

        A failed metric is reported but does not fail the job.
        """
        raw, flights = (
            self.lake.read(layer, FLIGHTS.name) for layer in ("raw", "cleaned")
        )
        airline_kpis = self.lake.read("gold", gold.AIRLINE_PERFORMANCE)
        counts = materialize(contract.count_flights(flights))
        raw = contract.count_raw(raw)
        metrics = contract.contract_report(raw, counts, airline_kpis, self.thresholds)
        report_dfs = {
            "sanity_checks": contract.sanity_checks(counts),
            "contract_report": metrics,
            "top_airlines": reports.top_airlines(airline_kpis),
        }
        run_concurrently(
            self.lake.spark,
            [partial(self._report, *item) for item in report_dfs.items()],
        )

    def _has_finished(self, layer: str, name: str) -> bool:
        return (
            self.run_id is not None
            and self.lake.table(layer, name).label() == self.run_id
        )

    def _store(
        self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        if self._has_finished(layer, name):
            log.info(
                "Keeping %s.%s, which run %s has finished", layer, name, self.run_id
            )
            return self.lake.read(layer, name)
        return self.lake.table(layer, name).replace(df, partition_by, self.run_id)

    def _store_and_count(
        self,
        layer: str,
        dataset: Dataset,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        written_df = self._store(layer, dataset.name, df, partition_by)
        log.info("%s.%s holds %d rows", layer, dataset.name, written_df.count())
        return written_df

    def _load(self, dataset: Dataset, lines: DataFrame) -> tuple[Table, Manifest]:
        table = self.lake.table("raw", dataset.name)
        loader = Loader(self.lake, f"{dataset.name}_lines", self.strict)
        manifest = loader.by_position(lines, dataset, table)
        log.info("raw.%s holds %d rows", dataset.name, table.read(manifest).count())
        return table, manifest

    def _check_key(self, dataset: Dataset, violations: DataFrame) -> None:
        name = f"{dataset.name}_key_violations"
        message = f"Codes of {dataset.name} are repeated"
        written_df = self._store("reports", name, violations)
        if self.strict:
            rejects.raise_on_violations(written_df, message)
        elif not written_df.isEmpty():
            log.warning("%s; see reports.%s", message, name)

    def _report(self, name: str, report_df: DataFrame) -> None:
        """Write and log a report. Collecting is safe because reports have at most ten rows."""
        for row in self._store("reports", name, report_df).collect():
            log.info("%s: %s", name, row.asDict())
