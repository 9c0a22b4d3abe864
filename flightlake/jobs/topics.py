"""The topic pipeline: publish CSV files to topics, then build bronze, silver and gold from them."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from flightlake.jobs.loading import Loader
from flightlake.operators.columns import derive_date
from flightlake.plans import gold, silver
from flightlake.quality import contract
from flightlake.schemas import DATASETS, FLIGHTS, MANDATORY_COLUMNS, Dataset
from flightlake.session import run_concurrently
from flightlake.sources import csv
from flightlake.sources.jdbc import Database
from flightlake.sources.messages import encode_records
from flightlake.sources.tables import Lake
from flightlake.sources.topics import Topics
from flightlake.streaming.bronze import Bronze

log = logging.getLogger(__name__)

SILVER_TABLE = "cleaned_data"

# The batch pipeline owns the 'gold' layer. Its cleaning rules differ, so its results do too.
GOLD_LAYER = "topic_gold"

DATABASE_SILVER_TABLE = f"silver_{SILVER_TABLE}"
JDBC_PARTITIONING = ("day", 1, 31)


def publish_sources(
    sources: Mapping[str, str],
    topics: Topics,
    lake: Lake,
    multiline: bool = False,
    strict: bool = False,
) -> dict[str, int]:
    """Publish every row of the CSV ``sources`` to its topic and return message counts per topic.

    Each file is parsed using its own header, and malformed lines are quarantined. A missing source,
    or a malformed line in ``strict`` mode, fails the job before anything is published.
    """
    lines = csv.read_sources(lake.spark, sources, multiline)
    read_tasks = [partial(read_by_header, lake, lines[d], d, strict) for d in DATASETS]

    def publish(reader: csv.HeaderReader) -> int:
        return topics.publish(
            reader.dataset, encode_records(reader.records(), reader.dataset)
        )

    readers = run_concurrently(lake.spark, read_tasks)
    sent_counts = run_concurrently(
        lake.spark, [partial(publish, reader) for reader in readers]
    )
    counts = {
        dataset.name: count
        for dataset, count in zip(DATASETS, sent_counts, strict=True)
    }
    log.info("Published %d messages: %s", sum(counts.values()), counts)
    return counts


def read_by_header(
    lake: Lake, lines: DataFrame, dataset: Dataset, strict: bool = False
) -> csv.HeaderReader:
    """Return a header reader. Malformed lines overwrite ``quarantine.<dataset>_unread_lines``."""
    return Loader(lake, f"{dataset.name}_unread_lines", strict).by_header(
        lines, dataset
    )


def load_by_header(
    sources: csv.Sources, lake: Lake, layer: str, multiline: bool = False
) -> None:
    """Load the CSV ``sources`` into ``layer`` as string columns, using each file's own header."""
    lines = csv.read_sources(lake.spark, sources, multiline, by_header=True)

    def load_dataset(dataset: Dataset) -> None:
        reader = read_by_header(lake, lines[dataset], dataset)
        lake.table(layer, dataset.name).replace(reader.rows())

    run_concurrently(
        lake.spark, [partial(load_dataset, dataset) for dataset in DATASETS]
    )


@dataclass(frozen=True)
class TopicJob:
    """The consumer side of the topic pipeline.

    Silver keeps the rows that have a value in each ``required`` column. If ``database`` is set,
    silver and gold are also written to it as ``silver_cleaned_data`` and ``gold_<table>``.
    """

    lake: Lake
    required: Sequence[str] = MANDATORY_COLUMNS
    database: Database | None = None
    thresholds: Mapping[str, contract.Threshold] = field(default_factory=dict)

    @property
    def bronze(self) -> Bronze:
        return Bronze(self.lake)

    def run(self, topics: Topics, replay: bool = False) -> DataFrame:
        """Ingest new messages (all with ``replay``), rebuild silver and gold, and return metrics."""
        if replay:
            self.bronze.replay(topics)
        else:
            self.bronze.ingest(topics)
        self.build_silver()
        self.build_gold()
        return self.report()

    def build_silver(self) -> DataFrame:
        silver_df = silver.build_silver(*map(self.bronze.read, DATASETS), self.required)
        stored = self.lake.table("silver", SILVER_TABLE).replace(silver_df)
        if self.database:
            self.database.replace(DATABASE_SILVER_TABLE, stored)
        return stored

    def build_gold(
        self, names: Sequence[str] = tuple(silver.GOLD_PLANS)
    ) -> dict[str, DataFrame]:
        """Rebuild the named gold tables from the silver table and return the stored results."""
        silver_df = self.lake.read("silver", SILVER_TABLE)

        def build_table(name: str) -> DataFrame:
            stored = self.lake.table(GOLD_LAYER, name).replace(
                silver.GOLD_PLANS[name](silver_df)
            )
            if self.database:
                self.database.replace(f"gold_{name}", stored)
            return stored

        stored = run_concurrently(
            self.lake.spark, [partial(build_table, name) for name in names]
        )
        return dict(zip(names, stored, strict=True))

    def report(self) -> DataFrame:
        """Overwrite ``reports.topic_contract_report`` with quality metrics for the stored tables.

        Failed checks are logged but do not fail the job.
        """
        flights = silver.with_cancelled_flag(self.lake.read("silver", SILVER_TABLE))
        airlines = self.lake.read(GOLD_LAYER, gold.AIRLINE_PERFORMANCE)
        metrics = contract.contract_report(
            contract.count_raw(self.bronze.read(FLIGHTS)),
            contract.count_flights(
                derive_date(flights, "flight_date", "year", "month", "day")
            ),
            airlines.withColumnRenamed("airline", "iata_code"),
            self.thresholds,
        )
        stored = self.lake.table("reports", "topic_contract_report").replace(metrics)
        for row in stored.collect():
            log.log(
                logging.INFO if row.passed else logging.WARNING,
                "Metric: %s",
                row.asDict(),
            )
        return stored


def read_database_silver(database: Database) -> DataFrame:
    """Read the full silver table from the database with a partitioned JDBC read."""
    return database.read(DATABASE_SILVER_TABLE, JDBC_PARTITIONING)


def run_topic_flow(
    sources: Mapping[str, str], topics: Topics, job: TopicJob, **read_options: bool
) -> dict[str, int]:
    """Run ``publish_sources``, then process the topics. A failed stage aborts the pipeline."""
    counts = publish_sources(sources, topics, job.lake, **read_options)
    job.run(topics)
    return counts
