"""Bronze layer: exactly-once ingestion of every topic's messages, typed but not cleaned."""

from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import total
from flightlake.operators.counts import group_count, union_all
from flightlake.operators.shares import aggregate_in_shards
from flightlake.schemas import DATASETS, Dataset
from flightlake.session import run_concurrently
from flightlake.sources import files
from flightlake.sources.messages import decode_typed
from flightlake.sources.tables import Lake, Table
from flightlake.sources.topics import Topics
from flightlake.streaming.runs import for_each_batch

TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Bronze:
    """One append-only Parquet table per topic, each with its own checkpoint.

    Batch IDs track which batches are committed, and are valid only for the checkpoint that issued
    them. Tables and checkpoints are therefore versioned together as a numbered generation. A replay
    writes the next generation, which becomes active once all its topics are fully ingested.
    """

    lake: Lake

    def ingest(self, topics: Topics) -> None:
        """Ingest the messages that have arrived since the last run."""
        self._land(topics, self.generation())

    def replay(self, topics: Topics) -> None:
        """Re-ingest all messages. Readers see the previous generation until this succeeds."""
        self._land(topics, self.generation() + 1)

    def read(self, dataset: Dataset) -> DataFrame:
        table = self._table(self.generation(), dataset)
        files.require_path(self.lake.spark, table.path)
        return table.read()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each topic's small files into files of about ``target_bytes``.

        Batches whose files average at least half that size are skipped. Rows and checkpoints are
        unchanged, and readers see the old files until the new ones are committed.
        """
        generation = self.generation()
        tasks = [
            partial(_compact, self._table(generation, d), target_bytes)
            for d in DATASETS
        ]
        run_concurrently(self.lake.spark, tasks)

    def inventory(self) -> DataFrame:
        """Return the row count, distinct row count and data file count for each topic."""

        def compute_stats(dataset: Dataset) -> DataFrame:
            df = self.read(dataset)
            return _count_duplicates(df).agg(
                F.lit(dataset.name).alias("topic"),
                total("copies").alias("bronze_rows"),
                F.count("*").alias("distinct_rows"),
                F.lit(len(df.inputFiles())).cast("long").alias("data_files"),
            )

        return union_all(map(compute_stats, DATASETS))

    def generation(self) -> int:
        """Return the active generation number. Earlier generations can be deleted."""
        latest = 1
        for name in files.list_folders(self.lake.spark, f"{self.lake.root}/bronze"):
            if files.exists(
                self.lake.spark, f"{self.lake.root}/bronze/{name}/_DRAINED"
            ):
                latest = max(latest, int(name.removeprefix("generation_")))
        return latest

    def _folder(self, generation: int) -> str:
        return self.lake.path("bronze", f"generation_{generation}")

    def _table(self, generation: int, dataset: Dataset) -> Table:
        return Table(self.lake.spark, f"{self._folder(generation)}/{dataset.name}")

    def _land(self, topics: Topics, generation: int) -> None:
        streams = {d: decode_typed(topics.stream(d), d) for d in DATASETS}
        tasks = [
            partial(_append_all, streams[d], self._table(generation, d))
            for d in DATASETS
        ]
        run_concurrently(self.lake.spark, tasks)
        files.write_text(self.lake.spark, f"{self._folder(generation)}/_DRAINED", "")


def _append_all(stream: DataFrame, table: Table) -> None:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.needs_batch(batch_id):
            table.append(batch_df, label=str(batch_id))

    for_each_batch(stream, table, write_batch)


def _compact(table: Table, target_bytes: int) -> None:
    small_writes, total_bytes = [], 0
    for write in table.manifest()["writes"]:
        size_bytes, num_files = files.folder_size(table.spark, table.folder(write))
        # Exclude the _SUCCESS marker from the file count.
        if size_bytes < (num_files - 1) * target_bytes / 2:
            small_writes.append(write)
            total_bytes += size_bytes
    num_output_files = max(ceil(total_bytes / target_bytes), 1)
    if small_writes and num_output_files < len(
        table.read(table.manifest() | {"writes": small_writes}).inputFiles()
    ):
        table.merge_writes(small_writes, num_output_files)


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    keys = df.columns
    return aggregate_in_shards(
        df, keys, lambda shard: group_count(shard, keys, "copies")
    )


def monthly_row_counts(flights: DataFrame) -> DataFrame:
    """Count total and distinct bronze flight rows per month, for reconciliation after a replay."""
    return (
        _count_duplicates(flights)
        .groupBy("year", "month")
        .agg(F.sum("copies").alias("bronze_rows"), F.count("*").alias("distinct_rows"))
    )
