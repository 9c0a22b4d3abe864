"""Run streaming queries to completion and merge their micro-batches into stored tables."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlake.operators.joins import broadcast_if_small
from flightlake.sources import files
from flightlake.sources.tables import START, Lake, Table
from flightlake.sources.workspace import cached

LAYER = "live"
MAX_WRITES = 30

Transform = Callable[[DataFrame], DataFrame]


def start(writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
    """Start a query over the currently available messages, checkpointing to ``checkpoint_path``."""
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def start_appending(stream: DataFrame, folder: str) -> StreamingQuery:
    """Start appending ``stream`` to a Parquet folder with exactly-once semantics."""
    return start(
        stream.writeStream.format("parquet").option("path", folder),
        f"{folder}.progress",
    )


def run_to_completion(queries: Iterable[StreamingQuery]) -> None:
    """Start all queries and await termination. If one fails, stop the rest."""
    active_queries = []
    try:
        active_queries.extend(queries)
        for query in active_queries:
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()


def live_table(lake: Lake, name: str) -> Table:
    return lake.table(LAYER, name)


def for_each_batch(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    start_query: Callable[[DataStreamWriter, str], StreamingQuery] = start,
) -> DataFrame:
    """Write all available micro-batches to ``table`` with ``write_batch`` and return the table.

    Batch IDs are only meaningful for the checkpoint that issued them, so the checkpoint is stored
    next to the table. A topic that never received a message still produces an empty table.
    """
    checkpoint_path = f"{table.path}.progress"
    run_to_completion(
        [start_query(stream.writeStream.foreachBatch(write_batch), checkpoint_path)]
    )
    if not table.is_complete() and not files.exists(
        table.spark, f"{checkpoint_path}/commits/[0-9]*"
    ):
        write_batch(table.spark.createDataFrame([], stream.schema), START)
    return table.read()


def filter_affected_partitions(
    stored_df: DataFrame, changes_df: DataFrame, partition: str
) -> DataFrame:
    """Prune ``stored_df`` to the partitions present in ``changes_df``, so no others are read.

    Partitions are days, months or a fixed number of buckets, so the collected list is bounded.
    """
    name = F.coalesce(F.col(partition).cast("string"), F.lit(""))
    affected_partitions = [
        value for (value,) in changes_df.select(name).distinct().collect()
    ]
    return stored_df.filter(name.isin(affected_partitions))


def compact_small_writes(table: Table) -> None:
    """Compact the most recent writes to keep a table within ``MAX_WRITES`` folders.

    Compaction starts at the first write that is no larger than all later writes combined, and
    covers at least the last two. Each row is therefore rewritten a logarithmic number of times,
    and small batches never trigger a rewrite of a large table.
    """
    writes = table.manifest()["writes"]
    if len(writes) > MAX_WRITES:
        sizes = [
            files.folder_size(table.spark, table.folder(write))[0] for write in writes
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        table.merge_writes(
            writes[min(len(writes) - 2, next(eligible_indices, len(writes))) :]
        )


def aggregate_incrementally(
    stream: DataFrame,
    table: Table,
    keys: Sequence[str],
    aggregate_batch: Transform,
    merge_aggregates: Transform,
    partition: str | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Incrementally aggregate the ``initial`` rows and the stream into ``table``, and return it.

    ``aggregate_batch`` reduces a batch to table rows; ``merge_aggregates`` merges such rows with
    equal, non-null ``keys``. The table is the only state. A batch writes rows only for its own
    keys, superseding earlier versions. With a ``partition`` column, which must be derived from
    the keys, it reads only the affected partitions.
    """
    partition_by = [partition] if partition else []

    def merge_with_stored(changes_df: DataFrame) -> DataFrame:
        stored_df = (
            filter_affected_partitions(table.read(), changes_df, partition)
            if partition
            else table.read()
        )
        matched_df = stored_df.join(
            broadcast_if_small(changes_df.select(*keys)), list(keys), "left_semi"
        )
        return merge_aggregates(matched_df.unionByName(changes_df))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.needs_batch(batch_id):
            with cached(aggregate_batch(batch_df)) as changes_df:
                upserts_df = (
                    merge_with_stored(changes_df) if table.is_complete() else changes_df
                )
                upserts_df = upserts_df.hint("rebalance", *partition_by)
                table.append(upserts_df, partition_by, str(batch_id), keys)
            compact_small_writes(table)

    if initial is not None and not table.is_complete():
        upsert_batch(initial, START)
    return for_each_batch(stream, table, upsert_batch)
