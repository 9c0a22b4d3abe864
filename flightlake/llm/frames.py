"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.session import setting
from flightlake.sources.workspace import materialize

ARROW_BATCH_BYTES = 1024 * 1024
MAX_BROADCAST_KEYS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid clashes with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df``, backtick-quoted to handle special characters in names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def row_key() -> Column:
    """Build a composite key of ID and text hash to distinguish rows with null or duplicate IDs."""
    digest = F.xxhash64(sanitize_text("text"))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for Python workers, unless the session already configures it.

    Workers allocate intermediate arrays many times larger than the input text. Spark reads this
    setting at execution time, so it must remain set.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused Arrow memory on exit, so reused workers do not retain it across tasks."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""

    def run(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies ``func`` as an Arrow UDF to the full ``text`` of ``docs``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from map(func, batches)

    limit_arrow_batches(docs.sparkSession)
    return F.arrow_udf(run, return_type)(sanitize_text("text"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared workspace and clean up its shuffle files."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with setting(df.sparkSession, cleanup_key, "true"):
        return materialize(df)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``MAX_BROADCAST_KEYS`` rows.

    Triggers a count, and expects a materialized table of fixed-width keys. Larger tables fall back
    to a shuffle join.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing the first column.

    Rows are filtered first, because a top-k alone would send ``max_rows`` rows from every partition
    to a single task.
    """
    normalized_hash = F.xxhash64(df.columns[0]) / 2.0**64 + 0.5
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )


def block_count(n_rows: Column, block_size: int) -> Column:
    """Return the number of blocks of ``block_size`` rows needed for ``n_rows`` (at least 1)."""
    return F.greatest(F.ceil(n_rows / block_size), F.lit(1)).cast("int")


def explode_blocks(n_blocks: Column) -> Column:
    """Replicate each row once per block index, from 0 to ``n_blocks`` - 1."""
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))
