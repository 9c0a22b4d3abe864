"""Read text files as lines, numbered within each Spark input split.

A file-level line number requires the line counts of all preceding splits. Most lines never need
one, so it is computed only for the lines that are reported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.counts import group_count
from flightlake.operators.joins import broadcast_if_small
from flightlake.operators.sequences import preceding_rows_window
from flightlake.session import setting
from flightlake.sources.workspace import materialize

SPLIT_KEY = ["file_name", "split"]


def read_splits(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read lines as ``file_name``, ``line_no``, ``line_text`` and ``split`` (its start offset).

    How files are split and packed into tasks depends on the available executors. The plan is pinned
    here to one split per task, so line numbers are stable across scans without copying the data.
    """
    lines = spark.read.text(path, lineSep=line_end).select(
        F.col("_metadata.file_path").alias("file_name"),
        # The low 33 bits of this ID hold the row index within the partition.
        (F.monotonically_increasing_id() % 2**33 + 1).alias("line_no"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("split"),
    )
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with (
        setting(spark, "spark.sql.files.openCostInBytes", max_partition_bytes),
        setting(spark, "spark.sql.files.maxPartitionNum", str(2**31 - 1)),
    ):
        planned_rdd = lines._jdf.rdd()
    return DataFrame(
        spark._jsparkSession.createDataFrame(planned_rdd, lines._jdf.schema()), spark
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count the lines in each split (``lines``) and those preceding it in the file (``earlier``)."""
    return _with_line_offsets(materialize(group_count(lines, SPLIT_KEY, "lines")))


def _with_line_offsets(counts: DataFrame) -> DataFrame:
    line_offset = F.coalesce(
        F.sum("lines").over(preceding_rows_window(["file_name"], ["split"])), F.lit(0)
    )
    return counts.withColumn("earlier", line_offset)


def renumber_lines_by_file(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Make ``line_no`` relative to the start of each file, treating the file as a single split."""
    offsets = broadcast_if_small(counts.select(*SPLIT_KEY, "earlier"))
    renumbered_cols = {
        "line_no": F.col("line_no") + F.col("earlier"),
        "split": F.lit(0),
    }
    return (
        lines.join(offsets, SPLIT_KEY)
        .withColumns(renumbered_cols)
        .select(*lines.columns)
    )


def count_and_filter_lines(
    lines: DataFrame, condition: Column, *columns: Column, store_counts: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the ``count_lines`` result and the lines matching ``condition``, using a single scan.

    Matching lines include their text, or ``columns`` instead if any are given. ``store_counts``
    materializes the counts so that callers can reuse them without repeating the aggregation.
    """
    matched_line = F.when(
        condition, F.struct("line_no", *(columns or ["line_text"]))
    ).alias("noted")
    grouped = materialize(group_count(lines, [*SPLIT_KEY, matched_line], "lines"))
    counts = _with_line_offsets(
        grouped.groupBy(*SPLIT_KEY).agg(F.sum("lines").alias("lines"))
    )
    if store_counts:
        counts = materialize(counts)
    return counts, grouped.filter(F.col("noted").isNotNull()).select(
        *SPLIT_KEY, "noted.*"
    )
