"""Topics backed by Kafka or Parquet directories, with a common message schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.counts import group_count
from flightlake.operators.joins import broadcast_if_small
from flightlake.schemas import DATASETS, MESSAGE_SCHEMA, Dataset
from flightlake.sources import files
from flightlake.sources.workspace import cached, scratch_path, create_local_df

# Stored in each topic directory. The file is empty while a publish is in progress.
NEXT_OFFSETS_FILE = "_next_offsets.json"


class Topics(Protocol):
    """Interface for publishing and reading messages, with one topic per dataset."""

    def publish(self, dataset: Dataset, messages: DataFrame) -> int:
        """Append (msg_key, msg_value) rows, block until all are stored and return the row count."""

    def stream(self, dataset: Dataset) -> DataFrame:
        """Stream the topic from the earliest offset, skipping any lost offsets."""

    def read(self, dataset: Dataset) -> DataFrame:
        """Read all messages currently in the topic as a batch."""


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires the spark-sql-kafka package and existing topics.

    ``options``, such as security settings or ``maxOffsetsPerTrigger``, are passed through to the
    connector. Delivery is at least once. Reads are split into enough offset ranges to use every
    core, regardless of the topic's partition count.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, dataset: Dataset, messages: DataFrame) -> int:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        options = self._options(
            {"topic": dataset.name, "kafka.acks": "all", "kafka.retries": "3"}
        )
        with cached(records):
            records.write.format("kafka").options(**options).mode("append").save()
            return records.count()

    def stream(self, dataset: Dataset) -> DataFrame:
        return self._subscribe(self.spark.readStream, dataset)

    def read(self, dataset: Dataset) -> DataFrame:
        return self._subscribe(self.spark.read, dataset)

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }

    def _subscribe(self, reader, dataset: Dataset) -> DataFrame:
        defaults = {
            "subscribe": dataset.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        records = reader.format("kafka").options(**self._options(defaults)).load()
        return records.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class FolderTopics:
    """Parquet-backed topics, for running without a broker or reading from an archive.

    Each topic supports one publisher at a time and assigns consecutive offsets per partition.
    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file stream source.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ) -> "FolderTopics":
        paths = {dataset.name: f"{root}/{dataset.name}" for dataset in DATASETS}
        return cls(spark, paths, options or {})

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FolderTopics":
        """Create empty topics in the session's shared directory."""
        return cls.under(spark, scratch_path(spark))

    def publish(self, dataset: Dataset, messages: DataFrame) -> int:
        """Append messages, assigning each its staged file's base offset plus its row index.

        This lets any number of tasks write to one partition without a shuffle. Only per-file counts
        are collected to the driver, and they are smaller than Spark's own file listing.
        """
        path = self.paths[dataset.name]
        offsets = self._next_offsets(dataset)
        staged = _stage(messages, dataset)
        file_keys = ["msg_partition", "file"]
        row_counts = sorted(group_count(staged, file_keys).collect())
        base_offsets = []
        for partition, file, row_count in row_counts:
            base_offsets.append((partition, file, offsets[partition]))
            offsets[partition] += row_count
        base_offsets_df = create_local_df(
            self.spark, base_offsets, "msg_partition long, file string, first long"
        )
        records = staged.join(
            broadcast_if_small(base_offsets_df), file_keys
        ).withColumns(
            {
                "msg_offset": F.col("first") + F.col("row"),
                "published_at": F.localtimestamp(),
            }
        )
        files.write_text(self.spark, f"{path}/{NEXT_OFFSETS_FILE}", "")
        files.append_writer(records.select(*MESSAGE_SCHEMA.names)).parquet(path)
        files.write_text(
            self.spark, f"{path}/{NEXT_OFFSETS_FILE}", json.dumps({"offsets": offsets})
        )
        return sum(row_count for *_, row_count in row_counts)

    def stream(self, dataset: Dataset) -> DataFrame:
        path = self._existing(dataset)
        if files.is_file(self.spark, path):
            # File streams accept only directories and globs, so use a glob matching just this file.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(path)
        )

    def read(self, dataset: Dataset) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._existing(dataset))

    def _existing(self, dataset: Dataset) -> str:
        files.require_path(self.spark, self.paths[dataset.name])
        return self.paths[dataset.name]

    def _next_offsets(self, dataset: Dataset) -> list[int]:
        """Return the next offset for each partition.

        The messages are scanned only for an archive or after an interrupted publish.
        """
        path, max_offsets = self.paths[dataset.name], {}
        if files.exists(self.spark, path):
            if metadata := files.read_json(self.spark, f"{path}/{NEXT_OFFSETS_FILE}"):
                return metadata["offsets"]
            max_offsets = dict(
                self.read(dataset).groupBy("msg_partition").max("msg_offset").collect()
            )
        return [
            max_offsets.get(partition, -1) + 1
            for partition in range(dataset.topic_partitions)
        ]


def _stage(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Stage messages in files by task and partition, adding the ``file`` name and ``row`` index."""
    spark = messages.sparkSession
    path = scratch_path(messages.sparkSession)
    partition = F.pmod(
        F.hash(F.coalesce("msg_key", "msg_value")), dataset.topic_partitions
    )
    records = messages.select(
        "msg_key", "msg_value", partition.cast("long").alias("msg_partition")
    )
    ordered = records.withColumn("turn", F.monotonically_increasing_id())
    ordered = ordered.sortWithinPartitions("msg_partition", "turn")
    ordered.write.parquet(path, partitionBy="msg_partition")
    metadata_cols = F.col("_metadata.file_name").alias("file"), F.col(
        "_metadata.row_index"
    ).alias("row")
    return spark.read.schema(records.schema).parquet(path).select("*", *metadata_cols)
