"""Quarantine messages that contain no record, so that they can be traced and replayed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.counts import union_all
from flightlake.schemas import DATASETS, MESSAGE_SCHEMA, Dataset
from flightlake.sources.messages import decode_text, field_names
from flightlake.sources.tables import Lake
from flightlake.sources.topics import Topics
from flightlake.streaming.runs import run_to_completion, start_appending


def dead_letters(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a topic's invalid messages, unchanged, with a ``reason`` column."""
    value_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0))
    first_column = dataset.columns[0]
    has_known_key = F.arrays_overlap(field_names(), F.lit(dataset.field_names))
    # Only objects missing the first field are parsed a second time to inspect their keys.
    has_no_known_field = F.col(first_column).isNull() & ~has_known_key
    reason = (
        F.when(value_bytes == 0, "no_value")
        .when(~F.col("is_object"), "not_object")
        .when(has_no_known_field, "no_known_field")
    )
    checked_df = decode_text(messages, dataset, [first_column]).select(
        F.lit(dataset.name).alias("topic"),
        *MESSAGE_SCHEMA.names,
        reason.alias("reason"),
        value_bytes.alias("value_bytes"),
    )
    return checked_df.filter(F.col("reason").isNotNull())


def collect_dead_letters(topics: Topics, lake: Lake) -> DataFrame:
    """Append new dead letters from all topics to the quarantine table and return the full table."""
    quarantine_path = lake.path("quarantine", "dead_letters")
    invalid_df = union_all(
        dead_letters(topics.stream(dataset), dataset) for dataset in DATASETS
    )
    run_to_completion([start_appending(invalid_df, quarantine_path)])
    return lake.spark.read.schema(invalid_df.schema).parquet(quarantine_path)
