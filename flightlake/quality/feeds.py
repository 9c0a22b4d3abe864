"""Topic audits: offset gaps, partition skew, schema drift and report latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials, total
from flightlake.functions.dates import timestamp_to_epoch_minute
from flightlake.functions.numbers import floor_div, rounded_percent
from flightlake.operators.filters import all_of, drop_incomplete
from flightlake.operators.quantiles import percentiles
from flightlake.operators.sequences import with_previous
from flightlake.schemas import FLIGHT_KEY, MESSAGE_ORDER, OUTCOME_COLUMNS, Dataset
from flightlake.sources.messages import decode_text, field_names
from flightlake.streaming.reports import flight_reports, scheduled_flight_reports

OFFSETS_PER_BLOCK = 100_000


def offset_gaps(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Find the missing offset ranges within each partition of a topic."""
    offset = F.col("msg_offset")
    previous_offset = F.col("previous_msg_offset")
    offset_pairs = with_previous(
        messages.select("msg_partition", "msg_offset", "published_at"),
        keys=["msg_partition"],
        order=["msg_offset"],
        block=floor_div(offset, OFFSETS_PER_BLOCK),
        carry=["msg_offset"],
    )
    return offset_pairs.filter(offset - previous_offset > 1).select(
        F.lit(dataset.name).alias("topic"),
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        F.col("published_at").alias("resumed_at"),
    )


def partition_load(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Report each partition's share of a topic and the message count of its hottest key.

    Adding partitions reduces load spread over many keys, but not skew from a single hot key.
    """
    key_stats = messages.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages"),
        total(F.octet_length("msg_value")).alias("value_bytes"),
    )
    keyed_count = F.when(F.col("msg_key").isNotNull(), F.col("messages")).otherwise(0)
    partition_stats = key_stats.groupBy(
        F.lit(dataset.name).alias("topic"), "msg_partition"
    ).agg(
        *sum_partials("messages", "value_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        F.max(keyed_count).alias("busiest_key_messages"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumn(
        "share_pct", rounded_percent("messages", topic_total)
    )


def field_usage(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Report each JSON field's message count, time range and whether it is in the schema.

    Decoding ignores unknown fields, so a producer renaming one would otherwise go unnoticed.
    Messages are pre-aggregated by field list, since a topic has few distinct lists.
    """
    field_list_stats = (
        decode_text(messages, dataset, columns=[])
        .filter("is_object")
        .groupBy(field_names().alias("names"))
        .agg(
            F.count("*").alias("messages"),
            F.min("published_at").alias("first_seen_at"),
            F.max("published_at").alias("last_seen_at"),
        )
    )
    return (
        field_list_stats.withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy(F.lit(dataset.name).alias("topic"), "field_name")
        .agg(
            F.col("field_name").isin(dataset.field_names).alias("is_known"),
            *sum_partials("messages"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )


def report_latency(messages: DataFrame) -> DataFrame:
    """Compute latency percentiles per airline, in minutes from scheduled departure to publication.

    Use these to choose a grace period long enough for daily aggregates to be nearly complete.
    """
    latency = timestamp_to_epoch_minute(F.col("published_at")) - F.col("due")
    reports = scheduled_flight_reports(messages, []).withColumn("latency", latency)
    percentile_levels = {"p50_min": 50, "p90_min": 90, "p99_min": 99, "max_min": 100}
    return percentiles(reports, ["airline"], "latency", percentile_levels, "reports")


def flight_revisions(messages: DataFrame) -> DataFrame:
    """Return reports that change a previously reported flight's outcome, with the prior values.

    Repeating the previous outcome is not a revision, but reverting to an older one is.
    """
    reports = drop_incomplete(
        flight_reports(messages, FLIGHT_KEY + OUTCOME_COLUMNS), FLIGHT_KEY
    )
    pairs = with_previous(
        reports.select(*FLIGHT_KEY, *OUTCOME_COLUMNS, *MESSAGE_ORDER),
        keys=FLIGHT_KEY,
        order=MESSAGE_ORDER,
        block=floor_div(timestamp_to_epoch_minute(F.col("published_at")), 60),
        carry=OUTCOME_COLUMNS,
    )
    prev_cols = [f"previous_{name}" for name in OUTCOME_COLUMNS]
    unchanged = all_of(
        F.equal_null(*pair) for pair in zip(OUTCOME_COLUMNS, prev_cols, strict=True)
    )
    revised_at = F.col("published_at").alias("revised_at")
    return pairs.filter(~unchanged).select(
        *FLIGHT_KEY, revised_at, *OUTCOME_COLUMNS, *prev_cols
    )
