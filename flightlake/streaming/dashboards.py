"""Running totals with one row per airline or per day, small enough for Spark's state store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlake.functions.numbers import rounded_percent
from flightlake.plans.gold import label_airline_totals
from flightlake.plans.measures import totals_by
from flightlake.quality.rejects import reject_reason
from flightlake.schemas import FLIGHTS, MANDATORY_COLUMNS, OUTCOME_COLUMNS
from flightlake.session import setting
from flightlake.sources.messages import decode_text
from flightlake.sources.tables import Lake, Table
from flightlake.streaming.reports import flight_reports
from flightlake.streaming.runs import for_each_batch, live_table, start

# Tasks pre-aggregate before the shuffle, so the state needs few partitions at any volume.
STATE_PARTITIONS = 2


def update_airline_kpis(
    messages: DataFrame, airlines: DataFrame, lake: Lake
) -> DataFrame:
    """Update ``live.airline_kpis``. Republished and revised reports are not deduplicated."""
    return _update_totals(
        totals_by(flight_reports(messages, OUTCOME_COLUMNS), "airline"),
        live_table(lake, "airline_kpis"),
        lambda totals: label_airline_totals(totals, airlines),
    )


def monitor_feed(messages: DataFrame, lake: Lake, alert_pct: float = 1.0) -> DataFrame:
    """Update ``live.feed_monitor`` with invalid message counts and an alert flag per publish date."""
    is_object = F.col("is_object")
    daily_counts = (
        decode_text(messages, FLIGHTS, MANDATORY_COLUMNS)
        .groupBy(F.col("published_at").cast("date").alias("publish_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_object).alias("unreadable"),
            F.count_if(is_object & reject_reason().isNotNull()).alias("rejected"),
        )
    )
    unusable_pct = rounded_percent(F.col("unreadable") + F.col("rejected"), "messages")
    alert_cols = {"unusable_pct": unusable_pct, "alert": unusable_pct >= alert_pct}
    table = live_table(lake, "feed_monitor")
    return _update_totals(
        daily_counts, table, lambda totals: totals.withColumns(alert_cols)
    )


def _update_totals(
    totals: DataFrame, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(transform(batch_df))

    def start_in_complete_mode(
        writer: DataStreamWriter, checkpoint_path: str
    ) -> StreamingQuery:
        # A streaming query retains the configuration it was started with.
        with setting(
            table.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
        ):
            return start(writer.outputMode("complete"), checkpoint_path)

    return for_each_batch(totals, table, write_batch, start_in_complete_mode)
