"""Daily metrics that are finalized after a grace period, with late reports sent to a side table.

Spark's watermark advances once per batch and is global across partitions, so what it drops depends
on batch boundaries. Here, lateness depends only on earlier reports in the same partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials, sum_and_count
from flightlake.functions.dates import MINUTES_PER_DAY
from flightlake.functions.numbers import floor_div
from flightlake.operators.joins import broadcast_if_small
from flightlake.operators.sequences import with_preceding_aggregate
from flightlake.plans.measures import is_cancelled, is_operated
from flightlake.schemas import FLIGHTS
from flightlake.sources.tables import Lake
from flightlake.sources.workspace import cached
from flightlake.streaming.reports import scheduled_flight_reports
from flightlake.streaming.runs import for_each_batch, live_table, compact_small_writes

OFFSETS_PER_BLOCK = 100_000
COUNT_COLUMNS = ["accepted_reports", "late_reports", "cancelled_flights"]
DELAY_COLUMNS = ["arrival_delay_sum", "arrival_delay_count"]


def close_days(
    messages: DataFrame, lake: Lake, grace_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Update ``live.daily_figures`` and append late reports to ``live.late_reports``.

    A report is late if its scheduled time is more than ``grace_minutes`` before that of an earlier
    report in its partition. Late reports retain all cleaned columns, plus their partition and
    offset. The state has one row per partition and day, so it also tracks each partition's maximum
    event time.
    """
    table = live_table(lake, "daily_figures")
    late_table = live_table(lake, "late_reports")
    state_table = table.beside("state")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read() if state_table.is_complete() else None
        marked_reports = _mark_late(batch_df, state_df, grace_minutes)
        if late_table.needs_batch(batch_id):
            late_table.append(
                marked_reports.filter("is_late").drop("is_late"), label=str(batch_id)
            )
            compact_small_writes(late_table)
        daily_totals = _daily_totals(marked_reports)
        daily_totals = (
            daily_totals
            if state_df is None
            else _merge_daily_totals(daily_totals.unionByName(state_df))
        )
        state_table.replace(daily_totals, label=str(batch_id))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.needs_batch(batch_id):
            with cached(batch_df):
                apply_batch(batch_df, batch_id)
        table.replace(_daily_metrics(state_table.read()))

    return for_each_batch(
        scheduled_flight_reports(messages, FLIGHTS.columns), table, write_batch
    )


def _mark_late(
    reports: DataFrame, state_df: DataFrame | None, grace_minutes: int
) -> DataFrame:
    block = floor_div(F.col("msg_offset"), OFFSETS_PER_BLOCK)
    with_max_due = with_preceding_aggregate(
        reports, ["msg_partition"], "msg_offset", block, F.max, "due", "horizon"
    )
    if state_df is not None:
        high_water_marks = state_df.groupBy("msg_partition").agg(
            F.max("last_due").alias("reached")
        )
        with_max_due = with_max_due.join(
            broadcast_if_small(high_water_marks), "msg_partition", "left"
        )
        with_max_due = with_max_due.withColumn(
            "horizon", F.greatest("horizon", "reached")
        )
    is_late = F.coalesce(F.col("horizon") - F.col("due") > grace_minutes, F.lit(False))
    return with_max_due.select(*reports.columns, is_late.alias("is_late"))


def _daily_totals(marked_reports: DataFrame) -> DataFrame:
    is_accepted = ~F.col("is_late")
    return marked_reports.groupBy("msg_partition", "flight_date").agg(
        F.max("due").alias("last_due"),
        F.count_if(is_accepted).alias("accepted_reports"),
        F.count_if(~is_accepted).alias("late_reports"),
        F.count_if(is_accepted & is_cancelled()).alias("cancelled_flights"),
        *sum_and_count("arrival_delay", is_accepted & is_operated()),
    )


def _merge_daily_totals(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.groupBy("msg_partition", "flight_date").agg(
        F.max("last_due").alias("last_due"),
        *sum_partials(*COUNT_COLUMNS, *DELAY_COLUMNS),
    )


def _daily_metrics(daily_totals: DataFrame) -> DataFrame:
    return (
        daily_totals.groupBy("flight_date")
        .agg(*sum_partials(*COUNT_COLUMNS, *DELAY_COLUMNS))
        .select(
            "flight_date",
            *COUNT_COLUMNS,
            F.try_divide(*DELAY_COLUMNS).alias("avg_arrival_delay_min"),
        )
    )
