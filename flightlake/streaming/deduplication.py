"""Deduplicate streaming flight reports, no matter how often or how late duplicates arrive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.joins import broadcast_if_small
from flightlake.plans.cleaning import CLEANED_COLUMNS
from flightlake.schemas import FLIGHTS
from flightlake.sources.tables import Lake
from flightlake.sources.workspace import cached
from flightlake.streaming.reports import flight_reports
from flightlake.streaming.runs import (
    for_each_batch,
    filter_affected_partitions,
    live_table,
    compact_small_writes,
)


def keep_distinct_flights(
    messages: DataFrame, lake: Lake, period: Callable[[str], Column] = F.col
) -> DataFrame:
    """Append cleaned reports to ``live.distinct_flights``, skipping those already stored.

    With no watermark to bound late duplicates, a state store would need a copy of every row.
    Instead, each batch is anti-joined with the stored rows in its ``period`` partitions (daily by
    default). This also makes replaying a batch after a restart idempotent.
    """
    table = live_table(lake, "distinct_flights")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        fingerprint = F.xxhash64(*CLEANED_COLUMNS)
        with cached(
            batch_df.distinct().withColumn("fingerprint", fingerprint)
        ) as incoming_df:
            new_df = (
                _filter_new_rows(incoming_df, table.read())
                if table.is_complete()
                else incoming_df
            )
            table.append(new_df.hint("rebalance", "period"), ["period"])
        compact_small_writes(table)

    reports = flight_reports(messages, FLIGHTS.columns).select(*CLEANED_COLUMNS)
    stored_df = for_each_batch(
        reports.withColumn("period", period("flight_date")), table, write_batch
    )
    return stored_df.select(*CLEANED_COLUMNS)


def _filter_new_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming rows that are not stored yet.

    Fingerprints are scanned first; full rows are read only from partitions with a match.
    """
    fingerprints = broadcast_if_small(incoming_df.select("fingerprint"))
    candidates = stored_df.join(fingerprints, "fingerprint", "left_semi")
    candidates = filter_affected_partitions(
        candidates,
        filter_affected_partitions(candidates, incoming_df, "period"),
        "period",
    )
    # Comparing structs makes the join null-safe.
    report = F.struct(*CLEANED_COLUMNS)
    candidate_reports = candidates.select(report.alias("report"))
    return incoming_df.join(candidate_reports, report == F.col("report"), "left_anti")
