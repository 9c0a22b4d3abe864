"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from flightlake.jobs.batch import BatchJob
from flightlake.operators.joins import broadcast_if_small
from flightlake.plans import cleaning, gold, silver
from flightlake.queries import analytics, batch, quality
from flightlake.schemas import DATASETS, FLIGHTS
from flightlake.session import setting
from flightlake.sources import csv
from flightlake.sources.inputs import DataFolder
from flightlake.sources.messages import decode_typed
from flightlake.sources.workspace import materialize
from flightlake.streaming.reports import flight_reports
from flightlake.streaming.runs import filter_affected_partitions

HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        batch.top_airlines,
        batch.worst_airports,
        batch.delay_heatmap,
        analytics.seasonal_kpis,
        analytics.state_delay_rollup,
        analytics.route_adjusted_airline_delay,
        analytics.aircraft_turnarounds,
        analytics.knock_on_delay_chains,
        analytics.departure_congestion,
        analytics.missed_connection_risk,
        quality.unmatched_codes,
    ],
)
def test_single_pruned_flights_scan_without_cross_joins_or_udfs(
    spark, odd_dir, explain, query
):
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.maxMetadataStringLength", "2000"),
    ):
        plan = explain(query(spark, odd_dir))
    [scan] = re.findall(r"FileScan.*/flights\.parquet.*", plan)
    assert "wheels_off" not in scan
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_connections_are_preaggregated_and_shuffled_without_offsets(
    spark, odd_dir, explain
):
    plan = explain(analytics.missed_connection_risk(spark, odd_dir), "formatted")
    agg_shuffle_columns, time_shuffle_columns, _ = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan
    )
    assert "count" in agg_shuffle_columns and "weight" in time_shuffle_columns
    assert (
        "offset" not in time_shuffle_columns
        and len(time_shuffle_columns.split(",")) <= 7
    )
    assert plan.count(") Sort\n") == 2 and "Broadcast" not in plan


def test_flow_reconciliation_does_not_shuffle_full_rows(spark, odd_dir, explain):
    plan = explain(quality.flow_reconciliation(spark, odd_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffle_inputs and not any(
        "tail_number" in columns for columns in shuffle_inputs
    )
    assert "Broadcast" not in plan


def test_broadcasts_only_tables_within_size_limit(spark, explain, monkeypatch):
    df = spark.range(100)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in explain(df.join(broadcast_if_small(df), "id"))
        monkeypatch.setattr("flightlake.operators.joins.MAX_BROADCAST_BYTES", 99)
        assert "Broadcast" not in explain(df.join(broadcast_if_small(df), "id"))


def test_silver_broadcasts_airline_and_airport_lookups(spark, odd_dir, explain):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = explain(
            silver.build_silver(*map(DataFolder(spark, odd_dir).raw, DATASETS))
        )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2


def test_loading_and_cleaning_avoid_shuffles_and_fit_jit_limit(spark, odd_dir, explain):
    folder = DataFolder(spark, odd_dir)
    messages_df = folder.topics.read(FLIGHTS)
    steps = [
        csv.parse_by_position(folder.lines(FLIGHTS), FLIGHTS),
        cleaning.clean_flights(folder.raw(FLIGHTS)),
        decode_typed(messages_df, FLIGHTS),
        flight_reports(messages_df, FLIGHTS.columns),
        flight_reports(messages_df, FLIGHTS.columns).select(*cleaning.CLEANED_COLUMNS),
    ]
    assert not any("Exchange" in explain(step) for step in steps)
    generated_code = "".join(explain(step, "codegen") for step in steps)
    method_sizes = list(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
    )
    assert max(method_sizes) < HUGE_METHOD_LIMIT


def test_multiline_record_numbering_is_not_recomputed(spark, tmp_path, explain):
    (tmp_path / "airlines.csv").write_text('IATA_CODE,AIRLINE\nAA,"Two\nlines"\n')
    plan = explain(csv.read_lines(spark, str(tmp_path), multiline=True))
    assert not re.search("Window|Aggregate|hashpartitioning", plan)


def test_topic_decoding_does_not_shuffle(spark, data_dir, explain):
    assert "Exchange" not in explain(DataFolder(spark, data_dir).topics.stream(FLIGHTS))


def test_contract_report_scans_flights_once(spark, odd_dir, explain, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        quality, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(quality.contract_report(spark, odd_dir))
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        assert "".join(map(explain, captured_dfs)).count("/flights.parquet") == 1


def test_delay_chain_shuffle_keys_include_hour_or_departure_time(
    spark, odd_dir, explain
):
    plan = explain(analytics.knock_on_delay_chains(spark, odd_dir))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert shuffle_keys and all(
        re.search("hour|scheduled_departure", key) for key in shuffle_keys
    )


def test_stored_flights_scan_prunes_partitions_and_columns(
    spark, lake, odd_dir, explain
):
    stored_df = BatchJob(lake).clean_flights(DataFolder(spark, odd_dir).raw(FLIGHTS))
    march_df = filter_affected_partitions(
        stored_df, stored_df.filter("month = 3"), "month"
    )
    plan = explain(gold.gold_totals(march_df), "formatted")
    assert re.search(r"PartitionFilters: \[.*month", plan)
    [columns] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 6
