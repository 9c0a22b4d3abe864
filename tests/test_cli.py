"""End-to-end CLI tests, from CSV sources to consumer-facing output."""

import pytest

from flightlake.cli import main
from flightlake.jobs.analyses import ANALYSES
from flightlake.sources.inputs import DataFolder
from flightlake.sources.tables import Lake
from tests.rows import collect_row_counts, make_flight, write_sources


def build_source_flags(sources: dict[str, str]) -> list[str]:
    return [f"--{name}={path}" for name, path in sources.items()]


def run(lake: Lake, *args: str) -> int:
    return main([*args, "--lake", lake.root])


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir) -> Lake:
    lake = Lake.scratch(spark)
    source_flags = build_source_flags(DataFolder(spark, odd_dir).csv_paths)
    assert run(lake, "batch", *source_flags, "--threshold", "row_count=10") == 0
    return lake


def test_sql_command_queries_batch_output(refreshed, capsys):
    query = "SELECT passed FROM reports.contract_report WHERE metric = 'row_count'"
    assert run(refreshed, "sql", query, "--layers", "reports") == 0
    assert "|true " in capsys.readouterr().out


def test_every_analysis_writes_a_mart(refreshed):
    assert run(refreshed, "analyse", *ANALYSES) == 0
    assert {f"marts.{name}" for name in ANALYSES} <= refreshed.tables(["marts"]).keys()


@pytest.mark.parametrize(
    ("words", "shown"),
    [
        (["tables"], "delay_by_month_weekday"),
        (["gold"], "airport_delay_summary"),
        (["gold-runs", "--restore", "1"], "|1  |true    |true "),
        (["readmit"], "readmitted_departures"),
        (["audit-raw"], "reports.cast_errors"),
        (["gate"], "published"),
        (["facts"], "great_circle_miles"),
        (["train", "daily_delay"], "error_of_constant"),
        (["forecast-day", "2016-01-03"], "2016-01-03"),
    ],
)
def test_commands_print_results(refreshed, capsys, words, shown):
    assert run(refreshed, *words) == 0
    assert shown in capsys.readouterr().out


def test_trained_model_scores_minimal_schedule(refreshed, tmp_path):
    schedule_path = tmp_path / "schedule.csv"
    header = "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT"
    schedule_path.write_text(f"{header}\n2016,5,1,AA,HUB,AAA")
    predict_args = ["predict", "late_arrival", "--flights", str(schedule_path)]
    assert run(refreshed, *predict_args) == 1
    assert run(refreshed, "train", "late_arrival") == run(refreshed, *predict_args) == 0
    [prediction] = refreshed.read("models", "late_arrival_scores").collect()
    assert 0 < prediction.late_probability < 1


def test_backfill_preview_does_not_modify_flights(refreshed, tmp_path):
    def count_february_flights() -> int:
        return (
            refreshed.read("cleaned", "flights")
            .filter("year = 2015 AND month = 2")
            .count()
        )

    path = write_sources(tmp_path, [make_flight(month=2)])["flights"]
    backfill_args = ["backfill", "--flights", path, "--year", "2015", "--month", "2"]
    count_before = count_february_flights()
    assert (
        run(refreshed, *backfill_args, "--preview") == 0
        and count_february_flights() == count_before > 1
    )
    assert run(refreshed, *backfill_args) == 0 and count_february_flights() == 1


def test_topic_producer_and_consumer_run_separately(lake, tmp_path, capsys):
    topics_flag = f"--topics={tmp_path}/topics"
    assert (
        run(
            lake,
            "publish",
            topics_flag,
            *build_source_flags(write_sources(tmp_path, [make_flight()])),
        )
        == 0
    )
    assert run(lake, "process", topics_flag) == run(lake, "compact") == 0
    assert (
        lake.read("topic_gold", "airline_performance").first().airline_name == "Alpha"
    )
    assert run(lake, "live", "aircraft_status", topics_flag) == 0
    assert "|N1 " in capsys.readouterr().out


def test_valid_sources_pass_audits(lake, tmp_path):
    source_flags = build_source_flags(
        write_sources(tmp_path, [make_flight(flight_number=n) for n in range(40)])
    )
    topics_flag = f"--topics={tmp_path}/topics"
    assert run(lake, "audit-files", *source_flags) == 0
    assert collect_row_counts(lake.read("reports", "csv_files"), "header_ok") == {
        (True,): 3
    }
    assert (
        run(lake, "publish", topics_flag, *source_flags)
        == run(lake, "audit-topics", topics_flag)
        == 0
    )
    assert lake.read("reports", "field_usage").filter("NOT is_known").isEmpty()
    assert lake.read("reports", "offset_gaps").isEmpty()


def test_failed_job_prints_error_to_stderr(lake, tmp_path, capsys):
    assert run(lake, "process", "--topics", str(tmp_path)) == 1
    assert "Nothing lies at" in capsys.readouterr().err
