"""The command line: one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from flightlake.errors import JobError
from flightlake.jobs import audits, incremental, marts
from flightlake.jobs.analyses import ANALYSES, store_analyses
from flightlake.jobs.batch import BatchJob
from flightlake.jobs.gold_runs import GoldRuns
from flightlake.jobs.live import LIVE_JOBS
from flightlake.jobs.loading import Loader
from flightlake.jobs.readmission import reprocess_quarantined_flights
from flightlake.jobs.topics import GOLD_LAYER, TopicJob, publish_sources, run_topic_flow
from flightlake.models import flights as flight_models
from flightlake.models import forecast
from flightlake.plans.cleaning import clean_flights
from flightlake.plans.silver import SILVER_COLUMNS
from flightlake.quality.contract import THRESHOLDS, Threshold
from flightlake.schemas import DATASETS, FLIGHT_KEY, FLIGHTS, MANDATORY_COLUMNS
from flightlake.session import build_session
from flightlake.sources import catalog, csv
from flightlake.sources.jdbc import Database
from flightlake.sources.tables import Lake
from flightlake.sources.topics import FolderTopics, KafkaTopics, Topics
from flightlake.streaming.bronze import Bronze

Command = Callable[[Lake, Namespace], DataFrame | None]


def batch(lake: Lake, args: Namespace) -> DataFrame:
    """Refresh the raw, cleaned and gold layers from the CSV sources."""
    job = BatchJob(lake, args.strict, args.run_id, dict(args.threshold), args.multiline)
    return job.run(_get_source_paths(args))


def publish(lake: Lake, args: Namespace) -> None:
    """Publish the rows of the CSV sources to the topics."""
    publish_sources(
        _get_source_paths(args),
        _build_topics(lake, args),
        lake,
        args.multiline,
        args.strict,
    )


def process(lake: Lake, args: Namespace) -> DataFrame:
    """Land the topics in bronze, then rebuild silver and its gold tables."""
    _build_topic_job(lake, args).run(_build_topics(lake, args), args.replay)
    return catalog.table_inventory(lake, ["silver", GOLD_LAYER])


def topic_flow(lake: Lake, args: Namespace) -> DataFrame:
    """Publish, then process."""
    reading = {"multiline": args.multiline, "strict": args.strict}
    run_topic_flow(
        _get_source_paths(args),
        _build_topics(lake, args),
        _build_topic_job(lake, args),
        **reading,
    )
    return catalog.table_inventory(lake, ["silver", GOLD_LAYER])


def compact(lake: Lake, args: Namespace) -> None:
    """Merge the small files that repeated runs leave in bronze."""
    Bronze(lake).compact(args.target_mb * 1024 * 1024)


def live(lake: Lake, args: Namespace) -> DataFrame:
    """Bring a live table up to date with the messages that have arrived."""
    return LIVE_JOBS[args.name](_build_topics(lake, args), lake)


def backfill(lake: Lake, args: Namespace) -> DataFrame:
    """Reload one month of the cleaned flights from CSV files."""
    lines = _read_delivery(lake, args)
    month = (args.year, args.month)
    if args.preview:
        new_month = incremental.load_month(lake, lines, *month, args.strict)
        return incremental.compute_backfill_impact(
            lake.read("cleaned", "flights"), new_month, *month
        )
    stored = incremental.backfill_month(lake, lines, *month, args.strict)
    return incremental.monthly_summary(stored).orderBy("year", "month")


def deliver(lake: Lake, args: Namespace) -> DataFrame:
    """Add new CSV files to the gold airport table, without reading earlier flights again."""
    return incremental.ingest_delivery(lake, _read_delivery(lake, args), args.strict)


def gold(lake: Lake, _args: Namespace) -> DataFrame:
    """Rebuild the gold tables from the stored cleaned layer, for example after a backfill."""
    job = BatchJob(lake)
    job.build_gold(*job.stored("cleaned"))
    return catalog.table_inventory(lake, ["gold"])


def gold_runs(lake: Lake, args: Namespace) -> DataFrame:
    """List the refreshes of gold, after going back to an earlier one if asked to."""
    runs = GoldRuns(lake)
    if args.restore is not None:
        runs.restore(args.restore)
    return runs.history()


def readmit(lake: Lake, _args: Namespace) -> DataFrame:
    """Mend flights with five-digit airport codes, add them to the cleaned ones and rebuild gold."""
    airports = reprocess_quarantined_flights(lake, lake.read("raw", "flights"))
    return airports.orderBy("readmitted_departures", ascending=False)


def audit_files(lake: Lake, args: Namespace) -> DataFrame:
    """Check the CSV sources for changed headers and malformed lines, without loading them."""
    return audits.audit_files(_get_source_paths(args), lake, args.multiline)


def audit_raw(lake: Lake, _args: Namespace) -> DataFrame:
    """Profile the raw flights, and list what cleaning drops or cannot read."""
    return audits.audit_raw_layer(lake)


def audit_topics(lake: Lake, args: Namespace) -> DataFrame:
    """Check the topics for lost, late and revised messages, new fields and uneven partitions."""
    return audits.audit_topics(
        _build_topics(lake, args), lake, consecutive_offsets=not args.compacted
    )


def gate(lake: Lake, args: Namespace) -> DataFrame:
    """Publish the months of the raw flights that meet the quality thresholds."""
    raw = lake.read("raw", "flights")
    return marts.publish_passing_months(lake, raw, dict(args.threshold)).orderBy(
        "year", "month"
    )


def facts(lake: Lake, _args: Namespace) -> DataFrame:
    """Rebuild the labelled flight fact table."""
    return marts.store_fact_table(lake, *BatchJob(lake).stored("cleaned"))


def analyse(lake: Lake, args: Namespace) -> DataFrame:
    """Run analyses of the cleaned layer and store them; the last one is shown."""
    return store_analyses(lake, args.names)[-1]


def train(lake: Lake, args: Namespace) -> DataFrame:
    """Train a model on the earlier cleaned flights, and show its quality on the later ones."""
    flights = lake.read("cleaned", "flights")
    if args.name == forecast.NAME:
        forecast.daily_delay_forecast(flights, lake, args.first_test_day)
    else:
        kind = flight_models.MODELS[args.name]
        flight_models.train_and_predict(kind, flights, lake, args.first_test_day)
    return lake.read("models", f"{args.name}_quality")


def predict(lake: Lake, args: Namespace) -> DataFrame:
    """Apply a trained model to the flights in CSV files, whose outcome columns may be missing."""
    reader = Loader(lake, "prediction_lines", args.strict).by_header(
        _read_delivery(lake, args), FLIGHTS
    )
    kind = flight_models.MODELS[args.name]
    scored = flight_models.score(kind, clean_flights(reader.rows()), lake)
    return scored.select(*FLIGHT_KEY, scored.columns[-1])


def forecast_day(lake: Lake, args: Namespace) -> DataFrame:
    """Show the share of late departures to expect at each airport on a day, the worst first."""
    expected = forecast.forecast_day(lake.read("cleaned", "flights"), args.day)
    return expected.orderBy("forecast_share", ascending=False)


def export(lake: Lake, args: Namespace) -> None:
    """Replace database tables named <layer>_<table> with the tables of the given layers."""
    catalog.export_tables(lake, args.layers, _build_database(lake, args))


def tables(lake: Lake, _args: Namespace) -> DataFrame:
    """List the finished tables with their row counts."""
    return catalog.table_inventory(lake)


def sql(lake: Lake, args: Namespace) -> DataFrame:
    """Run a Spark SQL query in which tables are named as in gold.airline_performance."""
    return catalog.run_sql_queries(lake, [args.query], args.layers)[0]


def _read_delivery(lake: Lake, args: Namespace) -> DataFrame:
    return csv.read_lines(lake.spark, args.flights, args.multiline)


def _get_source_paths(args: Namespace) -> dict[str, str]:
    return {dataset.name: getattr(args, dataset.name) for dataset in DATASETS}


def _build_topics(lake: Lake, args: Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(lake.spark, args.kafka, args.topic_options)
    return FolderTopics.under(lake.spark, args.topics, args.topic_options)


def _build_database(lake: Lake, args: Namespace) -> Database | None:
    return (
        Database(lake.spark, args.jdbc_url, args.jdbc_options)
        if args.jdbc_url
        else None
    )


def _build_topic_job(lake: Lake, args: Namespace) -> TopicJob:
    required = SILVER_COLUMNS if args.complete_rows else MANDATORY_COLUMNS
    return TopicJob(lake, required, _build_database(lake, args), dict(args.threshold))


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected key=value")
    return key.strip(), value.strip()


def _threshold(text: str) -> tuple[str, Threshold]:
    metric, value = _pair(text)
    if metric not in THRESHOLDS:
        raise ArgumentTypeError(f"the metrics are {', '.join(THRESHOLDS)}")
    return metric, replace(THRESHOLDS[metric], value=float(value))


def _options_file(path: str) -> dict[str, str]:
    """Options come in a file of key=value lines, which keeps credentials off the command line."""
    try:
        lines = Path(path).read_text().splitlines()
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error
    return dict(
        _pair(line) for line in lines if line.strip() and not line.startswith("#")
    )


def _source_options(parser: ArgumentParser) -> None:
    for dataset in DATASETS:
        parser.add_argument(
            f"--{dataset.name}", required=True, help="CSV file, folder or glob"
        )
    _add_csv_options(parser)


def _delivery_options(parser: ArgumentParser) -> None:
    parser.add_argument("--flights", required=True, help="CSV file, folder or glob")
    _add_csv_options(parser)
    _strict_option(parser)


def _add_csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--multiline", action="store_true", help="quotes may hold line breaks"
    )


def _strict_option(parser: ArgumentParser) -> None:
    parser.add_argument("--strict", action="store_true", help="stop on malformed lines")


def _topic_options(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    where.add_argument(
        "--topics", metavar="FOLDER", help="folder that stands in for the topics"
    )
    parser.add_argument(
        "--topic-options", metavar="FILE", type=_options_file, default={}
    )


def _silver_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--complete-rows", action="store_true", help="drop rows with any null"
    )
    _database_options(parser, required=False)
    _threshold_options(parser)


def _database_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--jdbc-url", required=required, help="database to publish tables to"
    )
    parser.add_argument(
        "--jdbc-options", metavar="FILE", type=_options_file, default={}
    )


def _threshold_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        metavar="METRIC=VALUE",
        type=_threshold,
        action="append",
        default=[],
    )


def build_parser() -> ArgumentParser:
    root = ArgumentParser(
        prog="flightlake", description="Flight delay analytics on Spark."
    )
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        parser.set_defaults(run=run)
        parser.add_argument(
            "--lake", required=True, help="folder or URI of the stored tables"
        )
        parser.add_argument(
            "--local", metavar="CORES", type=int, help="run on this machine"
        )
        parser.add_argument(
            "--conf", metavar="KEY=VALUE", type=_pair, action="append", default=[]
        )
        parser.add_argument(
            "--show", metavar="ROWS", type=int, default=30, help="rows to print"
        )
        for add_options in option_groups:
            add_options(parser)
        return parser

    parser = command(batch, _source_options, _threshold_options)
    parser.add_argument(
        "--strict", action="store_true", help="stop on bad lines, values or keys"
    )
    parser.add_argument("--run-id", help="start again with the same id to resume")

    command(publish, _source_options, _strict_option, _topic_options)
    parser = command(process, _topic_options, _silver_options)
    parser.add_argument("--replay", action="store_true", help="land all messages anew")
    command(
        topic_flow, _source_options, _strict_option, _topic_options, _silver_options
    )
    command(compact).add_argument(
        "--target-mb", type=int, default=128, help="size of merged files"
    )
    command(live, _topic_options).add_argument("name", choices=LIVE_JOBS)

    parser = command(backfill, _delivery_options)
    parser.add_argument("--year", type=int, required=True)
    parser.add_argument("--month", type=int, required=True)
    parser.add_argument(
        "--preview", action="store_true", help="only show what would change"
    )
    command(deliver, _delivery_options)
    command(gold)
    command(gold_runs).add_argument(
        "--restore", metavar="RUN", type=int, help="run to go back to"
    )
    command(readmit)

    command(audit_files, _source_options)
    command(audit_raw)
    parser = command(audit_topics, _topic_options)
    parser.add_argument(
        "--compacted", action="store_true", help="gaps in offsets are no losses"
    )
    command(gate, _threshold_options)

    command(facts)
    parser = command(analyse)
    parser.add_argument(
        "names", metavar="NAME", nargs="+", choices=ANALYSES, help="%(choices)s"
    )
    parser = command(train)
    parser.add_argument("name", choices=[*flight_models.MODELS, forecast.NAME])
    parser.add_argument(
        "--first-test-day",
        type=date.fromisoformat,
        default=flight_models.FIRST_TEST_DAY,
    )
    command(predict, _delivery_options).add_argument(
        "name", choices=flight_models.MODELS
    )
    command(forecast_day).add_argument("day", type=date.fromisoformat)

    command(export, _database_options).add_argument(
        "layers", metavar="LAYER", nargs="+"
    )
    command(tables)
    parser = command(sql)
    parser.add_argument("query")
    parser.add_argument(
        "--layers", nargs="+", help="the layers that it reads; by default all"
    )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its job stopped on purpose."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    lake = Lake(build_session(args.local, dict(args.conf)), args.lake)
    try:
        result = args.run(lake, args)
    except JobError as error:
        print(f"flightlake: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0
