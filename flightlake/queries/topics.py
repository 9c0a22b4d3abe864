"""Queries for the topic pipeline: publishing and the bronze, silver and gold layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.aggregates import total
from flightlake.jobs.topics import (
    DATABASE_SILVER_TABLE,
    GOLD_LAYER,
    SILVER_TABLE,
    TopicJob,
    publish_sources,
    read_by_header,
    read_database_silver,
    run_topic_flow,
)
from flightlake.operators.counts import row_counts, union_with_label, union_all
from flightlake.plans import gold, silver
from flightlake.schemas import DATASETS, FLIGHTS, MANDATORY_COLUMNS
from flightlake.sources.inputs import DataFolder
from flightlake.sources.jdbc import Database
from flightlake.sources.messages import encode_rows
from flightlake.sources.tables import Lake
from flightlake.sources.topics import FolderTopics, KafkaTopics
from flightlake.sources.workspace import create_local_df

# Session config keys that point these queries at external services.
KAFKA_SERVERS_SETTING = "spark.flightlake.kafka.servers"
JDBC_URL_SETTING = "spark.flightlake.jdbc.url"


def read_flights_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each flight CSV file using its own header, and quarantine unparseable lines."""
    lines = DataFolder(spark, data_dir).lines(FLIGHTS)
    return read_by_header(Lake.scratch(spark), lines, FLIGHTS).rows()


def encode_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw flights, airlines and airports as keyed JSON messages, cast to strings."""
    folder = DataFolder(spark, data_dir)
    return union_all(
        encode_rows(folder.raw(dataset), dataset).select(
            F.lit(dataset.name).alias("topic"),
            F.col("msg_key").cast("string"),
            F.col("msg_value").cast("string"),
        )
        for dataset in DATASETS
    )


def publish_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV sources to new topic folders, and count the messages."""
    topics = FolderTopics.scratch(spark)
    counts = publish_sources(
        DataFolder(spark, data_dir).csv_paths, topics, Lake.scratch(spark)
    )
    rows = [*counts.items(), ("total", sum(counts.values()))]
    return create_local_df(spark, rows, "topic string, message_count long")


def broker_topic_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV sources, consume from the earliest offsets, and return both message counts.

    Uses the Kafka cluster in ``spark.flightlake.kafka.servers``, falling back to topic folders
    if it is unset. The ``transport`` column records which was used.
    """
    servers = spark.conf.get(KAFKA_SERVERS_SETTING, None)
    topics = KafkaTopics(spark, servers) if servers else FolderTopics.scratch(spark)
    job = TopicJob(Lake.scratch(spark))
    published = publish_sources(DataFolder(spark, data_dir).csv_paths, topics, job.lake)
    job.bronze.ingest(topics)
    return union_all(
        job.bronze.read(dataset).agg(
            F.lit(dataset.name).alias("topic"),
            F.lit("kafka" if servers else "folder").alias("transport"),
            F.lit(published[dataset.name]).cast("long").alias("published"),
            F.count("*").alias("consumed"),
        )
        for dataset in DATASETS
    )


def _ingest_to_bronze(
    spark: SparkSession, data_dir: str, required: Sequence[str] = MANDATORY_COLUMNS
) -> TopicJob:
    job = TopicJob(Lake.scratch(spark), required)
    job.bronze.ingest(DataFolder(spark, data_dir).topics)
    return job


def topics_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three topics into bronze and return the bronze flights table."""
    return _ingest_to_bronze(spark, data_dir).bronze.read(FLIGHTS)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics, then write and return the deduplicated, enriched flights."""
    return _ingest_to_bronze(spark, data_dir).build_silver()


def silver_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with every column required, dropping rows that contain any null."""
    return _ingest_to_bronze(
        spark, data_dir, required=silver.SILVER_COLUMNS
    ).build_silver()


def _gold_from_silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = _ingest_to_bronze(spark, data_dir)
    job.build_silver()
    return job.build_gold([name])[name]


def silver_airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPIs per airline, computed from silver."""
    return _gold_from_silver(spark, data_dir, gold.AIRLINE_PERFORMANCE)


def silver_airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPIs per origin airport, computed from silver."""
    return _gold_from_silver(spark, data_dir, gold.AIRPORT_DELAY_SUMMARY)


def silver_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPIs per month and weekday, computed from silver."""
    return _gold_from_silver(spark, data_dir, gold.DELAY_BY_MONTH_WEEKDAY)


def _database(spark: SparkSession) -> Database:
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return Database(spark, url) if url else Database.embedded(spark)


def silver_database_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver to a database, overwrite it with the same rows, and read it back.

    Uses the database at ``spark.flightlake.jdbc.url``, falling back to an embedded one.
    """
    database = _database(spark)
    silver_flights = _ingest_to_bronze(spark, data_dir).build_silver()
    database.replace(DATABASE_SILVER_TABLE, silver_flights)
    database.replace(DATABASE_SILVER_TABLE, silver_flights)
    return read_database_silver(database)


def gold_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold to a database twice from the same silver table, and read all rows back.

    Uses the database at ``spark.flightlake.jdbc.url``, falling back to an embedded one.
    """
    database = _database(spark)
    job = _ingest_to_bronze(spark, data_dir)
    job.build_silver()
    for _ in range(2):
        TopicJob(job.lake, database=database).build_gold()
    tables = {f"gold_{name}": database.read(f"gold_{name}") for name in gold.NAMES}
    return union_with_label(tables, "table_name").select(
        *(
            "table_name",
            "airline",
            "airline_name",
            "origin_airport",
            "origin_airport_name",
        ),
        *("origin_city", "origin_state", "month", "day_of_week", "total_flights"),
        *(
            "total_departures",
            "cancelled_flights",
            "cancellation_rate_pct",
            "operated_flights",
        ),
        *("avg_arrival_delay_min", "avg_departure_delay_min", "on_time_rate_pct"),
    )


def topic_flow_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topics through to gold and return the run's persisted quality report."""
    return TopicJob(Lake.scratch(spark)).run(DataFolder(spark, data_dir).topics)


def topics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topics into silver and gold twice, and count each table's rows and flights."""
    job = TopicJob(Lake.scratch(spark))
    topics = DataFolder(spark, data_dir).topics
    job.run(topics)
    job.run(topics)

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        count_columns = [
            c for c in ("total_flights", "total_departures") if c in table.columns
        ]
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (total(*count_columns) if count_columns else F.count("*")).alias(
                "flight_total"
            ),
        )

    tables = {
        f"gold_{name}": job.lake.read(GOLD_LAYER, name) for name in silver.GOLD_PLANS
    }
    tables[DATABASE_SILVER_TABLE] = job.lake.read("silver", SILVER_TABLE)
    return union_all(compute_totals(name, table) for name, table in tables.items())


def stream_elt_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full topic pipeline from the CSV sources, and count the rows at every stage."""
    job = TopicJob(Lake.scratch(spark))
    topics = FolderTopics.scratch(spark)
    run_topic_flow(DataFolder(spark, data_dir).csv_paths, topics, job)
    stages = {
        "topic": {dataset.name: topics.read(dataset) for dataset in DATASETS},
        "bronze": {dataset.name: job.bronze.read(dataset) for dataset in DATASETS},
        "silver": {SILVER_TABLE: job.lake.read("silver", SILVER_TABLE)},
        "gold": {name: job.lake.read(GOLD_LAYER, name) for name in silver.GOLD_PLANS},
    }
    return union_all(
        row_counts(tables, "dataset").select(F.lit(stage).alias("stage"), "*")
        for stage, tables in stages.items()
    )
