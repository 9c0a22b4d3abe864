"""Helpers for building small test inputs. All flights, carriers and airports are synthetic."""

import csv
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightlake.plans.cleaning import clean_flights
from flightlake.schemas import (
    AIRLINES,
    AIRPORTS,
    FLIGHTS,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    Dataset,
)
from flightlake.sources.workspace import create_local_df

DEFAULT_FLIGHT = {
    "year": 2015,
    "month": 1,
    "day": 1,
    "day_of_week": 4,
    "airline": "AA",
    "flight_number": 1,
    "tail_number": "N1",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "scheduled_departure": "0800",
    "scheduled_time": 60,
    "departure_delay": 0,
    "arrival_delay": 0,
    "diverted": 0,
    "cancelled": 0,
}
SAMPLE_AIRLINE = {"iata_code": "AA", "airline": "Alpha"}
SAMPLE_AIRPORT = {
    "iata_code": "AAA",
    "airport": "First Field",
    "city": "Onetown",
    "state": "ON",
    "country": "XYZ",
    "latitude": "10.5",
    "longitude": "-20",
}


def make_flight(**overrides) -> dict[str, str | None]:
    """Build a raw flight record from on-time defaults, with ``overrides`` applied."""
    values = dict.fromkeys(FLIGHTS.columns) | DEFAULT_FLIGHT | overrides
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def raw(spark: SparkSession, dataset: Dataset, records: Iterable[Mapping]) -> DataFrame:
    rows = [[record.get(name) for name in dataset.columns] for record in records]
    return create_local_df(spark, rows, dataset.raw_schema.toDDL())


def create_clean_flights_df(
    spark: SparkSession, flights: Iterable[Mapping]
) -> DataFrame:
    return clean_flights(raw(spark, FLIGHTS, flights))


def lines(spark: SparkSession, **files: list[str]) -> DataFrame:
    rows = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    return create_local_df(spark, rows, LINE_SCHEMA.toDDL()).selectExpr(
        "*", "0 AS split"
    )


def as_json(record: Mapping) -> bytes:
    return json.dumps(
        {name.upper(): value or "" for name, value in record.items()}
    ).encode()


def create_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None], start_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of messages with consecutive offsets in a single topic partition."""
    rows = [
        (offset, 0, datetime(2015, 1, 2), b"1", payload)
        for offset, payload in enumerate(payloads, start_offset)
    ]
    return create_local_df(spark, rows, MESSAGE_SCHEMA.toDDL())


def write_sources(
    folder: Path,
    flights: Iterable[Mapping],
    airlines=(SAMPLE_AIRLINE,),
    airports=(SAMPLE_AIRPORT,),
) -> dict[str, str]:
    """Write the three source CSV files and return their paths, keyed by dataset name."""
    paths = {}
    for dataset, records in {
        FLIGHTS: flights,
        AIRLINES: airlines,
        AIRPORTS: airports,
    }.items():
        paths[dataset.name] = str(folder / f"{dataset.name}.csv")
        with open(paths[dataset.name], "w", newline="", encoding="utf-8") as file:
            rows = (
                [record.get(name) for name in dataset.columns] for record in records
            )
            csv.writer(file).writerows([dataset.field_names, *rows])
    return paths


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct row over ``columns`` (default: all) for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def write_uncommitted(df: DataFrame, folder: str) -> None:
    """Write uncommitted output to ``folder``, simulating a job killed just before its commit."""
    df.write.parquet(f"{folder}/_temporary/0/task_201501010000_0001_m_000000")
