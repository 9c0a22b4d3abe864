"""Readers for the tables in a data folder, either raw or cleaned on the fly."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.plans import cleaning
from flightlake.schemas import AIRLINES, AIRPORTS, FLIGHTS
from flightlake.sources.inputs import DataFolder


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).raw(FLIGHTS)


def raw_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).raw(AIRLINES)


def raw_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).raw(AIRPORTS)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_flights(raw_flights(spark, data_dir))


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_airlines(raw_airlines(spark, data_dir))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_airports(raw_airports(spark, data_dir))
