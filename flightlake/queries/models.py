"""Model queries. Predictive models train on data before October 2015 and test on the rest."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.models import clusters, forecast
from flightlake.models.flights import (
    ARRIVAL_DELAY,
    CANCELLATION,
    LATE_ARRIVAL,
    train_and_predict,
)
from flightlake.queries._tables import flights
from flightlake.sources.tables import Lake


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test-set flight's probability of late arrival from schedule features."""
    return train_and_predict(
        LATE_ARRIVAL, flights(spark, data_dir), Lake.scratch(spark)
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test-set flight's probability of cancellation from schedule features."""
    return train_and_predict(
        CANCELLATION, flights(spark, data_dir), Lake.scratch(spark)
    )


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test-set flight's arrival delay from features available at take-off."""
    return train_and_predict(
        ARRIVAL_DELAY, flights(spark, data_dir), Lake.scratch(spark)
    )


def daily_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's share of late flights one day ahead over the test period."""
    return forecast.daily_delay_forecast(flights(spark, data_dir), Lake.scratch(spark))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into five clusters using data from the full period."""
    return clusters.airport_delay_clusters(flights(spark, data_dir))
