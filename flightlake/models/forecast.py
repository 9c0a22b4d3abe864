"""A day-ahead forecast of each airport's late departure rate."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials
from flightlake.functions.numbers import clip
from flightlake.models.flights import FIRST_TEST_DAY, save_model_metrics
from flightlake.plans.measures import is_late, filter_operated
from flightlake.sources.tables import Lake
from flightlake.sources.workspace import materialize

NAME = "daily_delay"

# The late rate assumed when there is no flight history.
PRIOR_LATE_RATE = 0.2

# Smoothing strength: at this many flights, the observed rate and its prior have equal weight.
PRIOR_FLIGHTS = 30

FEATURES = ["airport_usual", "airport_recent", "network_recent", "network_weekday"]


def daily_delay_forecast(
    flights: DataFrame, lake: Lake, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return actual and forecast late rates per airport and day from ``first_test_day`` onwards.

    The result is written to ``models.daily_delay_predictions``. Its flight-weighted mean squared
    error, and that of a constant baseline, are written to ``models.daily_delay_quality``.
    """
    counts = materialize(_daily_counts(flights))
    table = lake.table("models", f"{NAME}_predictions")
    forecast = table.replace(_forecast(counts, first_test_day))
    train_df = counts.filter(F.col("flight_date") < F.lit(first_test_day))
    baseline_rate = train_df.agg(F.try_divide(F.sum("late"), F.sum("flights"))).first()[
        0
    ]

    def weighted_mse(prediction: Column) -> Column:
        squared_error = (F.col("late_share") - prediction) ** 2
        return F.try_divide(F.sum(squared_error * F.col("flights")), F.sum("flights"))

    metrics = forecast.agg(
        weighted_mse(F.col("forecast_share")).alias("squared_error"),
        weighted_mse(F.lit(baseline_rate).cast("double")).alias("error_of_constant"),
    )
    save_model_metrics(lake, NAME, metrics.first().asDict())
    return forecast


def forecast_day(flights: DataFrame, day: date) -> DataFrame:
    """Forecast the late rate on ``day`` for each airport with earlier departures."""
    history = materialize(
        _daily_counts(flights.filter(F.col("flight_date") < F.lit(day)))
    )
    placeholders = {"flight_date": F.lit(day), "flights": F.lit(0), "late": F.lit(0)}
    future_df = history.select("origin_airport").distinct().withColumns(placeholders)
    return _forecast(history.unionByName(future_df), day).drop("flights", "late_share")


def _daily_counts(flights: DataFrame) -> DataFrame:
    return (
        filter_operated(flights, "flight_date", "departure_delay")
        .groupBy("origin_airport", "flight_date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_late("departure_delay")).alias("late"),
        )
    )


def _forecast(counts: DataFrame, start_date: date) -> DataFrame:
    """Forecast the late rate as the historical network rate plus a predicted residual.

    Features use strictly earlier days. The regression is fitted on days before ``start_date`` and
    applied from that date onwards.
    """
    daily = materialize(_with_features(counts))
    daily = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(daily)
    is_train = F.col("flight_date") < F.lit(start_date)
    residual = F.col("late_share") - F.col("network_usual")
    train_df = daily.filter(is_train).withColumn("label", residual)
    test_df = daily.filter(~is_train)
    if train_df.agg(F.stddev_pop("label") > 1e-6).first()[0]:
        estimator = LinearRegression(
            weightCol="flights", fitIntercept=False, regParam=1e-4
        )
        predictions = estimator.fit(train_df).transform(test_df)
    else:
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    late_rate = clip(F.col("network_usual") + F.col("prediction"), 0.0, 1.0)
    return predictions.select(
        "origin_airport",
        "flight_date",
        "flights",
        "late_share",
        late_rate.alias("forecast_share"),
    )


def _with_features(counts: DataFrame) -> DataFrame:
    """Add lagged late rate features. Window partitions stay small, with one row per day."""
    baseline = F.col("network_usual")
    network_features = (
        counts.groupBy("flight_date")
        .agg(*sum_partials("flights", "late"))
        .withColumn(
            "network_usual",
            _smoothed_late_rate(_lookback_window(), F.lit(PRIOR_LATE_RATE)),
        )
        .select(
            "flight_date",
            baseline,
            (_smoothed_late_rate(_lookback_window(days=14), baseline) - baseline).alias(
                "network_recent"
            ),
            (
                _smoothed_late_rate(
                    _lookback_window(F.weekday("flight_date")), baseline
                )
                - baseline
            ).alias("network_weekday"),
        )
    )
    airport = F.col("origin_airport")
    airport_rate = _smoothed_late_rate(_lookback_window(airport), baseline)
    return counts.join(network_features, "flight_date").withColumns(
        {
            "late_share": F.try_divide("late", "flights"),
            "airport_usual": airport_rate - baseline,
            "airport_recent": _smoothed_late_rate(
                _lookback_window(airport, days=2), airport_rate
            )
            - airport_rate,
        }
    )


def _lookback_window(*keys: Column, days: int | None = None) -> WindowSpec:
    start = Window.unboundedPreceding if days is None else -days
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(start, -1)
    )


def _smoothed_late_rate(window: WindowSpec, prior_rate: Column) -> Column:
    """Return the late rate over ``window``, shrunk towards ``prior_rate`` for small samples."""
    late, flights = (
        F.coalesce(F.sum(name).over(window), F.lit(0)) for name in ("late", "flights")
    )
    return (late + PRIOR_FLIGHTS * prior_rate) / (flights + PRIOR_FLIGHTS)
