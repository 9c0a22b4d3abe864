"""Tests for model accuracy on held-out flights and for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightlake.models import clusters, forecast
from flightlake.models import flights as models
from flightlake.plans.cleaning import clean_flights
from flightlake.plans.measures import is_late, filter_operated
from flightlake.queries import models as queries
from flightlake.schemas import FLIGHTS
from flightlake.session import run_concurrently
from flightlake.sources.inputs import DataFolder
from flightlake.sources.workspace import materialize
from tests.rows import create_clean_flights_df, make_flight

UNSEEN_FLIGHT = make_flight(
    airline="??", origin_airport="QQQ", scheduled_departure=None, month=12
)


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return materialize(clean_flights(DataFolder(spark, data_dir).raw(FLIGHTS)))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


@pytest.mark.parametrize(
    ("kind", "least_area"), [(models.LATE_ARRIVAL, 0.58), (models.CANCELLATION, 0.62)]
)
def test_classifiers_meet_minimum_auc_without_target_leakage(
    spark, lake, flights, kind, least_area
):
    predictions_pdf = models.train_and_predict(kind, flights, lake).toPandas()
    labels = predictions_pdf[kind.outcome]
    scores = predictions_pdf[kind.probability]
    holdout_df = kind.labelled(flights).where(
        F.col("flight_date") >= models.FIRST_TEST_DAY
    )
    assert len(predictions_pdf) == holdout_df.count()
    assert area_under_roc(labels, scores) >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), rel=0.25)
    metrics = dict(lake.read("models", f"{kind.name}_quality").collect())
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(labels, scores), abs=0.005
    )

    disrupted_flight = UNSEEN_FLIGHT | {
        "cancelled": "1",
        "departure_delay": "300",
        "taxi_out": "90",
    }
    scored_df = kind.predict(
        models.load_model(kind, lake),
        create_clean_flights_df(spark, [UNSEEN_FLIGHT, disrupted_flight]),
    )
    first, second = (row[kind.probability] for row in scored_df.collect())
    assert 0 < first == second < 1


def test_regression_outperforms_departure_delay_baseline(spark, lake, flights):
    kind = models.ARRIVAL_DELAY
    predictions_pdf = models.train_and_predict(kind, flights, lake).toPandas()
    mae = (
        (predictions_pdf.predicted_delay_min - predictions_pdf.arrival_delay)
        .abs()
        .mean()
    )
    assert (
        mae
        <= 0.9
        * (predictions_pdf.departure_delay - predictions_pdf.arrival_delay).abs().mean()
    )
    metrics = dict(lake.read("models", "arrival_delay_quality").collect())
    assert metrics["mean_absolute_error"] == pytest.approx(mae)

    leakage_check_df = create_clean_flights_df(
        spark,
        [UNSEEN_FLIGHT, UNSEEN_FLIGHT | {"arrival_delay": "300", "air_time": "500"}],
    )
    first, second = kind.predict(
        models.load_model(kind, lake), leakage_check_df
    ).collect()
    assert first.predicted_delay_min == second.predicted_delay_min

    long_taxi_df = create_clean_flights_df(
        spark, [make_flight(taxi_out=120), make_flight(taxi_out=200)]
    )
    shorter_taxi, longer_taxi = kind.predict(
        models.load_model(kind, lake), long_taxi_df
    ).collect()
    assert (
        longer_taxi.predicted_delay_min - shorter_taxi.predicted_delay_min
        == pytest.approx(80, abs=20)
    )


@pytest.mark.parametrize("kind", models.MODELS.values(), ids=models.MODELS)
def test_models_converge_with_one_coefficient_per_category(flights, kind):
    indexer, *_, model = kind.train(flights).stages
    *_, previous_loss, final_loss = model.summary.objectiveHistory
    assert model.summary.totalIterations < models.MAX_ITERATIONS
    assert previous_loss == pytest.approx(final_loss, rel=1e-5)
    assert model.numFeatures - sum(map(len, indexer.labelsArray)) in (1, 2)


def test_forecast_outperforms_constant_baseline_without_lookahead(lake, flights):
    def run_forecast(df) -> pd.DataFrame:
        forecast_pdf = forecast.daily_delay_forecast(df, lake).toPandas()
        return forecast_pdf.sort_values(
            ["flight_date", "origin_airport"], ignore_index=True
        )

    flight_date = F.col("flight_date")
    train_df = filter_operated(flights, "departure_delay").where(
        flight_date < models.FIRST_TEST_DAY
    )
    [(baseline_rate,)] = train_df.agg(
        F.avg(is_late("departure_delay").cast("int"))
    ).collect()
    forecast_pdf = run_forecast(flights)
    forecast_mse, baseline_mse = (
        np.average(
            (forecast_pdf.late_share - prediction) ** 2, weights=forecast_pdf.flights
        )
        for prediction in (forecast_pdf.forecast_share, baseline_rate)
    )
    assert forecast_mse < baseline_mse

    perturbation_date = date(2015, 11, 10)
    perturbed_delay = F.col("departure_delay") + F.when(
        flight_date >= perturbation_date, 100
    ).otherwise(0)
    perturbed_pdf = run_forecast(flights.withColumn("departure_delay", perturbed_delay))
    is_unchanged = np.isclose(
        perturbed_pdf.forecast_share, forecast_pdf.forecast_share, rtol=0, atol=1e-9
    )
    assert is_unchanged[forecast_pdf.flight_date <= perturbation_date].all()
    assert not is_unchanged[forecast_pdf.flight_date > perturbation_date].all()


def test_single_day_forecast_matches_backtest(lake, flights):
    forecast_date = date(2015, 11, 2)
    columns = ["origin_airport", "forecast_share"]
    backtest_df = forecast.daily_delay_forecast(flights, lake, forecast_date).where(
        F.col("flight_date") == forecast_date
    )
    expected = dict(backtest_df.select(*columns).collect())
    actual = dict(
        forecast.forecast_day(flights, forecast_date).select(*columns).collect()
    )
    assert expected and {
        airport: actual[airport] for airport in expected
    } == pytest.approx(expected)


@pytest.mark.parametrize("history", [[], [make_flight()]])
def test_forecast_falls_back_to_prior_without_history(spark, lake, history):
    [row] = forecast.daily_delay_forecast(
        create_clean_flights_df(spark, [*history, UNSEEN_FLIGHT]), lake
    ).collect()
    assert row.forecast_share == pytest.approx(forecast.PRIOR_LATE_RATE, abs=0.01)


def test_airports_are_assigned_to_nearest_centroid(flights):
    airports_pdf = clusters.airport_delay_clusters(flights).toPandas()
    features = airports_pdf[clusters.FEATURES]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(airports_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == airports_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[airports_pdf.index, airports_pdf.cluster_id].sum()
        <= 0.55 * (scaled_features**2).sum().sum()
    )


@pytest.mark.parametrize(
    "delays", [[7], [7, 7], [1, 1, 1, 2, 90], [0] * 9 + [1, 2, 3, 4000]]
)
def test_small_input_yields_one_cluster_per_distinct_point(spark, delays):
    rows = [
        make_flight(
            origin_airport=f"AA{chr(65 + n)}", departure_delay=delay, taxi_out=10
        )
        for n, delay in enumerate(delays)
    ]
    assignments = clusters.airport_delay_clusters(
        create_clean_flights_df(spark, rows), min_flights=1
    ).collect()
    assert len(assignments) == len(delays)
    assert {row.cluster_id for row in assignments} == set(range(len(set(delays))))


@pytest.mark.parametrize(
    "query",
    [
        queries.late_arrival_classifier,
        queries.cancellation_risk_model,
        queries.arrival_delay_regression,
        queries.daily_delay_forecast,
        queries.airport_delay_clusters,
    ],
)
def test_queries_handle_edge_case_and_empty_input(spark, odd_dir, empty_dir, query):
    tasks = [
        lambda: query(spark, odd_dir).toPandas(),
        lambda: query(spark, empty_dir).toPandas(),
    ]
    edge_case_pdf, empty_pdf = run_concurrently(spark, tasks)
    assert len(edge_case_pdf) > 0 and np.isfinite(edge_case_pdf.iloc[:, -1]).all()
    assert empty_pdf.empty and list(empty_pdf.columns) == list(edge_case_pdf.columns)
