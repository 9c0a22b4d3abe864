"""Flight-level models that predict late arrival, cancellation and arrival delay.

Flights with identical features and label are aggregated into one weighted row before training, so
iteration cost does not depend on the flight count. Each category has its own coefficient; null and
unseen categories have none. Training runs until the loss converges.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.errors import MissingSourceError
from flightlake.functions.dates import clock_minutes
from flightlake.operators.counts import group_count
from flightlake.operators.filters import drop_incomplete
from flightlake.plans.measures import is_late, filter_operated
from flightlake.schemas import FLIGHT_KEY
from flightlake.sources import files
from flightlake.sources.tables import Lake
from flightlake.sources.workspace import materialize, create_local_df

log = logging.getLogger(__name__)

FIRST_TEST_DAY = date(2015, 10, 1)

TOLERANCE = 1e-6
# Safety limit for a fit that never converges; reaching it logs a warning.
MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class Classifier:
    """Estimates the ``probability`` of a boolean ``outcome`` from schedule features only.

    ``labelled`` selects the flights with a known outcome. ``penalty`` is the ridge penalty on the
    total loss, so its effect shrinks as the number of flights grows.
    """

    name: str
    outcome: str
    probability: str
    labelled: Callable[[DataFrame], DataFrame]
    penalty: float

    def train(self, flights: DataFrame) -> PipelineModel:
        features = _schedule_features()
        label = F.col(self.outcome).cast("double").alias("label")
        weighted_df = group_count(
            self.labelled(flights), [*_alias_features(features), label], "weight"
        )
        # One pseudo-observation per class keeps the model defined when a class is missing.
        return _fit(
            LogisticRegression(), weighted_df, [0.0, 1.0], list(features), self.penalty
        )

    def predict(self, model: PipelineModel, flights: DataFrame) -> DataFrame:
        scored = model.transform(flights.withColumns(_schedule_features()))
        probability = vector_to_array(F.col("probability"))[1]
        return scored.select(*flights.columns, probability.alias(self.probability))

    def test(self, model: PipelineModel, flights: DataFrame) -> DataFrame:
        predictions = self.predict(model, self.labelled(flights))
        return predictions.select(*FLIGHT_KEY, self.outcome, self.probability)

    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        label = F.col(self.outcome).cast("double").alias("label")
        actual_rate, mean_prob = predictions.agg(
            F.avg(label), F.avg(self.probability)
        ).first()
        auc = None
        if actual_rate not in (None, 0, 1):
            score = F.round(self.probability, 4).alias("score")
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="score", weightCol="weight"
            )
            auc = evaluator.evaluate(group_count(predictions, [score, label], "weight"))
        return {
            "area_under_roc": auc,
            "actual_rate": actual_rate,
            "mean_probability": mean_prob,
        }


LATE_ARRIVAL = Classifier(
    name="late_arrival",
    outcome="is_late",
    probability="late_probability",
    labelled=lambda flights: filter_operated(flights, "arrival_delay").withColumn(
        "is_late", is_late("arrival_delay")
    ),
    penalty=20,
)
CANCELLATION = Classifier(
    name="cancellation",
    outcome="cancelled",
    probability="cancel_probability",
    labelled=lambda flights: drop_incomplete(flights, ["cancelled"]),
    penalty=5,
)


@dataclass(frozen=True)
class ArrivalDelayRegression:
    """Predicts arrival delay at take-off as the departure delay plus the subsequent change.

    Huber loss makes the fit robust to outliers that incur hours of delay in flight.
    """

    name: str = "arrival_delay"
    penalty: float = 10

    def train(self, flights: DataFrame) -> PipelineModel:
        features = _takeoff_features()
        delay_change = F.col("arrival_delay").cast("long") - F.col("departure_delay")
        labelled = filter_operated(flights, "departure_delay", "arrival_delay")
        label = delay_change.cast("double").alias("label")
        weighted_df = group_count(
            labelled, [*_alias_features(features), label], "weight"
        )
        # Two pseudo-observations keep the model defined when the data is constant or empty.
        estimator = LinearRegression(loss="huber")
        return _fit(estimator, weighted_df, [-1.0, 1.0], list(features), self.penalty)

    def predict(self, model: PipelineModel, flights: DataFrame) -> DataFrame:
        scored = model.transform(flights.withColumns(_takeoff_features()))
        predicted_delay = F.col("departure_delay") + F.col("prediction")
        return scored.select(
            *flights.columns, predicted_delay.alias("predicted_delay_min")
        )

    def test(self, model: PipelineModel, flights: DataFrame) -> DataFrame:
        delay_cols = ["departure_delay", "arrival_delay"]
        predictions = self.predict(model, filter_operated(flights, *delay_cols))
        return predictions.select(*FLIGHT_KEY, *delay_cols, "predicted_delay_min")

    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        actual = F.col("arrival_delay").cast("double")
        metrics = predictions.agg(
            F.avg(F.abs(actual - F.col("predicted_delay_min"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(actual - F.col("departure_delay"))).alias(
                "error_of_departure_delay"
            ),
        )
        return metrics.first().asDict()


ARRIVAL_DELAY = ArrivalDelayRegression()

FlightModel = Classifier | ArrivalDelayRegression
MODELS = {spec.name: spec for spec in (LATE_ARRIVAL, CANCELLATION, ARRIVAL_DELAY)}


def train_and_predict(
    spec: FlightModel,
    flights: DataFrame,
    lake: Lake,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train on the cleaned flights before ``first_test_day`` and return predictions for the rest.

    The model is saved and reloaded before evaluation. It is stored in the lake's ``models`` layer
    along with its previous versions, predictions and metrics.
    """
    is_train = F.col("flight_date") < F.lit(first_test_day)
    _save_model(spec, spec.train(flights.filter(is_train)), lake)
    predictions = spec.test(load_model(spec, lake), flights.filter(~is_train))
    predictions = lake.table("models", f"{spec.name}_predictions").replace(predictions)
    save_model_metrics(lake, spec.name, spec.quality(predictions))
    return predictions


def score(spec: FlightModel, flights: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite ``models.<name>_scores`` with the cleaned ``flights`` and their predictions."""
    scored = spec.predict(load_model(spec, lake), flights)
    return lake.table("models", f"{spec.name}_scores").replace(scored)


def _save_model(spec: FlightModel, model: PipelineModel, lake: Lake) -> None:
    """Save a new model version. The previous one stays current until the write completes."""
    model_dir = lake.path("models", spec.name)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(f"{model_dir}/{version}")
    files.write_text(lake.spark, f"{model_dir}/current", version)


def load_model(spec: FlightModel, lake: Lake) -> PipelineModel:
    """Load the latest model saved by ``train_and_predict``, for use with ``spec.predict``."""
    model_dir = lake.path("models", spec.name)
    version = files.read_text(lake.spark, f"{model_dir}/current")
    if not version:
        raise MissingSourceError(f"No trained model lies at {model_dir}")
    return PipelineModel.load(f"{model_dir}/{version}")


def save_model_metrics(lake: Lake, name: str, metrics: dict[str, float | None]) -> None:
    log.info("Quality of the %s model on the test period: %s", name, metrics)
    metrics_df = create_local_df(
        lake.spark, list(metrics.items()), "metric string, value double"
    )
    lake.table("models", f"{name}_quality").replace(metrics_df.coalesce(1))


def _schedule_features() -> dict[str, Column]:
    minutes = clock_minutes(F.col("scheduled_departure"))
    # Cyclical month encoding that peaks in January and generalises to unseen months.
    seasonality = F.cos((F.month("flight_date") - 1) * (math.pi / 6))
    return {
        "carrier": F.col("airline"),
        "origin": F.col("origin_airport"),
        "weekday": F.weekday("flight_date").cast("string"),
        "hours_from_noon": _impute_zero((F.floor(minutes / 60) - 12) / 6),
        "winter": _impute_zero(seasonality),
    }


def _takeoff_features() -> dict[str, Column]:
    return {
        "carrier": F.col("airline"),
        "origin": F.col("origin_airport"),
        "taxi": _impute_zero((F.col("taxi_out") - 15.0) / 5),
    }


def _impute_zero(value: Column) -> Column:
    """Replace nulls with 0, which is neutral because numeric features are centred."""
    return F.coalesce(value, F.lit(0.0))


def _alias_features(features: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in features.items()]


def _fit(
    estimator: Estimator,
    weighted_df: DataFrame,
    prior_labels: list[float],
    features: list[str],
    penalty: float,
) -> PipelineModel:
    categorical_cols = [name for name, dtype in weighted_df.dtypes if dtype == "string"]
    numeric_cols = [name for name in features if name not in categorical_cols]
    prior_rows = [(label, 1) for label in prior_labels]
    # Cleaned codes are never blank, so these rows share no category coefficient with real flights.
    prior_df = create_local_df(
        weighted_df.sparkSession, prior_rows, "label double, weight long"
    ).withColumns(
        dict.fromkeys(categorical_cols, F.lit(" "))
        | dict.fromkeys(numeric_cols, F.lit(0.0))
    )
    train_df = materialize(weighted_df.unionByName(prior_df).hint("rebalance"))
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        # Null and unseen categories take the last index, so they encode as all zeros.
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=True),
        VectorAssembler(inputCols=vector_cols + numeric_cols, outputCol="features"),
        estimator.setParams(
            weightCol="weight",
            regParam=penalty / total_weight,
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        log.warning("The loss had not settled after %d iterations", MAX_ITERATIONS)
    return model
