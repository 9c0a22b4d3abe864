"""Airport clustering for peer group comparisons."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.filters import drop_incomplete
from flightlake.plans.measures import is_cancelled, is_operated
from flightlake.session import run_concurrently
from flightlake.sources.workspace import materialize

FEATURES = ["avg_departure_delay_min", "avg_taxi_out_min", "cancellation_rate_pct"]

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
N_INITIALIZATIONS = 3


def airport_delay_clusters(
    flights: DataFrame, k: int = 5, min_flights: int = 30
) -> DataFrame:
    """Cluster airports on standardised departure delay, taxi time and cancellation rate."""
    profiles = (
        flights.groupBy("origin_airport")
        .agg(
            F.count("*").alias("flights"),
            F.avg(F.when(is_operated(), F.col("departure_delay"))).alias(FEATURES[0]),
            F.avg(F.when(is_operated(), F.col("taxi_out"))).alias(FEATURES[1]),
            (F.count_if(is_cancelled()) * 100.0 / F.count("*")).alias(FEATURES[2]),
        )
        .filter(F.col("flights") >= min_flights)
        .drop("flights")
    )
    airports = materialize(drop_incomplete(profiles, FEATURES))
    stats = airports.agg(
        *(F.array(F.avg(n), F.stddev_pop(n)).alias(n) for n in FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return airports.withColumn("cluster_id", F.lit(0))

    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    features_df = airports.withColumn("features", array_to_vector(F.array(*scaled)))
    make_kmeans = partial(
        KMeans, k=k, initSteps=k, maxIter=100, predictionCol="cluster_id"
    )
    tasks = [
        partial(make_kmeans(seed=seed).fit, features_df)
        for seed in range(N_INITIALIZATIONS)
    ]
    models = run_concurrently(flights.sparkSession, tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
