"""Connected components using the large-star/small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).

Neighbours are only aggregated to their minimum and joined, never collected, so node degree is
unbounded. Each pass is materialized, so losing an executor only recomputes the current pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.frames import store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id reachable from it.

    ``pairs`` is an edge list with two id columns. The smallest node of each component is omitted.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = store(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.toDF("node", "component")


def with_component(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in column ``key``, defaulting to the node's own id."""
    joined = df.join(components.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("component", F.coalesce("component", key))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Materialize the minimum neighbours, as Spark cannot split skewed joins on an aggregate."""
    return store(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that endpoint's minimum neighbour, if smaller."""
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = edges.join(_find_min_neighbours(edges), "high")
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter("is_high = 1 AND edges > 1").count() == 0
