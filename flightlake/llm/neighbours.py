"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each vector's
neighbour list is seeded with its nearest vectors in a few random-hyperplane LSH buckets, plus
enough links that any linked pair in a bucket is at most two hops apart. Each iteration then
compares every vector's neighbours pairwise. A list whose entries all meet the threshold is
saturated, and is enlarged to hold every such neighbour found. After convergence, recall is audited
against a brute-force search, and the graph is reseeded with new buckets while recall is too low.

Identical vectors are deduplicated into one point, so exact duplicates add no search cost. A cluster
of near-duplicates shares one neighbourhood, so its members are assigned to one leader and the
neighbourhood is compared once, in tiles. Points with the same leader are already connected, so the
links among them are counted but not materialized. Only the arithmetic for that count is quadratic
in the cluster size.
"""

import logging
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import acos, ceil, log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.aggregates import sum_partials, total
from flightlake.llm.components import connected_components, with_component
from flightlake.llm.frames import (
    Batches,
    block_count,
    explode_blocks,
    map_partitions,
    sample_rows,
    store,
)
from flightlake.sources.workspace import create_local_df

BUCKET_ROWS, TILE_ROWS = 32, 256
# Target probability that a pair at the threshold collides in no hash table; sets the table count.
SEED_MISS_RATE = 0.002
# The search has converged when at most this fraction of the links are new in an iteration.
CONVERGENCE_THRESHOLD = 1e-4
MAX_SEEDING_ROUNDS = 8
# Materialized links span a near-duplicate cluster in this many hops, so it elects a single leader.
LEADER_HOPS = 3

_EDGE_SCHEMA = "source long, target long, cosine double"
_log = logging.getLogger(__name__)


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    list_size: int = 6,
    min_recall: float = 0.99,
    audit_rows: int = 2000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each id.

    Two vectors are linked when they share a ``label`` and the search finds that their ``embedding``
    cosine similarity, in double precision, is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and that vector is marked ``kept``. ``audit_recall`` is
    the link recall on a sample of ``audit_rows`` vectors: the lower of the micro-average and the
    macro-average over vectors that have true links. A warning is logged if it stays below
    ``min_recall``.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or
    non-finite element. Vectors of different dimensions are never linked. Rows with a null id are
    dropped, and duplicate ids resolve to the greatest valid row. Other columns are ignored, and
    empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    members, points = _deduplicate_vectors(embeddings)
    links, degrees, recall = _NNDescent(points, threshold, list_size).run(
        min_recall, audit_rows
    )

    partial_counts = degrees.union(points.select("id", F.col("copies") - 1))
    link_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n"))
    point_components = store(
        with_component(link_counts, "id", connected_components(links))
    )
    component = F.coalesce("component", "vec_id")
    return members.join(point_components, "id", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audit_recall"),
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from ``vec_id`` to point ``id``, and the distinct points.

    ``space`` identifies a point's (label, dimension) group, and ``n_space`` is that group's size.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    value = F.when(is_valid, F.struct("label", vector.alias("vector")))
    keyed_vectors = store(
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(value).alias("value"))
        .withColumn("key", F.sha2(F.to_json("value"), 256))
    )

    distinct = keyed_vectors.filter("key IS NOT NULL").groupBy("key")
    distinct = distinct.agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
        F.first("value").alias("value"),
    )
    dimension = F.size("value.vector").alias("size")
    distinct = store(distinct.select("key", "id", "copies", "value.*", dimension))
    spaces = distinct.groupBy("label", "size").agg(
        F.min("id").alias("space"), F.count("*").alias("n_space")
    )
    points = distinct.join(store(spaces), ["label", "size"]).drop(
        "key", "label", "size"
    )
    point_id = F.coalesce("id", "vec_id").alias("id")
    members = keyed_vectors.join(distinct, "key", "left").select("vec_id", point_id)
    return members, store(points)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    swapped = {"source": F.col("target"), "target": F.col("source")}
    return edges.unionByName(edges.withColumns(swapped))


def _merge_max_degrees(degrees: DataFrame, new_degrees: DataFrame) -> DataFrame:
    """Keep the maximum degree per id, since every count is a lower bound on the true degree."""
    return store(degrees.union(new_degrees).groupBy("id").agg(F.max("n").alias("n")))


def _estimate_recall(degrees: DataFrame, true_degrees: DataFrame) -> float:
    """Return the lower of micro and macro recall, as one large cluster can dominate the former."""
    n_vectors, n_true = true_degrees.agg(F.count("*"), total("n_true")).first()
    audited_degrees = degrees.join(F.broadcast(true_degrees), "id")
    n_found, recall_sum = audited_degrees.agg(
        total("n"), F.sum(F.col("n") / F.col("n_true"))
    ).first()
    return (
        min(n_found / n_true, (recall_sum or 0) / n_vectors, 1.0) if n_vectors else 1.0
    )


class _Graph(NamedTuple):
    edges: (
        DataFrame  # source, target, cosine and is_new (added in the latest iteration)
    )
    degrees: DataFrame  # id and n, the highest count of linked vectors observed for the point


@dataclass(frozen=True)
class _NNDescent:
    points: DataFrame
    threshold: float
    list_size: int

    @property
    def is_link(self) -> Column:
        return F.col("cosine") >= self.threshold

    def run(
        self, min_recall: float, audit_rows: int
    ) -> tuple[DataFrame, DataFrame, float]:
        """Return the distinct materialized links, the degrees and the audited recall."""
        spark = self.points.sparkSession
        audited = store(
            sample_rows(self.points.select("id", "space", "vector"), audit_rows)
        )
        true_degrees = self._count_true_links(audited)
        empty_edges = create_local_df(spark, [], f"{_EDGE_SCHEMA}, is_new boolean")
        graph = _Graph(empty_edges, create_local_df(spark, [], "id long, n long"))
        for seed in range(MAX_SEEDING_ROUNDS):
            graph = self._settle(
                self._improve(graph, self._buckets(seed), enlarge=False)
            )
            links, degrees = self._results(graph)
            recall = _estimate_recall(degrees, true_degrees)
            if recall >= min_recall:
                break
        else:
            _log.warning(
                "The audited recall is only %.3f after %d seedings",
                recall,
                MAX_SEEDING_ROUNDS,
            )
        return links, degrees, recall

    def _results(self, graph: _Graph) -> tuple[DataFrame, DataFrame]:
        endpoints = F.least("source", "target"), F.greatest("source", "target")
        links = (
            graph.edges.filter(self.is_link).select(*endpoints).toDF("source", "target")
        )
        links = store(links.distinct())
        neighbours = _symmetrize_edges(links).join(self.points, F.expr("target = id"))
        materialized_degrees = neighbours.groupBy("source").sum("copies")
        return links, _merge_max_degrees(graph.degrees, materialized_degrees)

    def _settle(self, graph: _Graph) -> _Graph:
        while True:
            graph = self._improve(
                graph, self._neighbourhoods(graph.edges), enlarge=True
            )
            links = graph.edges.filter(self.is_link)
            n_new, n_links = links.agg(F.count_if("is_new"), F.count("*")).first()
            if n_new <= CONVERGENCE_THRESHOLD * n_links:
                return graph

    def _buckets(self, seed: int) -> DataFrame:
        hash_fn = partial(
            _hash_points, threshold=self.threshold, miss_rate=SEED_MISS_RATE, seed=seed
        )
        buckets = map_partitions(
            self.points, hash_fn, "id long, space long, table long, code long"
        )
        pool = F.xxhash64("space", "table", "code").alias("pool")
        return buckets.select(pool, "id", F.col("id").alias("leader"))

    def _neighbourhoods(self, edges: DataFrame) -> DataFrame:
        """Return candidate pools with a new edge: each leader's followers and their neighbours."""
        edges = _symmetrize_edges(edges)
        leaders = self._leaders(edges.filter(self.is_link))
        pools = store(
            edges.join(leaders, "source", "left")
            .withColumn("id", F.explode(F.array("source", "target")))
            .groupBy(F.coalesce("leader", "source").alias("pool"), "id")
            .agg(F.max("is_new").alias("is_new"))
        )
        return (
            pools.join(
                store(pools.filter("is_new").select("pool").distinct()),
                "pool",
                "left_semi",
            )
            .join(leaders.withColumnRenamed("source", "id"), "id", "left")
            .select("pool", "id", F.coalesce("leader", "id").alias("leader"))
        )

    @staticmethod
    def _leaders(links: DataFrame) -> DataFrame:
        """Map each linked ``source`` to the highest-degree point within ``LEADER_HOPS`` hops."""
        ranks = store(
            links.groupBy("target").agg(F.struct(F.count("*"), "target").alias("rank"))
        )
        for _ in range(LEADER_HOPS):
            candidates = ranks.union(
                links.join(ranks, "target").select("source", "rank")
            )
            ranks = store(candidates.groupBy("target").agg(F.max("rank").alias("rank")))
        return ranks.select("target", "rank.target").toDF("source", "leader")

    def _improve(self, graph: _Graph, pools: DataFrame, enlarge: bool) -> _Graph:
        """Compare the points within each pool and merge the results into the neighbour lists."""
        compare_fn = partial(
            _compare_tiles,
            list_size=self.list_size,
            threshold=self.threshold,
            enlarge=enlarge,
        )
        updates = map_partitions(
            self._tiles(graph.edges, store(pools)),
            compare_fn,
            f"{_EDGE_SCHEMA}, n long",
        )
        merged = store(
            graph.edges.withColumn("is_new", F.lit(False))
            .unionByName(
                updates.withColumn("is_new", F.lit(True)), allowMissingColumns=True
            )
            .groupBy("source", "target")
            .agg(
                F.max("cosine").alias("cosine"),
                F.min("is_new").alias("is_new"),
                *sum_partials("n"),
            )
        )
        edges = merged.filter("target IS NOT NULL").drop("n")
        counts = merged.filter("target IS NULL")
        similarity_window = Window.partitionBy("source").orderBy(
            F.desc("cosine"), "target"
        )
        ranked = edges.withColumn("place", F.row_number().over(similarity_window))
        nearest = ranked.filter(
            (F.col("place") <= self.list_size) & ~self.is_link
        ).drop("place")
        degrees = _merge_max_degrees(graph.degrees, counts.select("source", "n"))
        return _Graph(store(nearest.union(edges.filter(self.is_link))), degrees)

    def _tiles(self, edges: DataFrame, pools: DataFrame) -> DataFrame:
        """Collect the ``members`` of each block pair in a pool. ``floor`` is the cosine cutoff."""
        is_full = F.count("*") >= self.list_size
        cutoffs = edges.groupBy(F.col("source").alias("id")).agg(
            F.when(is_full, F.min("cosine")).alias("floor")
        )
        vectors = self.points.join(cutoffs, "id", "left").fillna(-2, "floor")
        pool_sizes = pools.groupBy("pool").count().filter("count > 1")
        n_blocks = block_count(F.col("count"), TILE_ROWS)
        pool_members = pools.join(store(pool_sizes), "pool").join(vectors, "id")
        pool_members = pool_members.withColumn(
            "block", F.pmod(F.xxhash64("id"), n_blocks)
        )
        tile_key = F.struct(
            "pool", F.least("block", "other"), F.greatest("block", "other")
        )
        is_follower = (F.col("leader") == F.col("pool")).alias("follows")
        member = F.struct(
            "id", "copies", "leader", is_follower, "block", "floor", "vector"
        )
        return (
            pool_members.withColumn("other", explode_blocks(n_blocks))
            .select(tile_key.alias("tile"), member.alias("member"))
            .repartition("tile")
            .groupBy("tile")
            .agg(F.collect_list("member").alias("members"))
            .select("members")
        )

    def _count_true_links(self, audited: DataFrame) -> DataFrame:
        """Return ``id`` and exact link count ``n_true`` for each audited point that has links."""
        count_fn = partial(
            _count_links_brute_force,
            audited=audited.toArrow(),
            threshold=self.threshold,
        )
        counts = map_partitions(self.points, count_fn, "id long, n long")
        return store(counts.groupBy("id").agg(F.sum("n").alias("n_true")))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _group_by_space(points: pa.RecordBatch) -> dict[int, pa.RecordBatch]:
    points = points.sort_by("space")
    spaces, starts = np.unique(points["space"].to_numpy(), return_index=True)
    bounds = pairwise([*starts.tolist(), len(points)])
    return {
        space: points[start:end] for space, (start, end) in zip(spaces.tolist(), bounds)
    }


def _hash_points(
    batches: Batches, threshold: float, miss_rate: float, seed: int
) -> Batches:
    """Yield each point's random-hyperplane hash per table; larger spaces use more hyperplanes."""
    bit_collision_prob = 1 - acos(threshold) / pi
    for batch in batches:
        for points in _group_by_space(batch).values():
            unit_vectors = _normalize_vectors(points["vector"])
            n_bits = (points["n_space"][0].as_py() // BUCKET_ROWS // 2).bit_length()
            n_tables = ceil(
                log(miss_rate) / log(max(1 - bit_collision_prob**n_bits, 1e-9))
            )
            planes = np.random.default_rng(seed).normal(
                size=(n_tables, unit_vectors.shape[1], n_bits)
            )
            for table, bits in enumerate(unit_vectors @ planes > 0):
                codes = {
                    "table": np.full(len(unit_vectors), table),
                    "code": bits @ 2 ** np.arange(n_bits),
                }
                yield pa.record_batch(
                    {"id": points["id"], "space": points["space"], **codes}
                )


def _select_covering_links(
    is_link: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoint indices of enough links to keep every linked pair within two hops.

    Each member keeps the link to its hub, the highest-degree point among itself and its neighbours.
    A link into another hub's group is redirected to that hub where possible, so connected groups
    need few links per member.
    """
    members = np.arange(len(ids))
    is_link_or_self = is_link | np.eye(len(ids), dtype=bool)
    degree_order = np.lexsort([ids, -is_link.sum(axis=1)])
    hubs = degree_order[is_link_or_self[:, degree_order].argmax(axis=1)]
    sources, targets = np.nonzero(is_link & (hubs[:, None] != hubs))
    targets = np.where(is_link_or_self[sources, hubs[targets]], hubs[targets], targets)
    is_selected = np.zeros_like(is_link)
    is_selected[members, hubs] = is_selected[sources, targets] = True
    return np.nonzero(is_selected & is_link)


def _compare_tiles(
    batches: Batches, list_size: int, threshold: float, enlarge: bool
) -> Batches:
    """Yield each member's nearest neighbours in its tile, where they improve its neighbour list.

    When seeding from buckets, also emit the links from ``_select_covering_links``, even if the
    lists are full. With ``enlarge``, also emit a null-target row for each linked follower, holding
    the number of vectors it is linked to.
    """
    for batch in batches:
        *scalar_columns, vectors = batch["members"].values.flatten()
        scalar_columns = [
            column.to_numpy(zero_copy_only=False) for column in scalar_columns
        ]
        results = []
        for start, end in pairwise(batch["members"].offsets.to_pylist()):
            ids, copies, leader, is_follower, block, cutoff = (
                column[start:end] for column in scalar_columns
            )
            unit_vectors = _normalize_vectors(vectors[start:end])
            cosines = unit_vectors @ unit_vectors.T
            np.fill_diagonal(cosines, -np.inf)
            if not enlarge and (is_link := cosines >= threshold).any():
                sources, targets = endpoints = _select_covering_links(is_link, ids)
                results.append(
                    (
                        ids[sources],
                        ids[targets],
                        cosines[endpoints],
                        np.zeros_like(sources),
                    )
                )
            if block.min() != block.max():
                cosines[block[:, None] == block] = -np.inf
            kth = max(len(unit_vectors) - list_size, 0)
            is_selected = cosines >= np.partition(cosines, kth)[:, kth, None]
            is_selected &= cosines > cutoff[:, None]
            if enlarge and (is_link := cosines >= threshold).any():
                is_selected = np.where(is_link, leader[:, None] != leader, is_selected)
                degrees = is_follower * (is_link @ copies)
                linked = np.flatnonzero(degrees)
                results.append(
                    (ids[linked], ids[linked], np.ones(len(linked)), degrees[linked])
                )
            sources, targets = np.nonzero(is_selected)
            results.append(
                (
                    ids[sources],
                    ids[targets],
                    cosines[is_selected],
                    np.zeros_like(sources),
                )
            )
        source, target, cosine, n_links = map(
            np.concatenate, zip(*results, strict=True)
        )
        target = pa.array(target, mask=n_links > 0)
        yield pa.record_batch(
            {"source": source, "target": target, "cosine": cosine, "n": n_links}
        )


def _count_links_brute_force(
    batches: Batches, audited: pa.Table, threshold: float
) -> Batches:
    """Yield each ``audited`` point's exact link count against each batch, omitting zero counts."""
    query_blocks = [
        _group_by_space(block)
        for block in audited.sort_by("space").to_batches(TILE_ROWS)
    ]
    for batch in batches:
        for space, points in _group_by_space(batch).items():
            unit_vectors = _normalize_vectors(points["vector"])
            for queries in (block[space] for block in query_blocks if space in block):
                is_not_self = (
                    queries["id"].to_numpy()[:, None] != points["id"].to_numpy()
                )
                cosines = _normalize_vectors(queries["vector"]) @ unit_vectors.T
                n_links = (is_not_self & (cosines >= threshold)) @ points[
                    "copies"
                ].to_numpy()
                yield pa.record_batch({"id": queries["id"], "n": n_links}).filter(
                    n_links > 0
                )
