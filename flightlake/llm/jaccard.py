"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Candidates come from prefix filtering with token combinations, following Wang et al., "Local
Similarity Search for Unstructured Text" (2016). Shingles are sorted by ascending frequency. Two
similar sets must share one of their first few shingles, but a frequent shingle also matches many
unrelated sets. A longer prefix guarantees two or three shared shingles, so frequent shingles are
indexed only in combinations, which are more selective.

1. Prune documents with too many unique shingles, and deduplicate identical sets.
2. Build an inverted index on the prefix signatures of the remaining sets.
3. Verify each document against one hub document, which connects a group of any size in linear work.
4. Verify the remaining cross-component pairs that share a signature, using a tiled join.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, count, pairwise
from math import inf
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.components import connected_components, with_component
from flightlake.llm.frames import (
    block_count,
    broadcast_if_small,
    quoted_columns,
    explode_blocks,
    map_batches,
    store,
    texts,
)
from flightlake.llm.shingles import compute_overlap_bounds, build_shingle_sets
from flightlake.sources.workspace import create_local_df

# Shingles found in up to 16 sets are indexed individually, up to 256 in pairs, the rest in triples.
FREQUENCY_CLASS_LIMITS = (16, 256)
TILE_ROWS = 500


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_rows`` for each ID in ``docs``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set contains
    its distinct ``width``-word n-grams, or one shingle of all its words if it is shorter. Documents
    match when their Jaccard similarity is at least ``percent`` %, and ``component_id`` is the
    smallest ID in the connected component of matches. Shingles are compared by 64-bit hash.

    Null or blank text has an empty set and never matches. Text is never truncated. Rows with a null
    ID are dropped. Rows with the same ID are treated as one document using their largest set, and
    ``n_rows`` counts them. Other columns are ignored. Empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    docs = texts(docs).filter(F.col("doc_id").isNotNull())
    bounds = store(compute_overlap_bounds(docs, width))
    candidates = bounds.filter(
        f"n_shingles > 0 AND 100 * most_shared >= {percent} * n_shingles"
    )
    candidates = docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    canonical_ids, shingle_sets = _deduplicate_sets(
        store(build_shingle_sets(candidates, width))
    )

    components = _find_components(
        store(_build_postings(shingle_sets, percent)), shingle_sets, percent
    )
    row_counts = docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    return (
        bounds.join(
            with_component(canonical_ids, "original", components), "doc_id", "left"
        )
        .join(row_counts, "doc_id")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", "n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ID in each group from ``find_near_duplicate_groups``.

    All columns and all rows with a null ID are preserved. Among rows with the same ID, the one with
    the longest text is kept.
    """
    groups = find_near_duplicate_groups(docs, width, percent)
    affected = store(groups.filter("doc_id != component_id OR n_rows > 1"))
    repeated_ids = affected.filter("doc_id = component_id").select("doc_id")
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_rows = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    sort_key = F.struct(F.length("text"), F.col("text"))
    longest = repeated_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), sort_key).alias("row")
    )
    return unaffected.unionByName(longest.select("row.*")).select(*quoted_columns(docs))


def compute_prefix_signatures(
    size: int, shingles: Sequence[int], frequencies: Sequence[int], percent: int
) -> dict[int, int]:
    """Map each prefix signature of a set to its reach, given its shared shingles in global order.

    A signature's reach is the size of the largest matching set for which it could be the first
    shared signature.

    Each high-frequency class is hash-partitioned into buckets, and shingles are only combined
    within a bucket, so the signature count stays proportional to the set size. For a pair of sets,
    bucketing depends on the smaller size, rounded down to a power of two. If the sets share no
    signature so far, they share fewer than k shingles in each bucket of class k, so each additional
    shingle in that bucket lowers ``max_overlap`` by one. The prefix ends once this bound is too low
    for any match.
    """
    min_overlap = -(-percent * size // 100)
    signatures: dict[int, int] = {}
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        # Use few enough buckets that matching sets must share a full combination in one of them.
        n_buckets = (percent << level) // 400
        buckets = defaultdict(list)
        max_overlap = len(shingles)
        for shingle, frequency in zip(shingles, frequencies, strict=True):
            if max_overlap < min_overlap:
                break
            reach = (100 + percent) * max_overlap // percent - size
            n_others = (
                bisect_left(FREQUENCY_CLASS_LIMITS, frequency) if n_buckets else 0
            )
            bucket = buckets[n_others, shingle % n_buckets] if n_others else []
            for others in combinations(bucket, n_others):
                signature = reduce(xor, others, shingle)
                signatures[signature] = max(reach, signatures.get(signature, 0))
            max_overlap -= len(bucket) >= n_others
            bucket.append(shingle)
    return signatures


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets.

    Returns a mapping from ``doc_id`` to its canonical ID (``original``, the smallest ID with an
    identical set), and the sets of the canonical documents.
    """
    digests = sets.groupBy("doc_id").agg(
        F.max(F.struct("size", "digest"))["digest"].alias("digest")
    )
    min_ids = store(digests.groupBy("digest").agg(F.min("doc_id").alias("original")))
    canonical_ids = digests.join(min_ids, "digest").select("doc_id", "original")
    canonical_sets = sets.join(
        min_ids.toDF("digest", "doc_id"), ["doc_id", "digest"], "left_semi"
    )
    return canonical_ids, store(
        canonical_sets.dropDuplicates(["doc_id", "digest"]).drop("digest")
    )


def _build_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build the inverted index, with columns ``signature``, ``doc_id``, ``size`` and ``reach``."""
    exploded = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shared = (
        exploded.join(store(frequencies.filter("frequency > 1")), "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(F.collect_list(F.struct("frequency", "shingle")).alias("shared"))
        .filter(100 * F.size("shared").cast("long") >= percent * F.col("size"))
    )
    schema = "signature long, doc_id long, size long, reach long"
    return map_batches(
        shared, partial(_compute_batch_signatures, percent=percent), schema
    )


def _compute_batch_signatures(batch: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    shared = batch["shared"]
    frequencies, shingles = (field.to_numpy() for field in shared.values.flatten())
    row_indices, signatures, reaches = [], [], []
    for row_idx, (start, end) in enumerate(pairwise(shared.offsets.to_pylist())):
        order = start + np.lexsort([shingles[start:end], frequencies[start:end]])
        size = batch["size"][row_idx].as_py()
        reach_by_signature = compute_prefix_signatures(
            size, shingles[order].tolist(), frequencies[order].tolist(), percent
        )
        row_indices += [row_idx] * len(reach_by_signature)
        signatures += reach_by_signature.keys()
        reaches += reach_by_signature.values()
    documents = batch.select(["doc_id", "size"]).take(pa.array(row_indices, pa.int32()))
    columns = [
        pa.array(signatures, pa.int64()),
        *documents.columns,
        pa.array(reaches, pa.int64()),
    ]
    return pa.record_batch(columns, names=["signature", "doc_id", "size", "reach"])


def _find_components(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find the connected components of the similarity graph.

    Hub passes repeat while they substantially reduce the work left for the final exhaustive pass.
    """
    components = create_local_df(sets.sparkSession, [], "node long, component long")
    pair_budget, prev_n_pairs = postings.count(), inf
    for iteration in count():
        labelled = with_component(postings, "doc_id", components)
        signatures = store(_find_unresolved_signatures(labelled, iteration))
        n_pairs = signatures.agg(
            F.sum(F.col("n_outside").cast("double") * F.col("n"))
        ).first()[0]
        if n_pairs is None:
            return components
        members = labelled.join(signatures, "signature")
        members = store(members.filter("reach >= least_size AND size <= most_reach"))
        is_final = iteration > 0 and (
            n_pairs <= pair_budget or n_pairs > 0.75 * prev_n_pairs
        )
        candidates = (
            _generate_remaining_pairs(members)
            if is_final
            else _generate_hub_pairs(members)
        )
        edges = store(_verify_pairs(candidates, sets, percent))
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        if is_final:
            return components
        postings = members.select(*postings.columns)
        prev_n_pairs = n_pairs


def _find_unresolved_signatures(labelled: DataFrame, iteration: int) -> DataFrame:
    """Find signatures whose documents span multiple components, and select a hub for each.

    The first iteration selects the most representative document, which has the fewest rarer
    shingles and therefore the highest relative reach. Later iterations select hubs pseudo-randomly.
    """
    score = (
        F.xxhash64("doc_id", F.lit(iteration))
        if iteration
        else F.col("reach") / F.col("size")
    )
    hub = F.struct(
        (-score.cast("double")).alias("rank"), "doc_id", "size", "reach", "component"
    )
    component_stats = labelled.groupBy("signature", "component").agg(
        F.count("*").alias("rows"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.min(hub).alias("hub"),
    )
    signatures = component_stats.groupBy("signature").agg(
        F.sum("rows").alias("n"),
        (F.sum("rows") - F.max("rows")).alias("n_outside"),
        F.max_by("component", "rows").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("hub").alias("hub"),
    )
    return signatures.filter("n_outside > 0 AND most_reach >= least_size")


def _is_candidate_pair(one: str, other: str) -> Column:
    return F.expr(
        f"{one}.component != {other}.component"
        f" AND {one}.size <= {other}.reach AND {other}.size <= {one}.reach"
    )


def _generate_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with the hub of its most frequent eligible signature."""
    candidates = members.alias("member").filter(_is_candidate_pair("member", "hub"))
    best_hub = F.min(F.struct(-F.col("n"), F.col("hub.rank"), F.col("hub.doc_id")))
    return candidates.groupBy("doc_id").agg(best_hub["doc_id"].alias("partner"))


def _generate_remaining_pairs(members: DataFrame) -> DataFrame:
    """Generate all candidate pairs that could still merge two components.

    Pairs within a signature's largest component are never generated. To limit skew, hot signatures
    are split into tiles, so a task gets at most about ``TILE_ROWS`` of a signature's documents from
    each side of the join.
    """
    n_blocks = {
        "row": block_count(F.col("n_outside"), TILE_ROWS),
        "column": block_count(F.col("n"), TILE_ROWS),
    }

    def tile(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.select(
            *("signature", "doc_id", "size", "reach", "component", "largest"),
            F.pmod(F.xxhash64("doc_id"), n_blocks[hash_axis])
            .cast("int")
            .alias(hash_axis),
            explode_blocks(n_blocks[replicate_axis]).alias(replicate_axis),
        )

    left = tile(members.filter("component != largest"), "row", "column").alias("one")
    pairs = left.join(
        tile(members, "column", "row").alias("other"), ["signature", *n_blocks]
    )
    is_canonical_order = F.expr(
        "other.component = other.largest OR one.doc_id < other.doc_id"
    )
    pairs = pairs.filter(_is_candidate_pair("one", "other") & is_canonical_order)
    return pairs.select("one.doc_id", F.col("other.doc_id").alias("partner")).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``pairs`` that meet the Jaccard similarity threshold.

    The join on ``partner`` runs last, when a hot key's partition is large enough to be split.
    """
    partners = sets.select(
        F.col("doc_id").alias("partner"), F.col("shingles").alias("others")
    )
    joined = pairs.join(sets.select("doc_id", "shingles"), "doc_id").join(
        partners, "partner"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("others")
    return joined.filter((100 + percent) * overlap >= percent * size_sum).select(
        "doc_id", "partner"
    )
