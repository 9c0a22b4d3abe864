"""Test NN-descent against a brute-force all-pairs comparison."""

import numpy as np

from flightlake.llm import neighbours
from flightlake.llm.neighbours import find_embedding_duplicates
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    reference_components,
    with_conflicting_columns,
)


def make_embeddings(spark, rows):
    df = create_local_df(
        spark, list(rows), "vec_id long, embedding array<double>, label int"
    )
    return with_conflicting_columns(df).repartition(3)


def make_clustered_vectors(
    sizes: list[int], noise_scales: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector clusters of the given sizes, with noisy per-cluster binary labels."""
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=32) + rng.normal(0, rng.choice(noise_scales), (n, 32))
        for n in sizes
    ]
    labels = np.repeat(np.arange(len(sizes)), sizes) + (rng.random(sum(sizes)) < 0.1)
    order = rng.permutation(sum(sizes))
    return np.concatenate(clusters)[order], labels[order] % 2


def brute_force_neighbours(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(unit_vectors))
    ]


def run(spark, vectors: np.ndarray, labels: np.ndarray, **options) -> list:
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return sorted(
        find_embedding_duplicates(make_embeddings(spark, rows), **options).collect()
    )


def test_saturated_neighbour_lists_grow_to_find_all_links_in_large_clusters(spark):
    vectors, labels = make_clustered_vectors(
        [700, 150, 40, 9, *[3] * 20, *[1] * 500], [0.0, 0.05, 0.1, 0.14]
    )
    vectors[:400] += np.random.default_rng(1).normal(0, 0.02, (400, 32))
    rows = run(spark, vectors, labels, min_recall=1.0)
    assert [row[:4] for row in rows] == brute_force_neighbours(vectors, labels)
    assert max(row.n_links for row in rows) > 300 and rows[0].audit_recall == 1


def test_links_adjacent_dense_clusters_despite_saturated_neighbour_lists(spark):
    def make_ring(n_clusters: int, cluster_size: int) -> np.ndarray:
        """Generate clusters on a circle, with cosine similarity 0.99 between adjacent clusters."""
        angles = np.repeat(2 * np.pi * np.arange(n_clusters) / n_clusters, cluster_size)
        radius = np.sqrt(0.01 / (1 - np.cos(2 * np.pi / n_clusters)))
        vectors = np.random.default_rng(0).normal(0, 5e-4, (len(angles), 32))
        vectors[:, :2] += radius * np.column_stack([np.cos(angles), np.sin(angles)])
        vectors[:, 2] += np.sqrt(1 - radius**2)
        return vectors

    rings = [make_ring(2, 7), make_ring(8, 7), make_ring(2, 300)]
    vectors = np.concatenate(rings)
    labels = np.repeat(range(3), list(map(len, rings)))
    rows = run(spark, vectors, labels, min_recall=0)
    assert [row[:4] for row in rows] == brute_force_neighbours(vectors, labels)
    assert rows[0].n_links == 13 and sum(row.kept for row in rows) == 3


def test_descent_and_audit_recover_recall_after_poor_seeding(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SEED_MISS_RATE", 0.2)
    vectors, labels = make_clustered_vectors([2] * 1500, [0.13])
    rows = run(spark, vectors, labels, audit_rows=3000)
    expected = brute_force_neighbours(vectors, labels)
    recall = sum(row.n_links for row in rows) / sum(row[1] for row in expected)
    assert all(
        row.n_links <= expected_row[1]
        for row, expected_row in zip(rows, expected, strict=True)
    )
    assert recall >= 0.99 and rows[0].audit_recall == recall


def test_large_cluster_does_not_mask_low_recall_in_small_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SEED_MISS_RATE", 0.4)
    pairs, _ = make_clustered_vectors([2] * 700, [0.13])
    vectors = np.concatenate(
        [pairs, np.random.default_rng(1).normal(1, 0.01, (400, 32))]
    )
    labels = np.zeros(len(vectors), int)
    rows = run(spark, vectors, labels)
    expected = brute_force_neighbours(vectors, labels)
    recalls = [
        row.n_links / expected_row[1]
        for row, expected_row in zip(rows, expected, strict=True)
        if expected_row[1]
    ]
    assert np.mean(recalls) >= 0.99 and np.isclose(
        rows[0].audit_recall, np.mean(recalls)
    )


def test_isolates_invalid_vectors_and_links_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    isolated_ids = [row[0] for row in rows]
    rows += [
        (33, [1.0, 2.0], 1),
        (33, [1.0, 2.0], 1),
        (33, None, 1),
        (32, [1.0, 2.0], 1),
    ]
    rows += [(31, [1e300, 2e300], 1), (None, [1.0, 2.0], 1)]
    rows_by_id = collect_by_id(find_embedding_duplicates(make_embeddings(spark, rows)))
    result = {vec_id: row[1:4] for vec_id, row in rows_by_id.items()}
    expected_duplicates = {31: (2, 31, True), 32: (2, 31, False), 33: (2, 31, False)}
    assert result == {n: (0, n, True) for n in isolated_ids} | expected_duplicates


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_embeddings(spark, [])).collect() == []
