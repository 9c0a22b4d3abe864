"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlake.llm import jaccard, queries
from flightlake.llm.components import connected_components
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_text_df,
    reference_components,
    random_words,
)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> dict:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = reference_components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }


def collect_components(groups) -> dict:
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(groups).items()
    }


def make_near_duplicates(seed: int) -> list[str]:
    """Generate clusters by randomly editing earlier texts, many near the similarity threshold."""
    rng, texts = Random(seed), []
    shared_passage = random_words(rng, 50)
    for length, cluster_size in [
        (3, 6),
        (9, 12),
        (30, 40),
        (70, 300),
        (140, 40),
        (600, 10),
    ]:
        cluster = [random_words(rng, length) + shared_passage * (length > 100)]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            for _ in range(rng.choice([0, 1, 1, 2, 1 + length // 35])):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = random_words(
                    rng, rng.randrange(3)
                )
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    texts += [
        " ".join(shared_passage + random_words(rng, rng.randrange(16)))
        for _ in range(280)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, width, percent", [(1, 5, 80), (2, 3, 90)])
def test_groups_match_brute_force(spark, monkeypatch, seed, width, percent):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 40)
    texts = make_near_duplicates(seed)
    groups = jaccard.find_near_duplicate_groups(
        make_documents(spark, texts), width, percent
    )
    assert collect_components(groups) == brute_force_components(
        dict(enumerate(texts)), width, percent
    )


def test_stored_document_groups_match_brute_force(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    assert collect_components(
        queries.near_duplicate_documents(spark, data_dir)
    ) == brute_force_components(texts)


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 200), st.integers(30, 100), st.integers())
def test_similar_sets_share_a_signature_within_size_bounds(overlap, percent, seed):
    rng = Random(seed)
    n_unshared = overlap * 100 // percent - overlap
    frequencies = rng.choice([[2], [100], [999], [2, 100, 999]])
    tokens = [
        (rng.choice(frequencies), rng.getrandbits(63))
        for _ in range(overlap + n_unshared)
    ]
    split = overlap + rng.randint(0, n_unshared)
    left = sorted(tokens[:split])
    right = sorted(tokens[:overlap] + tokens[split:])
    left_signatures, right_signatures = (
        jaccard.compute_prefix_signatures(
            len(token_set),
            [s for _, s in token_set],
            [f for f, _ in token_set],
            percent,
        )
        for token_set in (left, right)
    )
    assert any(
        left_signatures[s] >= len(right) and right_signatures[s] >= len(left)
        for s in left_signatures.keys() & right_signatures
    )


def test_frequent_shingles_are_indexed_only_in_combinations():
    rng = Random(0)
    tokens = [rng.getrandbits(63) for _ in range(10_000)]
    rare_signatures = jaccard.compute_prefix_signatures(
        10_000, tokens, [2] * 10_000, 80
    )
    frequent_signatures = jaccard.compute_prefix_signatures(
        10_000, tokens, [999] * 10_000, 80
    )
    assert list(rare_signatures) == tokens[:2001]
    assert (
        not frequent_signatures.keys() & set(tokens)
        and len(frequent_signatures) < 30_000
    )


def test_handles_edge_case_texts_and_exact_threshold_without_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr("flightlake.llm.frames.MAX_BROADCAST_KEYS", -1)
    words = [f"w{n}" for n in range(14)]
    long_doc = random_words(Random(3), 150_000)
    texts = [None, None, "", " \t\n", "One two", "one\vTWO ", "one two", "É", "é"]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[9_000:]),
        " ".join(long_doc[:100_000]),
    ]
    result = collect_components(
        jaccard.find_near_duplicate_groups(make_documents(spark, texts))
    )
    assert result == brute_force_components(dict(enumerate(texts)))
    assert [result[i][1] for i in range(15)] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (7, "A b"),
        (None, "a b"),
        (-1, "c"),
        (-1, "d e"),
        (9, None),
    ]
    docs = make_text_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((tuple(row[:2]) for row in deduplicated_df.collect()), key=str) == [
        (-1, "d e"),
        (4, "a b"),
        (9, None),
        (None, "a b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    components = connected_components(
        create_local_df(spark, edges, "one long, other long")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert sorted(map(tuple, components.collect())) == sorted(expected.items())
