"""Test spaced-seed decontamination against brute-force alignment of every item at every offset."""

from itertools import combinations
from random import Random

import pytest

from flightlake.llm import decontamination, queries
from flightlake.llm.decontamination import (
    SEED_MASKS,
    WINDOW,
    contamination_report,
    drop_contaminated,
)
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_text_df,
    random_words,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, list(items), "item_id long, text string")
    )


def brute_force_matches(words: list[str], items: list[list[str]]) -> list[tuple]:
    matches = []
    for item_id, item in enumerate(items):
        window = min(len(item), 17)
        min_matches = window - (window - 5) // 3
        for offset in range(-len(item), len(words)) if len(item) >= 5 else ():
            positions = range(max(offset, 0), min(offset + len(item), len(words)))
            matched_positions = [
                pos for pos in positions if words[pos] == item[pos - offset]
            ]
            windows = (
                [p for p in matched_positions if start <= p < start + window]
                for start in matched_positions
            )
            if overlap := {
                p for hits in windows if len(hits) >= min_matches for p in hits
            }:
                matches.append((min(overlap), max(overlap) + 1, item_id, len(overlap)))
    return sorted(matches)


@pytest.mark.parametrize("window", range(5, WINDOW + 1))
def test_seed_masks_tolerate_all_allowed_substitutions(window):
    placements = [
        {offset + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for offset in range(window - len(mask) + 1)
    ]
    for substitutions in combinations(range(window), (window - 5) // 3):
        assert any(placement.isdisjoint(substitutions) for placement in placements)


@pytest.mark.parametrize("block_words", [500_000, 250])
def test_overlaps_match_brute_force(spark, block_words):
    rng, texts = Random(0), []
    items = [random_words(rng, size) for size in (6, 8, 11, 14, 16, 17, 40, 81, 200)]
    for _ in range(200):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.35])
        start = rng.choice([0, 0, rng.randrange(len(item))])
        excerpt = item[start : start + rng.choice([12, 13, 30, 300])]
        excerpt = [
            "other" if rng.random() < substitution_rate else word for word in excerpt
        ]
        prefix = random_words(rng, rng.randrange(3))
        texts.append(prefix + excerpt + ["end"] * rng.randrange(2))
    docs = make_documents(spark, (", ".join(words).upper() for words in texts))
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    rows = collect_by_id(
        contamination_report(docs, benchmark_df, block_words=block_words)
    )
    expected = [brute_force_matches(words, items) for words in texts]
    assert [list(map(tuple, rows[i].overlaps)) for i in range(200)] == expected
    assert [rows[i].contaminated for i in range(200)] == list(map(bool, expected))
    assert 50 < sum(map(bool, expected)) < 150


def test_edge_case_rows_are_classified_independently(spark):
    item = " ".join(random_words(Random(1), 20))
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, "fine"),
        (2, None),
        (3, ""),
    ]
    docs = make_text_df(spark, [*rows, (4, "word " * 300_000 + item)])
    benchmark_df = make_benchmark(
        spark, [(7, item), (5, item), (6, None), (None, ""), (8, "clean")]
    )
    report = contamination_report(docs, benchmark_df).collect()
    flagged = sorted(
        (row.doc_id or 0, row.overlaps[0][:3]) for row in report if row.contaminated
    )
    assert len(report) == 8
    assert flagged == [
        (0, (0, 20, 5)),
        *[(1, (0, 20, 5))] * 2,
        (4, (300_000, 300_020, 5)),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert {row[:2] for row in clean_df.collect()} == {
        (1, "clean"),
        (None, "fine"),
        (2, None),
        (3, ""),
    }


def test_short_items_require_exact_match_and_skipped_items_are_logged(spark, caplog):
    items = ["a b c d e", "f g h i j k", "l m n o p q r", "s t u v"]
    texts = [*(f"so {item}" for item in items), "f g h i j", "l m n o p other r"]
    report = contamination_report(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    matches = {
        row.doc_id: tuple(row.overlaps[0])
        for row in report.collect()
        if row.contaminated
    }
    assert matches == {0: (1, 6, 0, 5), 1: (1, 7, 1, 6), 2: (1, 8, 2, 7)}
    assert "Skipped 1 benchmark items of under 5 words" in caplog.text


def test_handles_empty_tables(spark):
    assert contamination_report(
        make_documents(spark, []), make_benchmark(spark, [(1, "a " * 9)])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, ["a " * 9]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_flagged_stored_documents_match_substring_search(spark, data_dir):
    def read_normalized_texts(table_name: str) -> dict:
        words = decontamination.lower_case_words()
        rows = (
            queries.read_table(spark, data_dir, table_name)
            .withColumn("text", words)
            .collect()
        )
        return {row[0]: " ".join(row.text) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    assert expected and collect_by_id(flagged_df).keys() == expected
