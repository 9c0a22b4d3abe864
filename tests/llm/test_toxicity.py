"""Test text deobfuscation and held-out toxicity accuracy. The insults are synthetic test data."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.llm import deobfuscation, queries, toxicity
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_prose,
    make_text_df,
    write_tables,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "blöder"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0s3r": "loser",
    "stuuuuupid": "stupid",
    "worthlesssss": "worthless",
    "s t u p i d": "stupid",
    "s. t. u. p. i. d": "stupid",
    "s  t  u  p  i  d": "stupid",
    "st up id": "stupid",
    "l.o.s.e.r": "loser",
    "b l ö d e r": "blöder",
    "1 d 1 0 t": "idiot",
    "st*pid": "stupid",
    "idi\u200bot": "idiot",
    "l\u043eser": "loser",
    "w000rthl3ss": "worthless",
}


def labels(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        f"{random_prose(rng, 3)} {INSULTS[n // 4 % 5] * (n % 4 == 0)} ba."
        for n in range(600)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(600)),
        (0, 1),
        (1, None),
        (None, 1),
        (600, 0),
    ]
    return toxicity.train_toxicity(
        make_documents(spark, [*texts, None]), labels(spark, label_rows)
    )


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain_texts = [
        "",
        "bane rilu, 2015 – ko 3.14!",
        random_prose(Random(1), 50).lower(),
        "日本語 😀",
    ]
    texts = [f"ba {word} ne" for word in OBFUSCATED_INSULTS] + plain_texts
    rows = collect_by_id(
        deobfuscation.restore_texts(make_documents(spark, texts), model.characters)
    )
    restored_texts = [f"ba {word} ne" for word in OBFUSCATED_INSULTS.values()]
    assert [rows[n].text for n in sorted(rows)] == restored_texts + plain_texts


def test_viterbi_finds_minimum_cost_path(model):
    rng, char_model = Random(2), model.characters
    segments = [
        "".join(rng.choices("1d0ot*s$ .", k=rng.randint(1, 6))) for _ in range(60)
    ]

    def compute_cost(path) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        state = 0
        for symbol in (
            deobfuscation.char_to_symbol(chr(code)) for code, _ in path if code >= 0
        ):
            total += float(char_model.costs[state, symbol])
            state = (
                symbol
                and (state * deobfuscation.N_SYMBOLS + symbol) % deobfuscation.N_STATES
            )
        return total

    for segment, decoded in zip(segments, char_model.viterbi(segments), strict=True):
        outputs, costs = deobfuscation.build_lattice(f"{segment}\n")
        arcs = [
            [arc for arc in zip(*pair) if np.isfinite(arc[1])]
            for pair in zip(outputs, costs)
        ]
        paths = [
            (compute_cost(p), "".join(chr(c) for c, _ in p if c >= 0))
            for p in product(*arcs)
        ]
        assert min(c for c, text in paths if text[:-1] == decoded) == pytest.approx(
            min(paths)[0]
        )


def test_drops_obfuscated_insults_and_keeps_clean_edge_case_rows(spark, model):
    rng = Random(3)
    long_text = random_prose(rng, 20_000)
    toxic = [(1, f"{random_prose(rng, 2)} {word} ko") for word in OBFUSCATED_INSULTS]
    toxic.append((2, f"{long_text} 1diot loser"))
    clean = [
        (1, "ba ne"),
        (1, "ba ne"),
        (None, "ko"),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    clean.append((6, "a" * 99_999))
    docs_df = make_text_df(spark, toxic + clean)
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        clean, key=str
    )
    assert all(
        0 <= row.score <= 1 for row in toxicity.score_toxicity(docs_df, model).collect()
    )


def test_model_trained_on_empty_corpus_flags_no_documents(spark):
    model = toxicity.train_toxicity(make_documents(spark, []), labels(spark, []))
    assert (
        toxicity.drop_toxic(
            make_documents(spark, ["idiot " * 9_000, None]), model
        ).count()
        == 2
    )
    assert toxicity.score_toxicity(make_documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, large_data_dir):
    labels_df = queries.read_table(spark, large_data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    totals_df = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = totals_df.first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    relabelled_df = labels_df.withColumn(
        "toxic", F.when(queries.is_held_out(), 1).otherwise(labels_df.toxic)
    )
    folders = data_dir, write_tables(tmp_path, documents=docs_df, labels=relabelled_df)
    baseline_rows, relabelled_rows = (
        sorted(queries.toxicity_scores(spark, folder).collect()) for folder in folders
    )
    assert [row.score for row in baseline_rows] == pytest.approx(
        [row.score for row in relabelled_rows], abs=1e-6
    )
