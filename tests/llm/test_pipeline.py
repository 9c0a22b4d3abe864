"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from random import Random

import corpus_pipeline
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import (
    random_prose,
    random_words,
    with_conflicting_columns,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, path, texts, label_rows, benchmark_rows) -> str:
    docs_df = create_local_df(
        spark, [(n, text, None, None, None) for n, text in texts], DOCUMENTS_SCHEMA
    )
    return write_tables(
        path,
        documents=with_conflicting_columns(docs_df),
        labels=create_local_df(spark, label_rows, "doc_id long, toxic int"),
        benchmark=create_local_df(spark, benchmark_rows, "item_id long, text string"),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    benchmark_text = " ".join(random_words(rng, 30))
    long_text = random_prose(rng, 10_000)
    clean = [(n, random_prose(rng, 20)) for n in range(100, 300)]
    toxic = [(n, random_prose(rng, 20) + " idiot") for n in range(30)]
    # The toxic near-duplicate has the lower id, so the original is kept only because toxicity filtering runs first.
    injected = [
        (40, clean[0][1] + " 1d10t"),
        (400, clean[1][1] + " ba"),
        (401, f"ko {benchmark_text} ko"),
    ]
    edge_cases = [(500, None), (501, ""), (502, ""), (None, "no id"), (503, long_text)]
    texts = [
        *clean,
        *toxic,
        *injected,
        *edge_cases,
        clean[2],
        (600, "write to ada@example.org"),
    ]
    label_rows = [*((n, 0) for n, _ in clean), *((n, 1) for n, _ in toxic), (500, None)]
    folder = write_input_tables(
        spark, tmp_path, texts, label_rows, [(1, benchmark_text), (2, None)]
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        )
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        counts.append(docs_df.count())
    assert counts == [209, 207, 206, 206, 206]
    expected = {
        n: text or "" for n, text in [*clean, *edge_cases, (600, "write to [EMAIL]")]
    }
    assert dict(docs_df.select("doc_id", "text").collect()) == expected
    assert docs_df.filter(
        "n_tokens != size(ids) OR (n_tokens = 0) != (text = '')"
    ).isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
