"""Helpers for building small synthetic corpora."""

import re
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.sources.workspace import create_local_df

SYLLABLES = ["ba", "ne", "ri", "ko", "lu", "mé", "sa", "te", "von", "gal", "pre", "dun"]
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "words size score start hash key row component component_id n_rows ids bytes spans host path"
    " verdict rule toxic token document kept n_links"
).split()


def random_words(rng: Random, count: int) -> list[str]:
    return rng.choices(WORDS, k=count)


def random_prose(rng: Random, n_sentences: int) -> str:
    """Generate sentences of synthetic words, with shorter words occurring more frequently."""

    def sample_word() -> str:
        return WORDS[int(len(WORDS) ** rng.random()) - 1]

    return " ".join(
        " ".join(sample_word() for _ in range(rng.randint(4, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text) rows plus conflicting columns."""
    docs = create_local_df(spark, list(rows), "doc_id long, text string")
    return with_conflicting_columns(docs).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_text_df(spark, enumerate(texts))


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas|RDD", plan))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
