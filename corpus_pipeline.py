"""Preprocessing pipeline that converts raw documents into training tokens.

Filters out toxic documents, near-duplicates and benchmark-contaminated documents, in that order,
then redacts personal data and tokenizes the text. Each intermediate result is written as Parquet
to the shared directory, so losing an executor does not trigger recomputation of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import bpe, decontamination, jaccard, personal_data, toxicity
from flightlake.llm.frames import store
from flightlake.llm.queries import read_table, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, plus all rows with no words or no ID."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal data and recompute ``n_chars``, preserving all rows and null values."""
    redacted = personal_data.redact(docs, personal_data.train_entity_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids``, token count and decoded ``text`` per row, treating null as empty."""
    tokens = bpe.encode(docs, bpe.load_vocabulary(), ["ids", "decoded"])
    text = F.col("decoded").cast("string")
    n_tokens = F.size("ids").cast("long")
    return tokens.select(
        "doc_id", text.alias("text"), n_tokens.alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in the ``sf_dir`` directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in intermediate_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
