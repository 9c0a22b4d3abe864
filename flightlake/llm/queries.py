"""Corpus operators exposed as ``(spark, data_dir)`` queries over a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (
    bpe,
    decontamination,
    jaccard,
    licenses,
    main_text,
    neighbours,
    personal_data,
    pseudo_likelihood,
    toxicity,
    urls,
)
from flightlake.llm.license_texts import COMMON_NAMES
from flightlake.sources.workspace import create_local_df

# Crawl policy rules as (verdict, host, path).
SITE_POLICY = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used to evaluate accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% Jaccard similarity of 5-word shingles."""
    return jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).drop("n_rows")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, bpe.load_vocabulary(), ["packed", "decoded"]).select(
        "doc_id",
        F.expr("length(packed) DIV 4").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. Base columns cover exact matches of the four common names."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(COMMON_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        *("doc_id", "n_words"),
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood under a model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.score_likelihood(
        docs, pseudo_likelihood.train_language_model(docs)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group within its label, at a cosine similarity of 0.98."""
    return neighbours.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing surrounding and inline boilerplate."""
    trees = main_text.train_extractor(main_text.generate_examples(spark))
    extracted = main_text.extract_main_text(read_table(spark, data_dir, "pages"), trees)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The counts and digest cover only fixed-format kinds."""
    docs = read_table(spark, data_dir, "documents")
    detections = personal_data.find_personal_data(
        docs, personal_data.train_entity_model(docs)
    )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", personal_data.has_fixed_form)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by ``SITE_POLICY``, falling back to the unwanted-site patterns."""
    policy = create_local_df(
        spark, SITE_POLICY, "verdict string, host string, path string"
    )
    rules = urls.build_site_rules(policy).unionByName(urls.build_unwanted_rules(spark))
    return urls.classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.col("site_rule").alias("rule"),
        "verdict",
        "pattern_rule",
    )
