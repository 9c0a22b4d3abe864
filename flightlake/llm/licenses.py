"""Detect license names and notices by diagonal voting, using only built-in DataFrame functions.

Each word n-gram in a document is hashed and joined to an index of template n-gram positions. Each
hit votes for a diagonal (document position minus template position). A verbatim copy puts all its
votes on one diagonal. An inserted or deleted word shifts later hits to an adjacent diagonal, so
nearby diagonals are merged before the span is verified.

Text is scanned once and never shuffled. Only the hits and one row per document are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.llm.frames import ascii_lower, row_key, sanitize_text
from flightlake.llm.license_texts import TEMPLATES, Template
from flightlake.sources.workspace import create_local_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_DRIFT = 8
# The template index is broadcast, so cap it at roughly the size of all well-known licenses.
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by position) for each document.

    Each match has zero-based word offsets ``start`` and ``end`` (exclusive), the ``template``
    index, the template's ``label``, and ``coverage``: the number of words matched in order, divided
    by the length of the template or the span, whichever is longer. Words are sequences of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased.

    Null or empty text has no words and no matches. Text is never truncated. Overlapping matches are
    all reported. Rows are deduplicated by ID and text, and null IDs are kept. Other columns are
    ignored. Empty input produces empty output.
    """
    index, ngram_sizes = _build_template_index(docs.sparkSession, templates)
    anchor = F.when(F.col("is_equal"), F.struct("start", "position", "gram_words"))
    votes = (
        _find_ngram_hits(docs, index, ngram_sizes)
        .groupBy(
            "document",
            "template",
            (F.col("start") - F.col("position")).alias("diagonal"),
        )
        .agg(F.collect_set(anchor).alias("anchors"))
        .repartition("document")
    )
    spans = _merge_nearby_diagonals(votes).withColumn(
        "span", _verify_anchors(F.col("anchors"))
    )
    max_length = F.greatest(
        F.col("template.n_words"), F.col("span.end") - F.col("span.start")
    )
    coverage = F.col("span.covered") / max_length
    match = F.struct(
        *(
            "span.start",
            "span.end",
            F.col("template.number").alias("template"),
            "template.label",
        ),
        coverage.alias("coverage"),
    )
    matches = F.collect_list(F.when(coverage >= F.col("template.min_coverage"), match))
    doc_matches = spans.groupBy("document").agg(F.sort_array(matches).alias("matches"))
    return doc_matches.select("document.key.doc_id", "document.n_words", "matches")


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Return an index of all template n-grams and the n-gram sizes it contains.

    Templates with fewer than ``NGRAM_SIZE`` words use a smaller size.
    """
    rows = []
    for template_idx, (label, text, min_coverage) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        if not words:
            raise ValueError(f"The template for {label} has no words")
        n = min(NGRAM_SIZE, len(words))
        drift = min(MAX_DRIFT, int(len(words) * (1 - min_coverage)))
        template = (template_idx, label, len(words), drift, min_coverage)
        rows += [
            (template, pos, words[pos : pos + n]) for pos in range(len(words) - n + 1)
        ]
    if not 0 < len(rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates must hold from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    schema = (
        "template struct<number int, label string, n_words int, drift int, min_coverage double>,"
        " position int, gram array<string>"
    )
    index = create_local_df(spark, rows, schema).withColumn("hash", F.xxhash64("gram"))
    return index, sorted({len(ngram) for *_, ngram in rows})


def _find_ngram_hits(
    docs: DataFrame, index: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Join document n-grams to the template index by hash.

    Unmatched rows at offset 0 are kept with a null template, so every document is in the output.
    """
    words = F.regexp_extract_all(
        ascii_lower(sanitize_text("text")), F.lit(WORD_PATTERN), 0
    )
    start = F.col("start")
    offsets = docs.select(row_key().alias("key"), words.alias("words")).select(
        F.struct("key", F.size("words").cast("long").alias("n_words")).alias(
            "document"
        ),
        "words",
        F.explode(
            F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
        ).alias("start"),
    )
    hashes = [
        F.xxhash64(*(F.get("words", start + i) for i in range(n))) for n in ngram_sizes
    ]
    ngrams = offsets.withColumn("hash", F.explode(F.array(*hashes)))
    hits = ngrams.join(F.broadcast(index), "hash", "left").filter(
        "position IS NOT NULL OR start = 0"
    )
    return hits.select(
        *("document", "template", "start", "position"),
        F.size("gram").alias("gram_words"),
        (F.slice("words", start + 1, F.array_size("gram")) == F.col("gram")).alias(
            "is_equal"
        ),
    )


def _merge_nearby_diagonals(votes: DataFrame) -> DataFrame:
    """Merge consecutive diagonals into bands when their gap is within the template's drift."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    flagged_votes = votes.withColumn("opens_band", gap > F.col("template.drift"))
    return (
        flagged_votes.withColumn("band", F.count_if("opens_band").over(window))
        .groupBy("document", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("anchors"))).alias("anchors"))
    )


def _verify_anchors(anchors: Column) -> Column:
    """Chain exact n-gram matches into a span, counting words that are in order in both texts."""

    def make_span(*values: Column) -> Column:
        names = ("start", "end", "template_end", "covered")
        return F.struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    def extend_span(acc: Column, anchor: Column) -> Column:
        end = anchor.start + anchor.gram_words
        template_end = anchor.position + anchor.gram_words
        gain = F.least(
            anchor.gram_words, end - acc.end, template_end - acc.template_end
        )
        merged = make_span(
            F.least(acc.start, anchor.start), end, template_end, acc.covered + gain
        )
        return F.when(gain > 0, merged).otherwise(acc)

    return F.aggregate(
        anchors, make_span(F.lit(None).cast("int"), *[F.lit(0)] * 3), extend_span
    )
