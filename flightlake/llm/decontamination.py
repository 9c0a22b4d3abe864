"""Detect benchmark contamination in training data with spaced seeds and only DataFrame functions.

A document overlaps a benchmark item when 13 of 17 consecutive item words match at aligned
positions in the document. This covers every exact 13-gram match, as well as copies with every
fourth word replaced. Items under 17 words are compared in full, with fewer substitutions allowed.

A seed is a hash of the five words selected by a mask. For any placement of the allowed
substitutions, at least one mask avoids them all, so joining on seeds has no false negatives.
Benchmark seeds are broadcast in size-limited blocks, and each hit is verified in the scan that
finds it, so the training texts are never shuffled.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.frames import broadcast_if_small, row_key, store, sanitize_text

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
SEED_MASKS = ("11111", "110111", "101111")
SEED_WORDS = 5
WINDOW = 17
PASSAGE_STRIDE = 64

_log = logging.getLogger(__name__)


def allowed_substitutions(window: Column) -> Column:
    """Return the limit ``SEED_MASKS`` supports: 4 in 17 words, 3 in 14, 2 in 11 and 1 in 8."""
    return F.floor((window - SEED_WORDS) / 3).cast("int")


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_item_words: int = SEED_WORDS,
    block_words: int = 500_000,
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id``, ``text``).

    ``document`` is the row's ``row_key``. ``start`` and ``end`` (exclusive) are zero-based word
    offsets in the document, and ``n_equal`` counts the matching words in that span. Words are
    lowercased runs of letters and digits. The documents are scanned once per benchmark block of up
    to ``block_words`` words.

    Items of 5 to 7 words require an exact match. Items shorter than ``min_item_words`` are skipped
    to avoid false positives, and their count is logged as a warning. Null and empty texts on either
    side never match. Items with identical words are deduplicated, keeping the smallest id. Texts
    are never truncated. Other columns are ignored, and empty input produces an empty result.
    """
    if min_item_words < SEED_WORDS:
        raise ValueError(f"An item needs at least {SEED_WORDS} words to have a seed")
    doc_seeds = _generate_seeds(
        docs.select(row_key().alias("document"), lower_case_words().alias("words"))
    )
    blocks = _blocks(store(_split_passages(benchmark, min_item_words)), block_words)
    matches = reduce(
        DataFrame.union,
        (store(_verify_seed_hits(doc_seeds, block)) for block in blocks),
    )
    overlaps = matches.groupBy("document", "item_id", "diagonal").agg(
        F.min("place").alias("start"),
        (F.max("place") + 1).alias("end"),
        F.count_distinct("place").alias("n_equal"),
    )
    return overlaps.drop("diagonal")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and ``overlaps`` for each document.

    Each row is evaluated on its own text, even if its id is null or duplicated. See
    ``find_benchmark_overlaps`` for the options and other edge cases.
    """
    overlap = F.struct("start", "end", "item_id", "n_equal")
    overlaps_by_doc = (
        find_benchmark_overlaps(docs, benchmark, **options)
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )
    joined = docs.select(row_key().alias("document")).join(
        overlaps_by_doc, "document", "left"
    )
    overlaps = F.coalesce("overlaps", F.array())
    return joined.select(
        "document.doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.size(overlaps).cast("long").alias("n_overlaps"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_benchmark_overlaps``, preserving all columns."""
    keys = (
        find_benchmark_overlaps(docs, benchmark, **options)
        .select("document")
        .distinct()
    )
    return docs.join(
        broadcast_if_small(keys), row_key() == keys["document"], "left_anti"
    )


def lower_case_words() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text("text")), F.lit(WORD_PATTERN), 0)


def _split_passages(benchmark: DataFrame, min_item_words: int) -> DataFrame:
    """Split items into short passages that overlap enough for every window to fit within one."""
    words = lower_case_words().alias("words")
    items = store(benchmark.groupBy(words).agg(F.min("item_id").alias("item_id")))
    if n_short := items.filter(F.size("words").between(1, min_item_words - 1)).count():
        _log.warning(
            "Skipped %d benchmark items of under %d words", n_short, min_item_words
        )
    max_offset = F.greatest(F.size("words") - WINDOW, F.lit(0))
    offsets = F.explode(F.sequence(F.lit(0), max_offset, F.lit(PASSAGE_STRIDE)))
    passages = items.filter(F.size("words") >= min_item_words).withColumn(
        "offset", offsets
    )
    return passages.select(
        *("item_id", "offset", F.monotonically_increasing_id().alias("passage")),
        F.slice("words", F.col("offset") + 1, PASSAGE_STRIDE + WINDOW - 1).alias(
            "words"
        ),
    )


def _blocks(passages: DataFrame, block_words: int) -> list[DataFrame]:
    """Hash-partition ``passages`` into blocks capped at ``block_words``, or one passage if larger."""
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("passage"), F.lit(n_blocks))
        sizes = passages.groupBy(block_id).agg(F.sum(F.size("words")).alias("words"))
        max_size = sizes.agg(F.max("words")).first()[0] or 0
        if max_size <= max(block_words, PASSAGE_STRIDE + WINDOW):
            return [passages.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = n_blocks * max_size // block_words + 1


def _generate_seeds(df: DataFrame) -> DataFrame:
    """Generate one seed row per mask and position ``at`` in the ``words`` column."""
    max_offset = F.greatest(F.size("words") - SEED_WORDS, F.lit(0))

    def hash_seed(mask: str) -> Column:
        words = (
            F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"
        )
        return F.xxhash64(F.lit(int(mask, 2)), *words)

    positions = df.withColumn("at", F.explode(F.sequence(F.lit(0), max_offset)))
    return positions.withColumn("seed", F.explode(F.array(*map(hash_seed, SEED_MASKS))))


def _verify_seed_hits(doc_seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Align passages to documents at seed hits and return overlap word positions as ``place``."""
    index = _generate_seeds(passages).select(
        "seed", "passage", F.col("at").alias("passage_at")
    )
    hits = doc_seeds.join(F.broadcast(index), "seed").join(
        F.broadcast(passages.withColumnRenamed("words", "wanted")), "passage"
    )
    shift = F.col("at") - F.col("passage_at")
    start = F.greatest(shift, F.lit(0))
    length = F.size("wanted") - (start - shift)
    aligned = hits.select(
        *("document", "item_id", start.alias("start")),
        (shift - F.col("offset")).alias("diagonal"),
        F.least(F.size("wanted"), F.lit(WINDOW)).alias("window"),
        F.slice("wanted", start - shift + 1, length).alias("wanted"),
        F.slice("words", start + 1, length).alias("found"),
    ).distinct()

    match_positions = F.transform(
        "found", lambda word, i: F.when(word == F.get("wanted", i), F.col("start") + i)
    )
    compared = aligned.withColumn("equal", F.array_compact(match_positions))
    min_matches = F.col("window") - allowed_substitutions(F.col("window"))

    def get_window_matches(position: Column, i: Column) -> Column:
        has_enough_matches = F.get("equal", i + min_matches - 1) - position < F.col(
            "window"
        )
        return F.when(has_enough_matches, F.slice("equal", i + 1, min_matches))

    overlap_positions = F.array_distinct(
        F.flatten(F.array_compact(F.transform("equal", get_window_matches)))
    )
    return compared.select(
        "document", "item_id", "diagonal", F.explode(overlap_positions).alias("place")
    )
