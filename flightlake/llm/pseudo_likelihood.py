"""Score how typical each document is of its corpus using masked pseudo-log-likelihood.

Each token is masked in turn and predicted from its left and right context, and the
log-probabilities are summed (Salazar et al., "Masked Language Model Scoring", 2020). The network
predicts a unit (token class): frequent tokens each have their own unit, and the rest are bucketed
by suffix. Within a shared unit, a token's probability is proportional to its corpus count. Unseen
tokens fall back to a byte-level model, so every token has a probability. Counts of frequent tokens
are shipped to every task as a lexicon; counts of out-of-vocabulary (OOV) tokens, meaning those
outside the lexicon, are joined from a materialized table.

Counting and training cover every token of every document. Each training round uses one shard of
the corpus: tasks start from the same weights and run gradient descent on their own partitions,
then Spark averages the resulting weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import strings
from flightlake.llm.frames import Batches, map_batches, map_partitions, store, texts
from flightlake.llm.learning import Adam
from flightlake.llm.window_network import PAD_UNIT, N_UNITS, WindowNetwork

N_SUFFIX_BUCKETS = 512
N_LEXICON_UNITS = N_UNITS - N_SUFFIX_BUCKETS
TOKENS_PER_STEP = 8192
LEARNING_RATE = 0.02

_TOKEN_KINDS = strings.byte_kinds(punctuation=punctuation)
_WEIGHT_BLOCKS = 32
_MAX_PENDING_COUNTS = 1_000_000
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, partial double, "
    "unlisted array<struct<token string, times long, spelled double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Lookup table from frequent tokens to their units and within-unit log-probabilities."""

    hashes: np.ndarray  # token hashes, sorted ascending
    units: np.ndarray
    in_unit: np.ndarray
    spelling: (
        np.ndarray
    )  # log-probability per byte value; the last entry is end-of-token
    unit_counts: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's unit, within-unit log-probability and OOV flag.

        OOV tokens are scored as if they had a count of 1.
        """
        units = N_LEXICON_UNITS + _hash_suffixes(tokens)
        log_probs = -np.log(self.unit_counts[units])
        is_oov = np.ones(len(tokens), bool)
        hashes = strings.hash_tokens(tokens)
        order = np.argsort(hashes)
        lo, hi = (
            np.searchsorted(self.hashes, hashes[order], side)
            for side in ("left", "right")
        )
        matched, entries = order[lo < hi], lo[lo < hi]
        units[matched], log_probs[matched] = self.units[entries], self.in_unit[entries]
        is_oov[matched] = False
        return units, log_probs, is_oov

    def spell(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-probability under the byte-level fallback model."""
        data, offsets = strings.utf8_bytes(tokens)
        return np.add.reduceat(self.spelling[data], offsets[:-1]) + self.spelling[-1]


@dataclass(frozen=True)
class LanguageModel:
    lexicon: Lexicon
    network: WindowNetwork
    counts: DataFrame  # one row per distinct token, with its suffix bucket (ending) and count (n)


def train_language_model(
    docs: DataFrame,
    window_radius: int = 2,
    hidden_size: int = 16,
    lexicon_size: int = 250_000,
    epochs: int = 1,
    rounds: int = 4,
) -> LanguageModel:
    """Train on all texts for ``epochs`` epochs, each split into ``rounds`` shards.

    The context is ``window_radius`` tokens on each side. Tokens are lowercased runs of either
    ASCII punctuation or other visible characters. A corpus with no tokens yields an untrained
    model that can still score any text. ``lexicon_size`` only limits the counts held in memory;
    all counts are still used.
    """
    docs = texts(docs)
    counts = map_partitions(
        docs.select("text"), _count_tokens, "token string, ending int, n long"
    )
    counts = store(counts.groupBy("token", "ending").agg(F.sum("n").alias("n")))
    lexicon = _build_lexicon(counts, lexicon_size)
    network = WindowNetwork.from_counts(lexicon.unit_counts, window_radius, hidden_size)
    for round_idx in range(epochs * rounds):
        shard = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == round_idx % rounds
        )
        network = _train_round(shard.select("text"), lexicon, network)
    return LanguageModel(lexicon, network, counts)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each full text.

    Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Each input row
    yields one output row, even if its id is null or duplicated. Other columns are ignored, and
    empty input yields empty output.
    """
    score_fn = partial(_score_batch, lexicon=model.lexicon, network=model.network)
    partials = map_batches(texts(docs), score_fn, _PARTIAL_SCORES_SCHEMA)
    partials = store(partials.withColumn("row", F.monotonically_increasing_id()))
    oov_tokens = partials.select("row", F.inline("unlisted")).join(
        model.counts, "token", "left"
    )
    # OOV tokens were scored with a count of 1. Unseen tokens split it by byte-level probability.
    log_count = F.coalesce(F.log("n"), "spelled")
    corrections = oov_tokens.groupBy("row").agg(
        F.sum(F.col("times") * log_count).alias("rest")
    )
    log_likelihood = (F.col("partial") + F.coalesce("rest", F.lit(0.0))).alias(
        "log_likelihood"
    )
    scores = partials.join(corrections, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood
    )
    return scores.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _tokenize(batch: pa.RecordBatch) -> strings.Tokens:
    return strings.tokenize(pc.utf8_lower(batch["text"]), _TOKEN_KINDS)


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's last two bytes into a suffix bucket."""
    data, offsets = strings.utf8_bytes(tokens)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (prev_byte.astype(np.int32) * 31 + last_byte) % N_SUFFIX_BUCKETS


def _count_tokens(batches: Batches) -> Batches:
    """Count tokens, pre-aggregating across batches before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> Batches:
        by_token = pa.concat_tables(tables).group_by("token", use_threads=False)
        totals = by_token.aggregate([("n", "sum")])
        tokens = totals["token"].combine_chunks().cast(pa.string())
        columns = {
            "token": tokens,
            "ending": _hash_suffixes(tokens),
            "n": totals["n_sum"],
        }
        yield from pa.table(columns).to_batches()

    pending = []
    for tokens in map(_tokenize, batches):
        pending.append(
            pa.table({"token": tokens.distinct, "n": np.bincount(tokens.codes)})
        )
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _build_lexicon(counts: DataFrame, max_size: int) -> Lexicon:
    vocab = _get_top_tokens(counts, max_size)
    tokens = vocab["token"].combine_chunks().cast(pa.large_string())
    n = vocab["n"].to_numpy()
    suffixes = vocab["ending"].to_numpy()
    ranks = np.arange(len(vocab))
    units = np.where(ranks < N_LEXICON_UNITS, ranks, N_LEXICON_UNITS + suffixes)

    # Add one pseudocount per suffix bucket to reserve probability mass for unseen tokens.
    oov_counts = 1.0 - np.bincount(suffixes, n, N_SUFFIX_BUCKETS)
    for suffix, total in counts.groupBy("ending").sum("n").collect():
        oov_counts[suffix] += total
    unit_counts = np.bincount(units, n, N_UNITS) + np.pad(
        oov_counts, (N_LEXICON_UNITS, 0)
    )
    byte_counts = (
        np.append(
            np.bincount(strings.utf8_bytes(tokens)[0], minlength=256), len(tokens)
        )
        + 1
    )
    hashes = strings.hash_tokens(tokens)
    order = np.argsort(hashes)
    return Lexicon(
        hashes=hashes[order],
        units=units[order],
        in_unit=np.log(n / unit_counts[units])[order],
        spelling=np.log(byte_counts / byte_counts.sum()),
        unit_counts=unit_counts,
    )


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` tokens of up to 64 bytes, most frequent first.

    The frequency cutoff comes from a histogram, because a top-k this large would send k rows from
    every partition to a single node.
    """
    counts = counts.filter(F.octet_length("token") <= 64)
    freq_bin = F.floor(16 * F.log2("n")).alias("level")
    min_bin, running_total = 2**31 - 1, 0
    for row in sorted(counts.groupBy(freq_bin).count().collect(), reverse=True):
        running_total += row["count"]
        if running_total <= limit:
            min_bin = row.level
    top_tokens = counts.filter(freq_bin >= min_bin).toArrow()
    return top_tokens.sort_by([("n", "descending"), ("token", "ascending")])


def _build_padded_sequence(
    tokens: strings.Tokens, units: np.ndarray, padding: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated units with padding around each text, and each token's position."""
    positions = np.arange(len(tokens.codes)) + padding * (tokens.rows + 1)
    sequence = np.full(
        len(tokens.codes) + padding * len(tokens.bounds), PAD_UNIT, np.int16
    )
    sequence[positions] = units[tokens.codes]
    return sequence, positions


def _train_partition(
    batches: Batches, lexicon: Lexicon, network: WindowNetwork
) -> Batches:
    """Train on one partition and yield the weights in blocks, with the partition's token count."""
    network = network.with_weights(network.weights)
    optimizer = Adam(network.weights, LEARNING_RATE)
    n_tokens = 0
    for tokens in map(_tokenize, batches):
        units, *_ = lexicon.look_up(tokens.distinct)
        sequence, positions = _build_padded_sequence(tokens, units, network.reach)
        n_tokens += len(positions)
        # Use strided minibatches so each step samples tokens from across the batch.
        n_steps = -(-len(positions) // TOKENS_PER_STEP)
        for step in range(n_steps):
            optimizer.step(network.gradient(sequence, positions[step::n_steps]))
    if n_tokens:
        blocks = [
            block.tobytes() for block in np.array_split(network.weights, _WEIGHT_BLOCKS)
        ]
        yield pa.record_batch(
            {
                "block": range(len(blocks)),
                "n_tokens": [n_tokens] * len(blocks),
                "weights": blocks,
            }
        )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one weight block across tasks in a streaming pass, weighted by token count."""
    total, n_tokens = 0.0, 0
    for batch in batches:
        for row in batch.to_pylist():
            total += row["n_tokens"] * np.frombuffer(row["weights"], np.float32).astype(
                np.float64
            )
            n_tokens += row["n_tokens"]
    yield pa.record_batch(
        {"block": [row["block"]], "weights": [(total / n_tokens).tobytes()]}
    )


def _train_round(
    docs: DataFrame, lexicon: Lexicon, network: WindowNetwork
) -> WindowNetwork:
    schema = "block long, n_tokens long, weights binary"
    task_weights = map_partitions(
        docs, partial(_train_partition, lexicon=lexicon, network=network), schema
    )
    blocks = (
        task_weights.groupBy("block")
        .applyInArrow(_average_weights, "block long, weights binary")
        .collect()
    )
    weights = np.frombuffer(b"".join(block.weights for block in sorted(blocks)))
    return network.with_weights(weights) if blocks else network


def _collect_oov_tokens(
    tokens: strings.Tokens, is_oov: np.ndarray, lexicon: Lexicon
) -> pa.Array:
    """Return each text's distinct OOV tokens with their counts and byte-level log-probabilities."""
    positions = np.flatnonzero(is_oov[tokens.codes])
    keys = tokens.rows[positions].astype(np.int64) << 32 | tokens.codes[positions]
    keys, counts = np.unique(keys, return_counts=True)
    oov_tokens = tokens.distinct.take(keys & 0xFFFFFFFF).cast(pa.string())
    columns = {
        "token": oov_tokens,
        "times": counts,
        "spelled": lexicon.spell(oov_tokens),
    }
    offsets = np.searchsorted(keys >> 32, np.arange(len(tokens.bounds)))
    return strings.to_list_array(pa.record_batch(columns).to_struct_array(), offsets)


def _score_batch(
    batch: pa.RecordBatch, lexicon: Lexicon, network: WindowNetwork
) -> pa.RecordBatch:
    tokens = _tokenize(batch)
    units, token_logp, is_oov = lexicon.look_up(tokens.distinct)
    sequence, positions = _build_padded_sequence(tokens, units, network.reach)
    minibatches = np.split(
        positions, range(TOKENS_PER_STEP, len(positions), TOKENS_PER_STEP)
    )
    unit_logp = [
        network.log_probabilities(sequence, minibatch) for minibatch in minibatches
    ]
    sums = np.bincount(
        tokens.rows, np.concatenate(unit_logp) + token_logp[tokens.codes], len(batch)
    )
    columns = {"n_tokens": np.diff(tokens.bounds), "partial": sums.astype(np.float64)}
    oov_tokens = _collect_oov_tokens(tokens, is_oov, lexicon)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], **columns, "unlisted": oov_tokens}
    )
