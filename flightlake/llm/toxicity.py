"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated characters.

Each text is first normalised by ``deobfuscation``. A sparse logistic regression then sums the
weights of its terms: whole words, plus prefixes to cover forms missing from the labelled data.
Term weights are non-negative, so benign words cannot offset toxic ones. Scoring needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import strings
from flightlake.llm.deobfuscation import CharacterModel, train_character_model
from flightlake.llm.frames import map_batches, map_texts, sample_rows, store, texts
from flightlake.llm.learning import minimize, sigmoid

THRESHOLD = 0.5
PREFIX_LENGTHS = (4, 5, 6, 7)
L1_PENALTY, L2_PENALTY = 0.1, 0.01

_WORD_KINDS = strings.byte_kinds(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose ``weights`` cover each term, then the log word count, then the bias."""

    characters: CharacterModel
    terms: pa.Array
    weights: np.ndarray

    def score(self, batch_texts: pa.Array) -> pa.Array:
        term_ids, n_words = _find_terms(
            self.characters.restore(batch_texts), self.terms
        )
        rows, columns, values = _build_design_matrix(term_ids, n_words, len(self.terms))
        return pa.array(sigmoid(np.bincount(rows, self.weights[columns] * values)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 16_384,
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on the labelled ones.

    Labels come from ``labels.toxic``. The classifier uses at most ``max_examples`` labelled ids
    and the ``max_terms`` most discriminative terms. Null labels and ids are ignored. Texts are
    deduplicated, and conflicting labels resolve to toxic. If there are no toxic examples, no text
    is scored as toxic.
    """
    char_model = train_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sampled = sample_rows(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    labelled = texts(docs).join(F.broadcast(sampled), "doc_id")
    examples = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = store(
        examples.withColumn("text", map_texts(docs, char_model.restore, "string"))
    )

    terms = _select_toxic_terms(examples, max_terms)
    schema = "toxic boolean, found array<int>, n_words long"
    table = map_batches(
        examples, partial(_featurize_examples, terms=terms), schema
    ).toArrow()
    return ToxicityModel(char_model, terms, _fit(table, len(terms)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the row's full text is toxic.

    Null text is scored as empty text. The output has one row per input row, including null and
    duplicate ids, and identical texts get identical scores. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    return docs.select("doc_id", map_texts(docs, model.score, "double").alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that score below ``THRESHOLD``, preserving all columns."""
    return docs.filter(map_texts(docs, model.score, "double") < THRESHOLD)


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all whole words, marked by a trailing space, then their prefixes of each length."""
    whole_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    return pa.concat_arrays(
        [
            whole_words,
            *(pc.utf8_slice_codeunits(whole_words, 0, n) for n in PREFIX_LENGTHS),
        ]
    )


def _group_term_ids_by_text(tokens: strings.Tokens, term_ids: pa.Array) -> pa.ListArray:
    """Return the distinct non-null ids per text. ``term_ids`` aligns with ``_extract_terms``."""
    ids = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(PREFIX_LENGTHS), len(tokens.distinct))
    )
    has_term = (ids >= 0).any(axis=0)[tokens.codes]
    ids = ids[:, tokens.codes[has_term]]
    pairs = np.sort((tokens.rows[has_term].astype(np.int64) << 32 | ids)[ids >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(tokens.bounds)))
    return strings.to_list_array(pairs.astype(np.int32), offsets)


def _find_terms(
    deobfuscated: pa.Array, terms: pa.Array
) -> tuple[pa.ListArray, np.ndarray]:
    tokens = strings.tokenize(deobfuscated, _WORD_KINDS)
    return _group_term_ids_by_text(
        tokens, pc.index_in(_extract_terms(tokens.distinct), terms)
    ), np.diff(tokens.bounds)


def _featurize_examples(examples: pa.RecordBatch, terms: pa.Array) -> pa.RecordBatch:
    term_ids, n_words = _find_terms(examples["text"], terms)
    return pa.record_batch(
        {"toxic": examples["toxic"], "found": term_ids, "n_words": n_words}
    )


def _count_terms(examples: pa.RecordBatch) -> pa.RecordBatch:
    tokens = strings.tokenize(examples["text"], _WORD_KINDS)
    encoded = _extract_terms(tokens.distinct).dictionary_encode()
    term_ids = _group_term_ids_by_text(tokens, encoded.indices)

    def count_docs(id_lists: pa.ListArray) -> np.ndarray:
        return np.bincount(
            id_lists.flatten().to_numpy(), minlength=len(encoded.dictionary)
        )

    n_toxic = count_docs(term_ids.filter(examples["toxic"]))
    return pa.record_batch(
        {"term": encoded.dictionary, "n": count_docs(term_ids), "toxic": n_toxic}
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms strongly associated with toxic examples, ranked by log-likelihood ratio."""
    base_rate = examples.agg((F.count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]
    counts = map_batches(examples, _count_terms, "term string, n long, toxic long")
    counts = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("n") - F.col("toxic")
    n = F.col("n")
    llr = n_toxic * (F.log(n_toxic / n) - log(base_rate)) + n_clean * (
        F.log(F.greatest(n_clean, F.lit(1)) / n) - log(1 - base_rate)
    )
    candidates = counts.filter(
        (n_toxic > 1) & (n_toxic / n >= base_rate + (1 - base_rate) / 4) & (llr >= 4)
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(max_terms).select("term")
    return top_terms.toArrow()["term"].combine_chunks().cast(pa.string())


def _build_design_matrix(
    term_ids: pa.ListArray, n_words: np.ndarray, n_terms: int
) -> tuple[np.ndarray, ...]:
    """Build the sparse design matrix in COO format: row indices, column indices and values."""
    rows = np.arange(len(n_words))
    term_columns = term_ids.flatten().to_numpy()
    return (
        np.concatenate([term_ids.value_parent_indices().to_numpy(), rows, rows]),
        np.concatenate(
            [term_columns, np.full_like(rows, n_terms), np.full_like(rows, n_terms + 1)]
        ),
        np.concatenate(
            [np.ones(len(term_columns)), np.log1p(n_words) / 10, np.ones(len(rows))]
        ),
    )


def _fit(examples: pa.Table, n_terms: int) -> np.ndarray:
    """Fit the weights, adding an empty non-toxic example so the fit is defined on empty input."""
    empty_example = pa.table(
        {"toxic": [False], "found": [[]], "n_words": [0]}, examples.schema
    )
    labels, term_ids, n_words = (
        c.combine_chunks() for c in pa.concat_tables([examples, empty_example])
    )
    labels = labels.to_numpy(zero_copy_only=False)
    rows, columns, values = _build_design_matrix(term_ids, n_words.to_numpy(), n_terms)
    is_term = np.arange(n_terms + 2) < n_terms

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[columns] * values)
        penalty = L1_PENALTY * is_term + L2_PENALTY / 2 * weights
        loss = np.sum(np.logaddexp(0, logits) - labels * logits) + penalty @ weights
        gradient = np.bincount(columns, (sigmoid(logits) - labels)[rows] * values)
        return loss, gradient + L1_PENALTY * is_term + L2_PENALTY * weights

    # Cap the word count weight and the bias so a text with no terms stays below the threshold.
    upper_bounds = np.append(np.full(n_terms, np.inf), [0, -1])
    return minimize(
        objective, np.zeros(n_terms + 2), np.where(is_term, 0, -np.inf), upper_bounds
    )
