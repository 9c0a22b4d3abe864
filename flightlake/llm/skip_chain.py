"""Skip-chain conditional random field (CRF) for entity recognition (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens. Skip edges connect tokens in a document that match after
normalizing case and punctuation, at any distance. They form a binary tree, so n mentions need
n - 1 edges and messages reach all of them within 2 log n steps. Loopy belief propagation over both
edge types lets one unambiguous mention, such as "Dr. Okafor", label mentions with no cue of their
own.

All tokens contribute evidence, but only cue features can raise an entity score; other features and
the edges can only lower it. The variables are therefore limited to candidate tokens near a cue and
the tokens that match them. A text without a cue yields no entities, however much it differs from
the training data. Negative evidence is averaged over matching tokens, so that many mentions
without a cue do not outweigh a single cue.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlake.llm import strings
from flightlake.llm.learning import minimize, softmax

Span = tuple[str, int, int]

WORD_SHIFTS = range(-3, 4)
SHAPE_SHIFTS = range(-2, 3)
N_WORDS, N_PREFIXES = 600, 16
L2_PENALTY = 0.05
# Propagation stops once every message changes by less than TOLERANCE. It may not converge on a
# graph with cycles, in which case it returns the current beliefs after MAX_SWEEPS.
TOLERANCE, MAX_SWEEPS = 0.05, 100

_PUNCTUATION = ".,;:!?\"'()[]{}<>=|"
_TOKEN_KINDS = strings.byte_kinds(punctuation=_PUNCTUATION)
_LOWER, _UPPER, _DIGIT, _DASH, _SIGN, _CAPITAL, _STOP, _ASSIGNS = (
    1 << bit for bit in range(8)
)
_CHAR_FLAGS = {
    **dict.fromkeys(range(128), _SIGN),
    **dict.fromkeys(ascii_lowercase.encode(), _LOWER),
    **dict.fromkeys(ascii_uppercase.encode(), _UPPER),
    **dict.fromkeys(digits.encode(), _DIGIT),
    **dict.fromkeys(b"-_", _DASH),
    **dict.fromkeys(_PUNCTUATION.encode(), _STOP),
    **dict.fromkeys(b":=", _STOP | _ASSIGNS),
}
_BYTE_FLAGS = bytes(_CHAR_FLAGS.get(byte, 0) for byte in range(256))
_LENGTH_LIMITS = (1, 2, 3, 4, 5, 8, 11, 15, 24)
# Upper bound on the cardinality of any feature.
_FEATURE_VALUES = 1024
# Lexical features come first: the context words and the token's own prefix.
_N_LEXICAL = len(WORD_SHIFTS) + 1


class _Candidates:
    """Tokens in a batch that contain an uppercase letter or digit, or follow ``:`` or ``=``."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.tokens = strings.tokenize(texts, _TOKEN_KINDS)
        distinct = self.tokens.distinct
        codes = self.tokens.codes
        self.rows = self.tokens.rows
        data, offsets = strings.utf8_bytes(distinct)
        self.lengths = np.diff(offsets)
        self.lowered = pc.utf8_lower(distinct)
        self.shapes = np.bitwise_or.reduceat(
            strings.translate(data, _BYTE_FLAGS), offsets[:-1]
        )
        is_capitalized = pc.utf8_is_upper(pc.utf8_slice_codeunits(distinct, 0, 1))
        self.shapes[is_capitalized.to_numpy(zero_copy_only=False)] |= _CAPITAL | _UPPER

        shapes = self.shapes[codes]
        is_candidate = shapes & (_UPPER | _DIGIT) != 0
        is_candidate[1:] |= (shapes[:-1] & _ASSIGNS != 0) & (
            self.rows[1:] == self.rows[:-1]
        )
        is_candidate &= shapes & _STOP == 0
        self.at = np.flatnonzero(is_candidate)

        forms = self.rows.astype(np.int64) << 32 | self._forms()[codes]
        # A form also seen as a non-candidate in the document is a common word, with no skip edges.
        plain_forms = np.sort(np.append(forms[~is_candidate], 2**62))
        candidate_forms = forms[self.at]
        self.is_common = (
            plain_forms[np.searchsorted(plain_forms, candidate_forms)]
            == candidate_forms
        )
        self.groups = np.where(self.is_common, -1 - self.at, candidate_forms)

    def around_cues(self, features: np.ndarray, is_cue: np.ndarray) -> "_Field":
        """Build the CRF graph over groups of matching candidates that have at least one cue."""
        mask = np.isin(self.groups, self.groups[is_cue[features].any(axis=0)])
        positions = self.at[mask]
        groups = self.groups[mask]
        features = features[:, mask]
        chain = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(self.rows[positions]) == 0)
        )
        order = np.argsort(groups, kind="stable")
        roots = np.searchsorted(groups[order], groups[order])
        children = np.flatnonzero(roots < np.arange(len(order)))
        skip_edges = order[(roots[children] + children - 1) // 2], order[children]
        _, group_idx, group_sizes = np.unique(
            groups, return_inverse=True, return_counts=True
        )
        scales = np.where(is_cue[features], 1, 1 / group_sizes[group_idx]).astype(
            np.float32
        )
        edges = [(chain, chain + 1), skip_edges]
        return _Field(
            positions,
            np.ascontiguousarray(features),
            np.ascontiguousarray(scales),
            edges,
        )

    def _forms(self) -> np.ndarray:
        """Return a normalized-form id for each distinct token, ignoring case and punctuation."""
        has_symbols = pa.array(self.shapes & (_DASH | _SIGN) != 0)
        stripped = pc.replace_substring_regex(
            self.lowered.filter(has_symbols), "[[:punct:]]+", ""
        )
        forms = pc.replace_with_mask(self.lowered, has_symbols, stripped)
        return forms.dictionary_encode().indices.to_numpy()

    def prefixes(self) -> pa.Array:
        """Return each long non-word token's prefix, which can identify a key issuer; else null."""
        is_key = (self.shapes & (_LOWER | _DIGIT | _DASH) != _LOWER) & (
            self.lengths > 15
        )
        return pc.if_else(is_key, pc.utf8_slice_codeunits(self.lowered, 0, 3), None)

    def features(self, known_words: pa.Array, prefixes: pa.Array) -> np.ndarray:
        """Return weight indices, with one row per feature and one column per candidate."""

        def encode(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
            return pc.index_in(values, vocabulary).fill_null(-1).to_numpy() + 1

        def get_shifted(token_values: np.ndarray, shift: int) -> np.ndarray:
            idx = np.clip(self.at + shift, 0, len(self.rows) - 1)
            in_bounds = (idx == self.at + shift) & (
                self.rows[idx] == self.rows[self.at]
            )
            return np.where(
                in_bounds, token_values[self.tokens.codes[idx]].astype(np.intp) + 1, 0
            )

        word_ids = encode(self.lowered, known_words)
        sized_shapes = (
            np.searchsorted(_LENGTH_LIMITS, self.lengths) * 32 + self.shapes % 32
        )
        rows = [get_shifted(word_ids, shift) for shift in WORD_SHIFTS]
        rows += [get_shifted(encode(self.prefixes(), prefixes), 0)]
        rows += [get_shifted(self.shapes, shift) for shift in SHAPE_SHIFTS]
        rows += [get_shifted(sized_shapes, 0), self.is_common]
        return np.stack(rows) + _FEATURE_VALUES * np.arange(len(rows))[:, None]

    def code_points(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given tokens within their texts."""
        data, offsets = strings.utf8_bytes(self.texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        starts = self.tokens.starts[indices]
        byte_offsets = (
            offsets[self.rows[indices]],
            starts,
            starts + self.lengths[self.tokens.codes[indices]],
        )
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos) for pos in byte_offsets
        )
        return start - text_start, end - text_start


class _Field(NamedTuple):
    at: np.ndarray  # token position of each variable
    features: np.ndarray
    strengths: np.ndarray
    edges: list[
        tuple[np.ndarray, np.ndarray]
    ]  # (left, right) endpoints of chain, then skip edges

    def scores(self, unary: np.ndarray) -> np.ndarray:
        return sum(
            unary.take(row, axis=1) * scale
            for row, scale in zip(self.features, self.strengths)
        )


@dataclass(frozen=True)
class SkipChainModel:
    """A trained skip-chain CRF. Label 0 is "no entity", and label n is ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    words: pa.Array
    prefixes: pa.Array
    is_cue: np.ndarray  # indexed by feature value
    unary: np.ndarray  # indexed by label and feature value
    pairwise: (
        np.ndarray
    )  # indexed by edge type (chain or skip), left label and right label

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's entity spans as (kind, start, exclusive end), in code points."""
        candidates = _Candidates(texts)
        field = candidates.around_cues(
            candidates.features(self.words, self.prefixes), self.is_cue
        )
        beliefs, _ = propagate_beliefs(
            field.scores(self.unary), field.edges, self.pairwise
        )
        labels = (beliefs > 0.5).argmax(axis=0)

        left, right = field.edges[0]
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[right] = labels[left] == labels[right]
        first_indices = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        last_indices = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        spans, (starts, ends) = [[] for _ in range(len(texts))], candidates.code_points(
            field.at
        )
        for first, last in zip(first_indices, last_indices, strict=True):
            span = self.kinds[labels[first] - 1], int(starts[first]), int(ends[last])
            spans[candidates.rows[field.at[first]]].append(span)
        return spans


def fit_skip_chain(
    texts: Sequence[str], spans: Sequence[Sequence[Span]]
) -> SkipChainModel:
    """Maximize the conditional likelihood of ``spans`` using loopy belief propagation marginals."""
    kinds = tuple(sorted({kind for text_spans in spans for kind, _, _ in text_spans}))
    candidates = _Candidates(pa.array(texts, pa.string()))
    labels = _assign_labels(candidates, spans, kinds)
    codes = candidates.tokens.codes
    entity_idx = candidates.at[labels > 0]
    words = _select_context_words(candidates, entity_idx)
    prefixes = _most_common(candidates.prefixes().take(codes[entity_idx]), N_PREFIXES)
    features = candidates.features(words, prefixes)
    is_cue = _find_cues(features, labels > 0)

    field = candidates.around_cues(features, is_cue)
    n_labels, n_values = len(kinds) + 1, len(is_cue)
    y_true = np.eye(n_labels, dtype=np.float32)[
        :, labels[np.searchsorted(candidates.at, field.at)]
    ]

    def unpack(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unary, pairwise = np.split(weights, [n_labels * n_values])
        return unary.reshape(n_labels, n_values), pairwise.reshape(
            2, n_labels, n_labels
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        unary, pairwise = unpack(weights)
        beliefs, cavities = propagate_beliefs(
            field.scores(unary), field.edges, pairwise
        )
        gradient = L2_PENALTY * weights
        unary_grad, pairwise_grad = unpack(gradient)
        for label_grad, errors in zip(unary_grad, beliefs - y_true, strict=True):
            scaled_errors = errors * field.strengths
            label_grad += np.bincount(
                field.features.ravel(), scaled_errors.ravel(), n_values
            )
        for edge_type, ((left, right), (p_left, p_right)) in enumerate(
            zip(field.edges, cavities)
        ):
            potential = np.exp(pairwise[edge_type])
            expected = potential * (
                p_left / np.sum(p_left * (potential @ p_right), axis=0) @ p_right.T
            )
            pairwise_grad[edge_type] += expected - y_true[:, left] @ y_true[:, right].T
        loss = -np.log(np.sum(beliefs * y_true, axis=0) + 1e-12).sum()
        return loss + L2_PENALTY / 2 * weights @ weights, gradient

    # Fix "no entity" and same-label edge weights at 0. Only cue weights may be positive.
    initial, lower, upper = np.zeros(
        (3, n_labels * n_values + 2 * n_labels**2), np.float32
    )
    unpack(lower)[0][1:] = unpack(lower)[1][:, ~np.eye(n_labels, dtype=bool)] = -np.inf
    unpack(upper)[0][1:, is_cue] = np.inf
    # Fix non-cue lexical weights at 0, since they would only overfit the training examples.
    unpack(lower)[0][
        :, ~is_cue & (np.arange(n_values) < _N_LEXICAL * _FEATURE_VALUES)
    ] = 0
    weights = minimize(objective, initial, lower, upper, tolerance=0.03)
    return SkipChainModel(kinds, words, prefixes, is_cue, *unpack(weights))


def _select_context_words(candidates: _Candidates, entity_idx: np.ndarray) -> pa.Array:
    """Select words that mostly occur near an entity. Numbers and symbols cannot be cues."""
    encoded = candidates.lowered.dictionary_encode()
    words = encoded.indices.to_numpy()[candidates.tokens.codes]
    context = words[
        np.unique(
            np.clip(entity_idx[:, None] + np.array(WORD_SHIFTS), 0, len(words) - 1)
        )
    ]
    is_predictive = np.bincount(
        context, minlength=len(encoded.dictionary)
    ) > 0.7 * np.bincount(words)
    predictive_words = encoded.dictionary.take(context[is_predictive[context]])
    return _most_common(
        predictive_words.filter(pc.utf8_is_alpha(predictive_words)), N_WORDS
    )


def _find_cues(features: np.ndarray, is_entity: np.ndarray) -> np.ndarray:
    """Flag word and prefix feature values that predict entities with high support and precision."""
    lexical = features[:_N_LEXICAL]
    n_values = len(features) * _FEATURE_VALUES
    entity_counts = np.bincount(lexical[:, is_entity].ravel(), minlength=n_values)
    return entity_counts >= np.maximum(
        15, 0.7 * np.bincount(lexical.ravel(), minlength=n_values)
    )


def _assign_labels(
    candidates: _Candidates, spans: Sequence[Sequence[Span]], kinds: tuple
) -> np.ndarray:
    starts, _ = candidates.code_points(candidates.at)
    labels = np.zeros_like(starts)
    offsets = np.searchsorted(candidates.at, candidates.tokens.bounds)
    for lo, hi, text_spans in zip(offsets, offsets[1:], spans):
        for kind, start, end in text_spans:
            span_range = lo + np.searchsorted(starts[lo:hi], [start, end])
            labels[slice(*span_range)] = 1 + kinds.index(kind)
    return labels


def _most_common(values: pa.Array, limit: int) -> pa.Array:
    """Return up to ``limit`` most frequent values, dropping those too rare to generalize."""
    distinct, counts = values.drop_null().value_counts().flatten()
    top_idx = np.argsort(-counts.to_numpy(), kind="stable")[:limit]
    return distinct.take(top_idx[counts.to_numpy()[top_idx] >= 5])


def propagate_beliefs(
    scores: np.ndarray, edges: list, pairwise: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return each variable's label marginals and the cavity distributions at each edge's endpoints.

    A cavity distribution excludes that edge's own message. Labels are on axis 0. All messages of
    the same edge type and direction are updated at once.
    """
    beliefs = scores.copy()
    messages = [
        [np.zeros((len(scores), len(end)), scores.dtype) for end in ends]
        for ends in edges
    ]

    def compute_cavity(edge_type: int, side: int) -> np.ndarray:
        return softmax(
            beliefs.take(edges[edge_type][side], axis=1) - messages[edge_type][side]
        )

    for _ in range(MAX_SWEEPS):
        max_delta = 0.0
        for edge_type, potential in enumerate(np.exp(pairwise)):
            for side, transition in ((1, potential.T), (0, potential)):
                message = np.log(transition @ compute_cavity(edge_type, 1 - side))
                delta = message - messages[edge_type][side]
                for label_beliefs, label_delta in zip(beliefs, delta, strict=True):
                    np.add.at(label_beliefs, edges[edge_type][side], label_delta)
                messages[edge_type][side], max_delta = message, np.abs(delta).max(
                    initial=max_delta
                )
        if max_delta < TOLERANCE:
            break
    cavities = [(compute_cavity(i, 0), compute_cavity(i, 1)) for i in range(len(edges))]
    return softmax(beliefs), cavities
