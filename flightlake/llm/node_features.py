"""Features for classifying the DOM nodes of a batch of pages as main content or boilerplate."""

from collections.abc import Sequence
from operator import attrgetter

import numpy as np

from flightlake.llm.dom import BLOCK_KINDS, TOKEN_TO_CUE, CUES, TAG_TO_KIND, Node
from flightlake.llm.strings import bounds_of

CONTENT = TOKEN_TO_CUE["content"]
HEADER = TOKEN_TO_CUE["header"]
# A header may belong to the article, so it counts as neither content nor boilerplate.
BOILERPLATE_CUES = ~(CONTENT | HEADER)
# Pages that mark up these regions usually have little unmarked boilerplate.
LAYOUT_CUES = (
    TOKEN_TO_CUE["menu"] | TOKEN_TO_CUE["footer"] | TOKEN_TO_CUE["sidebar"] | HEADER
)
LONG_RUN = 100


def attribute_array(nodes: Sequence[Node], name: str) -> np.ndarray:
    return np.fromiter(map(attrgetter(name), nodes), np.int64, len(nodes))


def subtree_sums(values: np.ndarray, subtree_ends: np.ndarray) -> np.ndarray:
    prefix_sums = bounds_of(values)
    return prefix_sums[subtree_ends] - prefix_sums[:-1]


def node_features(nodes: Sequence[Node], page_bounds: Sequence[int]) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes) with values in [0, 1]."""
    index = np.arange(len(nodes))
    root = np.repeat(page_bounds[:-1], np.diff(page_bounds))
    parent, end, kind, inner_cues = (
        attribute_array(nodes, n) for n in ("parent", "end", "kind", "inner_cues")
    )
    tag_cues, name_cues, inherited_cues = (
        attribute_array(nodes, f"{n}_cues") for n in ("tag", "name", "all")
    )
    text_length = np.array([len(node.text) for node in nodes])
    unlinked_length = np.maximum(text_length - attribute_array(nodes, "linked"), 0)
    is_run = text_length > 0

    n_chars, n_runs, n_unlinked_chars = (
        subtree_sums(values, end) for values in (text_length, is_run, unlinked_length)
    )
    n_clean_chars = subtree_sums(unlinked_length * (inner_cues & ~CONTENT == 0), end)
    n_content_runs = subtree_sums(is_run & (inner_cues == CONTENT), end)
    is_title = (
        is_run & (kind == TAG_TO_KIND["h1"]) & (inner_cues & BOILERPLATE_CUES == 0)
    )

    size_features = [
        _log_scale(n_chars),
        _log_scale(n_runs),
        _log_scale(_safe_ratio(n_chars, n_runs)),
    ]
    density_features = [
        _safe_ratio(n_unlinked_chars, n_chars),
        _safe_ratio(n_unlinked_chars, n_unlinked_chars[root]),
        _safe_ratio(n_clean_chars, n_clean_chars[root]),
        subtree_sums(is_title, end) > 0,
    ]
    ancestor_features = [
        values[ancestor]
        for ancestor in (parent, parent[parent])
        for values in density_features
    ]
    cue_features = [
        *(
            flags >> bit & 1
            for flags in (tag_cues | name_cues, inherited_cues)
            for bit in range(len(CUES))
        ),
        *(
            flags & BOILERPLATE_CUES > 0
            for flags in (tag_cues, name_cues, inherited_cues, inner_cues)
        ),
        *(inner_cues & HEADER > 0, inner_cues == CONTENT, n_clean_chars > 0),
        *(
            n_content_runs > 0,
            n_content_runs[root] > 0,
            _safe_ratio(n_content_runs, n_content_runs[root]),
        ),
    ]
    parent_kind_key = parent * len(BLOCK_KINDS) + kind
    n_siblings = np.bincount(parent)[parent]
    position_features = [
        np.minimum(attribute_array(nodes, "depth") / 15, 1),
        _safe_ratio(index - root, end[root] - root),
        *(
            _log_scale(n_siblings),
            np.bincount(parent_kind_key)[parent_kind_key] / n_siblings,
        ),
        *(
            index == parent + 1,
            end == end[parent],
            _safe_ratio(n_chars, n_chars[parent]),
        ),
    ]
    is_long_run = (inner_cues & ~CONTENT == 0) & (unlinked_length >= LONG_RUN)
    context_features = [
        subtree_sums(is_run & (inner_cues & LAYOUT_CUES > 0), end)[root] > 0
    ]
    for prefix_sums in map(bounds_of, (is_title, is_long_run)):
        context_features += [
            prefix_sums[index] > prefix_sums[ancestor] for ancestor in (root, parent)
        ]
        context_features += [
            prefix_sums[end[ancestor]] > prefix_sums[end] for ancestor in (root, parent)
        ]
    kind_features = [is_run, *(kind == kind_id for kind_id in range(len(BLOCK_KINDS)))]
    features = (
        size_features
        + density_features
        + ancestor_features
        + cue_features
        + position_features
        + context_features
        + kind_features
    )
    return np.array(features, np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _log_scale(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + count) / 15, 1)
