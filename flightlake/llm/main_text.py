"""Extract the main text of web pages using gradient-boosted trees and DOM-constrained decoding.

For each node, the model predicts the log-odds that its subtree contains main text. Independent
predictions can conflict, for example by keeping a paragraph inside a dropped comment section. The
decoder therefore selects the highest-scoring set of nodes that includes each selected node's
parent. Each page is parsed, scored and decoded in the task that reads it, with no shuffle.
"""

from collections.abc import Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh32_intdigest

from flightlake.llm.boosting import Tree, fit_trees, predict_log_odds, to_bins
from flightlake.llm.dom import parse_pages
from flightlake.llm.frames import map_batches, sample_rows, sanitize_text
from flightlake.llm.node_features import attribute_array, node_features, subtree_sums
from flightlake.llm.page_layouts import generated_page
from flightlake.sources.workspace import cached


def generate_examples(
    spark: SparkSession, n_pages: int = 2000, first_seed: int = 0
) -> DataFrame:
    """Generate the ``html`` and main ``text`` of synthetic pages with varied layouts."""

    def generate_batch(seeds: pa.RecordBatch) -> pa.RecordBatch:
        html, text = zip(*map(generated_page, seeds["id"].to_pylist()), strict=True)
        return pa.record_batch({"html": html, "text": text})

    seeds = spark.range(first_seed, first_seed + n_pages)
    return map_batches(seeds, generate_batch, "html string, text string")


def train_extractor(
    examples: DataFrame, max_nodes: int = 200_000, n_trees: int = 120
) -> list[Tree]:
    """Fit gradient-boosted trees on up to ``max_nodes`` nodes sampled from ``examples``.

    Each example has ``html`` and its main ``text``. A node is labelled positive if a text block in
    its subtree equals one of the lines of ``text``.
    """
    pages = examples.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    nodes = map_batches(pages, _label_nodes, "ticket long, bins binary, main boolean")
    with cached(nodes):
        sample = sample_rows(nodes, max_nodes).toArrow()
    if not len(sample):
        raise ValueError("Training needs at least one example page")
    bins = np.frombuffer(b"".join(sample["bins"].to_pylist()), np.uint8).reshape(
        len(sample), -1
    )
    return fit_trees(np.ascontiguousarray(bins.T), sample["main"].to_numpy(), n_trees)


def extract_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. Scripts, styles, form controls and
    hidden elements are excluded. Unclosed elements are closed automatically at any nesting depth.

    Null or empty HTML produces an empty string. Each input row produces one output row, even with a
    null or duplicate ID or URL. Other columns are ignored. Empty input produces empty output.
    """
    pages = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    return map_batches(
        pages, partial(_extract_batch, trees=trees), pages.schema.toDDL()
    )


def select_best_subtree(scores: Sequence[float], parents: Sequence[int]) -> list[bool]:
    """Return a mask of the highest-scoring node set that includes each selected node's parent.

    Ties are resolved by dropping the node. Parents must precede their children, and a root is its
    own parent.
    """
    subtree_scores = list(scores)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    mask = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        mask[node] &= mask[parent]
    return mask


def _label_nodes(examples: pa.RecordBatch) -> pa.RecordBatch:
    pages = examples["html"].to_pylist()
    (nodes, offsets), is_main_line, sample_keys = parse_pages(pages), [], []
    for html, text, (start, end) in zip(
        pages, examples["text"], pairwise(offsets), strict=True
    ):
        main_lines = set(text.as_py().split("\n")) - {""}
        is_main_line += [node.text in main_lines for node in nodes[start:end]]
        sample_keys.append(
            (xxh32_intdigest(html.encode()) << 30) + np.arange(end - start)
        )
    bins = [node.tobytes() for node in to_bins(node_features(nodes, offsets)).T]
    is_main = subtree_sums(np.array(is_main_line), attribute_array(nodes, "end")) > 0
    return pa.record_batch(
        {"ticket": np.concatenate(sample_keys), "bins": bins, "main": is_main}
    )


def _extract_batch(pages: pa.RecordBatch, trees: list[Tree]) -> pa.RecordBatch:
    nodes, offsets = parse_pages(pages["text"].to_pylist())
    scores = predict_log_odds(trees, to_bins(node_features(nodes, offsets)))
    mask = select_best_subtree(scores.tolist(), [node.parent for node in nodes])
    texts = [
        "\n".join(
            node.text
            for node in compress(nodes[start:end], mask[start:end])
            if node.text
        )
        for start, end in pairwise(offsets)
    ]
    return pages.set_column(2, "text", pa.array(texts, pa.string()))
