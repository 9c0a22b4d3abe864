"""Detection and redaction of personal data (PII).

Email addresses, IP addresses, card numbers and international phone numbers have a fixed format and
are detected with regexes plus validation. Names, secrets, account numbers, local phone numbers and
street addresses can only be recognized from context; a skip-chain conditional random field (CRF)
detects those and labels repeated mentions consistently. No shuffle is required.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.frames import map_texts, sample_rows, texts
from flightlake.llm.planted_entities import generate_synthetic_example
from flightlake.llm.skip_chain import SkipChainModel, Span, fit_skip_chain

# Regexes for fixed-format PII. If a match fails after the run preceding (*SKIP), it also fails from
# every later position in that run, so skipping those positions keeps the search linear.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# The greedy patterns above also consume adjacent numbers, which makes validation fail. These
# stricter patterns find the valid number inside such a match.
EMBEDDED_PATTERNS = {
    "card": r"(?<![0-9])[0-9]{14,19}(?![0-9])",
    "phone": r"\+[0-9](?:[\x20().-]{0,2}[0-9]){9,14}?(?![0-9])",
}
PASSAGE_CHARACTERS = 500

# A text can only match the full pattern if it matches the corresponding prefilter.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+[0-9]",
}
_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"


def train_entity_model(docs: DataFrame, n_examples: int = 2000) -> SkipChainModel:
    """Train the CRF on ``n_examples`` passages from ``docs`` with synthetic entities injected.

    Passages are reused if there are too few documents, and filler text is used if there are none.
    To train on annotated texts instead, call ``fit_skip_chain``.
    """
    max_offset = F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(0))
    start = 1 + F.pmod(F.xxhash64("text"), max_offset + 1)
    passage = F.col("text").substr(start.cast("int"), F.lit(PASSAGE_CHARACTERS))
    sample = sample_rows(texts(docs), n_examples).select(passage)
    passages = sorted(row[0] for row in sample.collect()) or [""]
    examples = [
        generate_synthetic_example(passages[i % len(passages)], i)
        for i in range(n_examples)
    ]
    return fit_skip_chain(*zip(*examples, strict=True))


def find_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) in each full text.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then in
    ``PATTERNS`` order. They may overlap, but model and embedded-pattern spans are dropped if
    ``PATTERNS`` matches already cover them fully.

    A null or empty text has no spans. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    spans = map_texts(docs, partial(_build_span_array, model=model), _SPANS_SCHEMA)
    return docs.select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text stays null, and all
    rows and other columns are preserved.
    """
    redacted = map_texts(docs, partial(_redact_batch, model=model), "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def has_fixed_form(span: Column) -> Column:
    """Return whether the span was matched by one of the ``PATTERNS``."""
    return span["kind"].isin(*PATTERNS)


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split(".")
        )
    digits = [int(character) for character in candidate if character.isdigit()]
    if kind == "card":
        luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
        )
    return kind == "email" or 10 <= len(digits) <= 15


def _find_embedded_spans(kind: str, text: str, offset: int) -> list[Span]:
    matches = (
        match
        for match in regex.finditer(EMBEDDED_PATTERNS[kind], text)
        if _is_valid(kind, match[0])
    )
    return [
        (f"{kind}_in_run", offset + match.start(), offset + match.end())
        for match in matches
    ]


def _find_spans(batch_texts: pa.Array, model: SkipChainModel) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(batch_texts))]
    extra_spans_by_row = model.find(batch_texts)
    for kind, pattern in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch_texts, _PREFILTER_PATTERNS[kind])
        ).tolist():
            for match in regex.finditer(pattern, batch_texts[row].as_py()):
                if _is_valid(kind, match[0]):
                    spans_by_row[row].append((kind, *match.span()))
                elif kind in EMBEDDED_PATTERNS:
                    extra_spans_by_row[row] += _find_embedded_spans(
                        kind, match[0], match.start()
                    )

    for spans, extra_spans in zip(spans_by_row, extra_spans_by_row, strict=True):
        if spans and extra_spans:
            is_covered = np.zeros(max(end for *_, end in spans + extra_spans), bool)
            for _, start, end in spans:
                is_covered[start:end] = True
            extra_spans = [
                span for span in extra_spans if not is_covered[span[1] : span[2]].all()
            ]
        spans += extra_spans
        spans.sort(key=lambda span: span[1])
    return spans_by_row


def _build_span_array(batch_texts: pa.Array, model: SkipChainModel) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(_find_spans(batch_texts, model), pa.list_(span_type))


def _redact_batch(batch_texts: pa.Array, model: SkipChainModel) -> pa.Array:
    results = []
    for text, spans in zip(
        batch_texts.to_pylist(), _find_spans(batch_texts, model), strict=True
    ):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        results.append("".join(parts) + text[cursor:])
    return pa.array(results, pa.string())
