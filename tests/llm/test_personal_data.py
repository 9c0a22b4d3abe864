"""Test PII patterns against reference regexes, and the skip-chain CRF on held-out examples.

All addresses, numbers, names and secrets are synthetic.
"""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flightlake.llm import personal_data, queries, skip_chain
from flightlake.llm.planted_entities import generate_synthetic_example
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_prose,
    make_text_df,
    write_tables,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        sum(extract_digits(str(digit * (1 + index % 2))))
        for index, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, is_valid)) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return personal_data.train_entity_model(
        queries.read_table(spark, data_dir, "documents")
    )


def find_entities(model, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end in model.find(pa.array([text]))[0]
    ]


def test_structured_pii_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(0)
    parts = [
        *"..@@  -+_()a1é😀",
        "255",
        "256",
        "0007",
        "1.2.3",
        "b.org",
        "4111 1111 1111 1111",
    ]
    parts += ["+49 30 1234567", "password="]
    texts = [None, "", "4111111111111111@1.2.3.4", "a@b.c_d@e.f"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    folder = write_tables(tmp_path, documents=make_documents(spark, texts))
    rows = collect_by_id(queries.personal_data_spans(spark, folder))
    for n, spans in enumerate(map(plain_spans, texts)):
        counts = (sum(span.startswith(kind) for span in spans) for kind in PII_PATTERNS)
        assert rows[n][1:6] == (*counts, sha256(",".join(spans).encode()).hexdigest())
        assert [
            span
            for span in rows[n].spans.split(",")
            if span.split(":")[0] in PII_PATTERNS
        ] == spans


def test_skip_edges_propagate_context_cue_to_distant_mentions(model):
    filler = random_prose(Random(1), 300)
    text = (
        f"we met OKAFOR in Lagos. {filler} ask Dr. Okafor. {filler}"
        + " Okafor left." * 40
    )
    linear_chain_model = replace(
        model, pairwise=model.pairwise * np.array([1, 0])[:, None, None]
    )
    assert (
        find_entities(model, text) == [("name", "OKAFOR")] + [("name", "Okafor")] * 41
    )
    assert find_entities(linear_chain_model, text) == [("name", "Okafor")]
    assert model.find(pa.array(["ask Dr. Okafor", "Okafor left."]))[1] == []


def test_ignores_capitalised_numeric_and_repeated_tokens_without_context_cue(model):
    text = (
        "See Chapter 3 Early Years, version 7. My Lagos is 10 Times Larger. "
        + "Sur, " * 300
    )
    assert (
        find_entities(
            model, text + "To " * 300 + "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0"
        )
        == []
    )


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    pairwise = rng.normal(0, 0.6, (2, 3, 3))
    edges = [(np.arange(4), np.arange(1, 5)), (np.array([0]), np.array([4]))]
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_score = sum(
            pairwise[kind, labels[a], labels[b]].sum()
            for kind, (a, b) in enumerate(edges)
        )
        exact[labels, range(5)] += np.exp(scores[labels, range(5)].sum() + edge_score)
    beliefs, _ = skip_chain.propagate_beliefs(scores, edges, pairwise)
    assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=0.01)


def test_held_out_precision_and_recall(model):
    texts, spans = zip(
        *(
            generate_synthetic_example(random_prose(Random(n), 8), 10**6 + n)
            for n in range(500)
        )
    )
    predicted = {
        (n, span)
        for n, doc_spans in enumerate(model.find(pa.array(texts)))
        for span in doc_spans
    }
    expected = {(n, span) for n, doc_spans in enumerate(spans) for span in doc_spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_redaction_changes_only_stored_documents_containing_pii(
    spark, model, large_data_dir
):
    docs_df = queries.read_table(spark, large_data_dir, "documents")
    redacted = collect_by_id(personal_data.redact(docs_df, model))
    for doc in docs_df.collect():
        has_pii = bool(
            re.search(r'(?i)token = "|\+1 \(', doc.text) or plain_spans(doc.text)
        )
        has_pii |= any(map(is_card, re.findall("[0-9]+", doc.text)))
        assert (redacted[doc.doc_id].text != doc.text) == has_pii


def test_redacts_adjacent_numbers_and_secrets_containing_card_numbers(spark, model):
    expected_by_text = {
        "+1 (202) 555-0143 4111111111111111 10.0.0.1": "[PHONE_IN_RUN] [CARD_IN_RUN] [IP]",
        'token = "ab4111111111111111cd"': 'token = "[SECRET]"',
        "1 22 333 4444 55555 666666 7777777": "1 22 333 4444 55555 666666 7777777",
    }
    rows = collect_by_id(
        personal_data.redact(make_documents(spark, expected_by_text), model)
    )
    assert [rows[n].text for n in range(3)] == list(expected_by_text.values())


def test_redaction_handles_edge_case_rows(spark, model):
    long_text = "x" * 500_000 + " " + "1" * 100_000 + " @ 1.2 "
    rows = [
        (1, "to a@b.org"),
        (1, "to a@b.org"),
        (None, "é me@1.2.3.4 é"),
        (2, None),
        (3, ""),
    ]
    docs_df = make_text_df(
        spark, [*rows, (4, long_text + "password=hunter2, so hunter2")]
    )
    redacted_df = personal_data.redact(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        *("é [EMAIL] é", "to [EMAIL]", "to [EMAIL]", None, ""),
        long_text + "password=[SECRET], so [SECRET]",
    ]


def test_trains_usable_model_on_empty_corpus(spark):
    model = personal_data.train_entity_model(make_documents(spark, []))
    assert (
        personal_data.find_personal_data(make_documents(spark, []), model).collect()
        == []
    )
    assert (
        personal_data.find_personal_data(make_documents(spark, [None]), model)
        .first()
        .spans
        == []
    )
    assert find_entities(model, "so my name is Ada Byron now") == [
        ("name", "Ada Byron")
    ]
