"""Test license detection against a brute-force phrase search and on reworded notices."""

import re
from random import Random

import pytest

from flightlake.llm import queries
from flightlake.llm.license_texts import NOTICES, Template
from flightlake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_text_df,
    plan_uses_python,
    write_tables,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return len(words), len(matches), first_start, last_start, ",".join(labels)


def test_base_phrases_match_brute_force(spark, tmp_path):
    rng = Random(0)
    parts = "GNU general Public LICENSE licence cc BY MİT mit apache é 2 _ - .".split()
    parts += ["gnu general public license", *" " * 14, "\n", "\xa0"]
    texts = [
        None,
        "",
        "...",
        "cc",
        "CC-BY cc by cc",
        "x " * 200_000 + "MIT License " * 5_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(500)]
    folder = write_tables(tmp_path, documents=make_documents(spark, texts))
    result = queries.document_licenses(spark, folder)
    rows = collect_by_id(result)
    assert [rows[i][1:6] for i in range(len(texts))] == list(map(brute_force, texts))
    for row in rows.values():
        assert row.labels == row.base_labels and row.score == (row.n_base > 0)
    assert not plan_uses_python(result)


def test_nearby_alignment_diagonals_merge_into_one_span(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [
        ["intro", *words],
        [*words[:6], "put", "in", *words[6:13], *words[14:]],
        words[:12],
        [*words[10:], *words[:10]],
        [*words[:10], *["far"] * 30, *words[10:]],
        words * 2,
    ]
    template = Template("own", " ".join(words), 0.7)
    rows = collect_by_id(
        scan_licenses(make_documents(spark, map(" ".join, texts)), [template])
    )
    spans = [[(m.start, m.end, m.coverage) for m in rows[i].matches] for i in range(6)]
    assert spans == [
        [(1, 21, 1.0)],
        [(0, 21, 19 / 21)],
        [],
        [],
        [],
        [(0, 20, 1.0), (20, 40, 1.0)],
    ]


def test_detects_reworded_notice_without_license_name(spark, tmp_path):
    notice = (
        NOTICES[0]
        .text.replace("any person", "anyone")
        .replace("software", "font software")
    )
    folder = write_tables(
        tmp_path, documents=make_documents(spark, [notice, "Under CC BY-NC 4.0."])
    )
    rows = collect_by_id(queries.document_licenses(spark, folder))
    assert (rows[0].base_labels, rows[0].labels) == ("", "mit") and 0.8 < rows[
        0
    ].score < 1
    assert (rows[1].base_labels, rows[1].labels) == ("cc-by", "cc-by,cc-by-nc")


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_text_df(
        spark, [(1, "cc by"), (1, "cc by"), (1, "a"), (None, "a cc by")]
    )
    rows = [
        (row.n_words, row.doc_id, len(row.matches))
        for row in scan_licenses(docs).collect()
    ]
    assert sorted(rows) == [(1, 1, 0), (2, 1, 1), (3, None, 1)]
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [Template("blank", "--")])
