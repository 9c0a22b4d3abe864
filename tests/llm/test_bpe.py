"""Test byte-level BPE against a reference encoder and with encode/decode round trips."""

import os
import struct
from base64 import b64decode
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.errors import PythonException

from flightlake.llm import bpe, queries
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_prose,
    make_text_df,
    with_conflicting_columns,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def edge_case_texts() -> list[str | None]:
    rng = Random(0)
    parts = [
        *"   \n\t\r\0\x1c\x85\xa0\u2003\u3000\u200b'aeé1٣!-日本😀\u0301«",
        "'s",
        "'ll",
        "the",
    ]
    texts = [
        None,
        "",
        " ",
        "a ",
        " a",
        "<|endoftext|>",
        "a" * 5_000,
        random_prose(rng, 20_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2_000)]
    characters = [chr(code) for code in range(0x32400) if not 0xD800 <= code < 0xE000]
    return texts + [
        "'s a".join(characters[i : i + 64]) for i in range(0, len(characters), 64)
    ]


def test_token_ids_match_reference_encoder_and_round_trip(
    spark, vocabulary, expected_ids
):
    texts = edge_case_texts()
    tokens = bpe.encode(make_documents(spark, texts), vocabulary, ["ids"])
    rows = collect_by_id(bpe.decode(tokens, vocabulary))
    assert [
        i for i, text in enumerate(texts) if rows[i].ids != expected_ids(text)
    ] == []
    assert [i for i, text in enumerate(texts) if rows[i].text != (text or "")] == []


def test_offsets_are_code_points_and_cover_split_characters(spark, vocabulary):
    texts = ["Héllo  wörld", "", "a😀b", "日本語 text\n"]
    rows, (tokenizer, _) = (
        collect_by_id(bpe.encode(make_documents(spark, texts), vocabulary)),
        vocabulary.open(),
    )
    for i, text in enumerate(texts):
        assert list(zip(rows[i].starts, rows[i].ends)) == tokenizer.encode(text).offsets
    assert (rows[2].starts, rows[2].ends) == ([0, 1, 1, 2], [1, 2, 2, 3])


def test_decode_handles_partial_characters_and_nulls(spark, vocabulary, expected_ids):
    ids = expected_ids("a😀")
    input_rows = [(0, ids), (1, ids[:-1]), (2, None), (3, []), (4, [None, ids[0]])]
    tokens = with_conflicting_columns(
        create_local_df(spark, input_rows, "doc_id long, ids array<int>")
    )
    rows = collect_by_id(bpe.decode(tokens, vocabulary))
    assert [rows[i].text for i in range(5)] == ["a😀", "a�", "", "", "a"]
    assert rows[1].decoded == "a😀".encode()[:-1]


def test_decode_raises_on_unknown_token_id(spark, vocabulary):
    with pytest.raises(PythonException, match="out of bounds"):
        bpe.decode(
            create_local_df(spark, [([10**6],)], "ids array<int>"), vocabulary
        ).collect()


def test_preserves_row_count(spark, vocabulary):
    docs = make_text_df(spark, [(1, "a"), (1, "a"), (None, "a")])
    assert [row.ids for row in bpe.encode(docs, vocabulary).collect()] == [[64]] * 3
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_stored_document_digests_match_reference(spark, data_dir, expected_ids):
    rows = collect_by_id(queries.token_digests(spark, data_dir))
    for doc in queries.read_table(spark, data_dir, "documents").collect():
        ids = expected_ids(doc.text)
        assert rows[doc.doc_id][1:] == (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256((doc.text or "").encode()).hexdigest(),
        )
