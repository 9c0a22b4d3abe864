"""Byte-level byte-pair encoding and decoding of text columns, over Arrow batches.

The ``tokenizers`` library merges characters, so each byte is mapped to a unique printable
character. Decoding inverts that mapping and yields bytes, because a token may contain only part of
a character. Neither operation requires a shuffle.
"""

import os
from base64 import b64decode
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from flightlake.llm import strings
from flightlake.llm.frames import (
    Batches,
    limit_arrow_batches,
    map_partitions,
    texts,
    sanitize_text,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
OUTPUTS = {
    **dict.fromkeys(["ids", "starts", "ends"], "array<int>"),
    **dict.fromkeys(["packed", "decoded"], "binary"),
}

# No whitespace character starts with one of these bytes in UTF-8.
_IS_WORD_START = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
_SEGMENTS_PER_CALL = 256


def byte_characters() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next unused one from U+0100."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, serialized as JSON so that it can be sent to executors."""

    description: str

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary whose merges are ordered by the rank of the merged token."""
        byte_to_char = byte_characters()
        ids = {
            token.decode("latin-1").translate(byte_to_char): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ids, key=ids.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ids and token[split_at:] in ids
        ]
        tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
        # Split into contractions and runs of letters, digits, other symbols and whitespace.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def open(self) -> tuple[Tokenizer, pa.Array]:
        """Return the deserialized tokenizer and each token's bytes, indexed by id."""
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.description)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            token.translate(char_to_byte).encode("latin-1") for token in tokens
        ]
        return tokenizer, pa.array(token_bytes, pa.large_binary())


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a file of base64 tokens and their ranks, defaulting to the one in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    return Vocabulary.from_ranks({b64decode(token): int(rank) for token, rank in lines})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
) -> DataFrame:
    """Tokenize each full text without special tokens; return ``doc_id`` and the chosen ``outputs``:

    - ``ids``: the token ids.
    - ``starts``, ``ends``: each token's code point offsets, end exclusive. If a character is split
      across tokens, each of them spans the whole character.
    - ``packed``: the ids as little-endian unsigned 32-bit integers, the training shard format.
    - ``decoded``: the bytes that the ids decode to, for a round trip in one pass through Python.

    Null or empty text produces no tokens. Returns one row per input row, even for null or duplicate
    document ids. Other columns are ignored, and empty input produces an empty result.
    """

    def encode_batches(batches: Batches) -> Batches:
        tokenizer, token_bytes = vocabulary.open()
        token_lengths = pc.binary_length(token_bytes).to_numpy()
        for batch in batches:
            data, text_bounds = strings.utf8_bytes(batch["text"])
            ids = _encode_bytes(data, text_bounds, tokenizer, token_lengths)
            byte_offsets = strings.bounds_of(token_lengths[ids])
            bounds = np.searchsorted(byte_offsets, text_bounds)
            packed = strings.slice_strings(
                ids.astype("<u4").view(np.uint8), 4 * bounds
            ).cast(pa.binary())
            columns = dict(
                doc_id=batch["doc_id"],
                ids=strings.to_list_array(ids, bounds),
                packed=packed,
            )
            if {"starts", "ends"} & set(outputs):
                columns |= _to_code_point_offsets(data, byte_offsets, bounds)
            if "decoded" in outputs:
                columns["decoded"] = _decode_token_ids(columns["ids"], token_bytes)
            yield pa.record_batch(columns).select(["doc_id", *outputs])

    schema = ", ".join(
        ["doc_id long", *(f"{name} {OUTPUTS[name]}" for name in outputs)]
    )
    return map_partitions(texts(docs), encode_batches, schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column, adding or replacing ``decoded`` (bytes) and ``text``.

    Characters split across tokens are reassembled. An incomplete character, e.g. at a slice
    boundary, is preserved in ``decoded`` and becomes U+FFFD in ``text``. Null arrays are treated as
    empty and null ids are skipped. An out-of-vocabulary id raises an error.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, token_bytes = vocabulary.open()
        return (_decode_token_ids(ids, token_bytes) for ids in batches)

    limit_arrow_batches(tokens.sparkSession)
    decoded = tokens.withColumn("decoded", F.arrow_udf(decode_batches, "binary")("ids"))
    return decoded.withColumn("text", sanitize_text("decoded"))


def _decode_token_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    data, byte_offsets = strings.utf8_bytes(
        token_bytes.take(ids.flatten()).fill_null(b"")
    )
    bounds = strings.bounds_of(ids.value_lengths().fill_null(0).to_numpy())
    return strings.slice_strings(data, byte_offsets[bounds]).cast(pa.binary())


def _encode_bytes(
    data: np.ndarray,
    text_bounds: np.ndarray,
    tokenizer: Tokenizer,
    token_lengths: np.ndarray,
) -> np.ndarray:
    """Return the concatenated token ids of all texts in a batch.

    A space followed by non-whitespace always starts a new match of the pre-tokenizer pattern.
    Texts are split there and deduplicated, so each distinct segment is tokenized only once.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & strings.translate(
        data[1:], _IS_WORD_START
    ).view(bool)
    is_boundary[text_bounds] = True
    segments = strings.slice_strings(
        data, np.flatnonzero(is_boundary)
    ).dictionary_encode()
    unique_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()

    def encode_chunk(start: int) -> list[int]:
        words = [unique_segments[start : start + _SEGMENTS_PER_CALL]]
        return tokenizer.encode_batch_fast(words, is_pretokenized=True)[0].ids

    encoded_chunks = map(
        encode_chunk, range(0, len(unique_segments), _SEGMENTS_PER_CALL)
    )
    ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
    _, segment_bounds = strings.utf8_bytes(segments.dictionary)
    ids_by_segment = strings.to_list_array(
        ids, np.searchsorted(strings.bounds_of(token_lengths[ids]), segment_bounds)
    )
    return ids_by_segment.take(segments.indices).flatten().to_numpy()


def _to_code_point_offsets(
    data: np.ndarray, byte_offsets: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    """Convert token ``byte_offsets`` within a batch to code point offsets within each text."""
    char_counts = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data & 0xC0 != 0x80, out=char_counts[1:])
    text_starts = np.repeat(char_counts[byte_offsets[bounds[:-1]]], np.diff(bounds))
    return {
        "starts": strings.to_list_array(
            char_counts[byte_offsets[:-1] + 1] - 1 - text_starts, bounds
        ),
        "ends": strings.to_list_array(
            char_counts[byte_offsets[1:]] - text_starts, bounds
        ),
    }
