"""Vectorized tokenization of Arrow text batches, without creating a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SEPARATOR, WORD, PUNCTUATION = range(3)
ASCII_WHITE_SPACE = " \t\n\v\f\r"


class Tokens(NamedTuple):
    """A batch's dictionary-encoded tokens, in order. Text i spans ``bounds[i]:bounds[i + 1]``."""

    distinct: pa.Array
    codes: np.ndarray  # each token's index into ``distinct``
    starts: np.ndarray  # each token's byte offset from the start of the batch
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each token belongs to."""
        return bounds_to_group_ids(self.bounds)


def byte_kinds(separators: str = ASCII_WHITE_SPACE, punctuation: str = "") -> bytes:
    """Build the byte-to-kind lookup table for ``tokenize``. Unlisted bytes default to ``WORD``."""
    kinds = dict.fromkeys(punctuation.encode(), PUNCTUATION)
    kinds |= dict.fromkeys(separators.encode(), SEPARATOR)
    return bytes(kinds.get(byte, WORD) for byte in range(256))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def slice_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the strings between consecutive ``offsets`` as a zero-copy view of ``data``."""
    offset_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def tokenize(texts: pa.Array, kind_table: bytes) -> Tokens:
    """Split ``texts`` into runs of bytes of the same kind, dropping separators."""
    data, text_offsets = utf8_bytes(texts)
    kinds = translate(data, kind_table)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_token = kinds[run_offsets[:-1]] != SEPARATOR
    encoded = slice_strings(data, run_offsets).filter(is_token).dictionary_encode()
    starts = run_offsets[:-1][is_token]
    bounds = np.searchsorted(starts, text_offsets)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), starts, bounds)


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    token_bytes = tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, token_bytes), np.uint64, len(tokens))


def bounds_of(sizes) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
