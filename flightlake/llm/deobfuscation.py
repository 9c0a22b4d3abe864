"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each input character can be kept, replaced by a letter it resembles, or deleted. These candidates
form a lattice whose arcs carry channel costs. The Viterbi algorithm finds the path that minimizes
the combined cost under the channel and a character language model trained on the corpus. Words
with only one possible path need no decoding and are skipped.
"""

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import strings
from flightlake.llm.frames import Batches, map_partitions, map_texts, texts

# Maps digits, symbols and Cyrillic homoglyphs to the letters they can represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
        "8": "b",
    },
    **{
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "*": "aeiou",
        "€": "e",
    },
    **{
        "а": "a",
        "с": "c",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "ѕ": "s",
        "х": "x",
        "у": "y",
    },
}
# These can also end ordinary words, so they only count as obfuscation before a letter.
TRAILING_PUNCTUATION = "!|+*"
# Characters inserted between letters to break up a word. The last four are invisible.
SEPARATOR_CHARS = " .-_*~/\u00ad\u200b\u200c\u200d"

# Channel costs, as negative log-probabilities.
SUBSTITUTION_COST = 2.0
DROP_FROM_RUN, DROP_FROM_PAIR = 0.3, 11.0
DROP_GAP, KEEP_GAP, DROP_SPACER = 0.2, 1.5, 6.0
# Cost of deleting a whole separator run between two fragments of up to FRAGMENT_LETTERS letters.
DROP_SPLIT, FRAGMENT_LETTERS = 4.0, 3

# Model alphabet: whitespace, a to z, and one class each for digits, punctuation and other letters.
SPACE = 0
DIGIT = 27
SIGN = 28
OTHER_LETTER = 29
N_SYMBOLS = 30
NGRAM_ORDER = 4
N_STATES = N_SYMBOLS ** (NGRAM_ORDER - 1)

# Longer spans are decoded in consecutive chunks to limit the Viterbi steps per batch.
_CHUNK_CHARACTERS = 256
_CHUNKS_PER_BATCH = 4096
# Code points beyond the lookup table are clipped to its last entry, which is a letter.
_TABLE_SIZE = 0x2103
_EPSILON = -1


@dataclass(frozen=True)
class CharacterModel:
    """A 4-gram model holding the cost of each symbol given the previous three in its word."""

    costs: np.ndarray

    def restore(self, batch_texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        joined, text_bounds = _concat_texts(batch_texts)
        starts, ends = _find_ambiguous_spans(_to_code_points(joined))
        spans = [joined[start:end] for start, end in zip(starts, ends, strict=True)]
        unique_spans = list(dict.fromkeys(spans))
        decoded = {}
        for first in range(0, len(unique_spans), _CHUNKS_PER_BATCH):
            chunks = unique_spans[first : first + _CHUNKS_PER_BATCH]
            decoded |= zip(chunks, self.viterbi(chunks, whole_runs=True), strict=True)

        restored = []
        span_bounds = np.searchsorted(starts, text_bounds).tolist()
        for (pos, text_end), (first, last) in zip(
            pairwise(text_bounds), pairwise(span_bounds)
        ):
            parts = []
            for i in range(first, last):
                parts += joined[pos : starts[i]], decoded[spans[i]]
                pos = ends[i]
            restored.append("".join(parts) + joined[pos : text_end - 1])
        return pa.array(restored, pa.string())

    def viterbi(self, chunks: list[str], whole_runs: bool = False) -> list[str]:
        """Decode ``chunks`` as one vectorized batch. A newline after each chunk merges its paths.

        With ``whole_runs``, a separator run that still divides two words is preserved in full.
        """
        bounds = strings.bounds_of([len(chunk) + 1 for chunk in chunks])
        outputs, arc_costs = build_lattice("\n".join(chunks) + "\n")
        pos = bounds[:-1]
        state = np.zeros(len(chunks), np.int64)
        cost = np.zeros(len(chunks))
        active, steps = np.arange(len(chunks)), []
        while len(active):
            path, arc = np.nonzero(np.isfinite(arc_costs[pos[active]]))
            path = active[path]
            pos, state, output = pos[path], state[path], outputs[pos[path], arc]
            symbol = _lookup(_SYMBOLS, output)
            is_emitted = output != _EPSILON
            cost = (
                cost[path]
                + arc_costs[pos, arc]
                + is_emitted * self.costs[state, symbol]
            )
            next_state = (state * N_SYMBOLS + symbol) % N_STATES * (symbol != SPACE)
            state = np.where(is_emitted, next_state, state)

            node = pos * N_STATES + state
            order = np.lexsort([cost, node])
            best = order[np.diff(node[order], prepend=-1) != 0]
            steps.append((pos[best], output[best], path[best]))
            pos = pos[best] + 1
            state = state[best]
            cost = cost[best]
            active = np.flatnonzero(output[best] != ord("\n"))

        decoded = np.empty(bounds[-1], np.int32)
        best_paths = np.empty(0, np.int64)
        for pos, output, backpointers in reversed(steps):
            best_paths = np.concatenate(
                [best_paths, np.flatnonzero(output == ord("\n"))]
            )
            decoded[pos[best_paths]] = output[best_paths]
            best_paths = backpointers[best_paths]
        if whole_runs:
            original = outputs[:, 0]
            flags = _ObfuscationFlags(original)
            is_separator = flags.gap | (flags.split > 0)
            run_ids = np.cumsum(~is_separator)
            keep = is_separator & np.isin(
                run_ids, run_ids[is_separator & (decoded == original)]
            )
            decoded = np.where(keep & (decoded == _EPSILON), original, decoded)
        return (
            decoded[decoded != _EPSILON].tobytes().decode("utf-32-le").split("\n")[:-1]
        )


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on all texts with interpolated Witten-Bell smoothing.

    At most 30^4 counts are collected to the driver. An empty corpus gives a uniform symbol model.
    """
    partial_counts = map_partitions(
        texts(docs).select("text"), _count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((N_SYMBOLS,) * NGRAM_ORDER)
    counts.flat[totals["gram"].to_numpy()] = totals["n"].to_numpy()

    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for n_marginalized in reversed(range(NGRAM_ORDER)):
        ngram_counts = counts.sum(tuple(range(n_marginalized)))
        n_types = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_types * probs) / (
            ngram_counts.sum(-1, keepdims=True) + n_types
        )
    # Each character class shares its probability among roughly ten characters.
    probs[..., DIGIT:] /= 10
    return CharacterModel(
        -np.log(probs).reshape(N_STATES, N_SYMBOLS).astype(np.float32)
    )


def restore_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return each row's ``doc_id`` and deobfuscated ``text``, treating null text as empty."""
    return docs.select("doc_id", map_texts(docs, model.restore, "string").alias("text"))


def char_to_symbol(character: str) -> int:
    if character in ascii_lowercase:
        return 1 + ascii_lowercase.index(character)
    if character.isspace():
        return SPACE
    return (
        DIGIT if character in digits else OTHER_LETTER if character.isalpha() else SIGN
    )


def _members(characters) -> np.ndarray:
    return np.isin(np.arange(_TABLE_SIZE), list(map(ord, characters)))


def _build_letter_table() -> np.ndarray:
    table = np.full(
        (_TABLE_SIZE, max(map(len, HOMOGLYPHS.values()))), _EPSILON, np.int8
    )
    for homoglyph, letters in HOMOGLYPHS.items():
        table[ord(homoglyph), : len(letters)] = list(letters.encode())
    return table


_SYMBOLS = np.array(
    [char_to_symbol(chr(code)) for code in range(_TABLE_SIZE)], np.uint8
)
_LETTERS = _build_letter_table()
_LATIN, _LETTER, _DISGUISE, _CLOSING, _SPACER, _BLANK = (1 << bit for bit in range(6))
_CHAR_FLAGS = (
    _LATIN * _members(ascii_lowercase)
    + _LETTER * (_members(ascii_lowercase) | (_SYMBOLS == OTHER_LETTER))
    + _DISGUISE * _members(HOMOGLYPHS)
    + _CLOSING * _members(TRAILING_PUNCTUATION)
    + _SPACER * _members(SEPARATOR_CHARS)
    + _BLANK * (_SYMBOLS == SPACE)
).astype(np.uint8)


def _lookup(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return table.take(codes, axis=0, mode="clip")


def _concat_texts(batch_texts: pa.Array) -> tuple[str, list[int]]:
    """Concatenate the lowercased, newline-terminated texts; return the string and text offsets."""
    lowered = pc.utf8_lower(batch_texts).to_pylist()
    return (
        "\n".join([*lowered, ""]),
        strings.bounds_of([len(t) + 1 for t in lowered]).tolist(),
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Return ``values[i + offset]`` for each index ``i``, or zero where it is out of bounds."""
    padded = np.pad(values, abs(offset))
    return padded[abs(offset) + offset :][: len(values)]


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(N_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in batches:
        symbols = _lookup(_SYMBOLS, _to_code_points(_concat_texts(batch["text"])[0]))
        ngrams, in_word = symbols.astype(np.int32), True
        for lag in range(1, NGRAM_ORDER):
            previous = _shift(symbols, -lag) * in_word
            ngrams += previous * np.int32(N_SYMBOLS**lag)
            in_word = previous != SPACE
        counts += np.bincount(ngrams, minlength=len(counts))
    yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})


class _ObfuscationFlags:
    """Per-character boolean masks for each type of obfuscation in a text.

    ``split`` is not a mask: it holds the length of each separator run between two short fragments.
    """

    def __init__(self, codes: np.ndarray):
        flags = _lookup(_CHAR_FLAGS, codes)
        latin, letter, homoglyph, trailing_punct, separator, self.blank = (
            flags & flag != 0
            for flag in (_LATIN, _LETTER, _DISGUISE, _CLOSING, _SPACER, _BLANK)
        )
        self.substitute = homoglyph & (
            _shift(latin, 1) | _shift(latin, -1) & ~trailing_punct
        )

        self.repeat = (codes == _shift(codes, -1)) & ~self.blank
        self.in_run = self.repeat & (_shift(self.repeat, -1) | _shift(self.repeat, 1))
        self.repeated_letter = self.repeat & latin | self.in_run & letter

        in_fragment = letter | homoglyph & ~separator
        bounds = np.flatnonzero(np.diff(in_fragment, prepend=False, append=False))
        sizes = bounds[1::2] - bounds[::2]
        starts = bounds[1:-1:2]
        ends = bounds[2::2]
        non_sep_counts = strings.bounds_of(~separator)
        is_sep_run = non_sep_counts[starts] == non_sep_counts[ends]
        max_size = np.maximum(sizes[:-1], sizes[1:])

        def expand_runs(run_values: np.ndarray) -> np.ndarray:
            values = np.zeros(len(bounds) + 1, run_values.dtype)
            values[2:-1:2] = run_values
            return np.repeat(values, np.diff(bounds, prepend=0, append=len(codes)))

        is_char_gap = is_sep_run & (max_size == 1)
        self.gap = expand_runs(
            is_char_gap & (_shift(is_char_gap, -1) | _shift(is_char_gap, 1))
        )
        latin_like = latin | self.substitute
        letter_like = letter | self.substitute
        is_split = (
            is_sep_run
            & (max_size <= FRAGMENT_LETTERS)
            & letter_like[starts - 1]
            & letter_like[ends]
        )
        is_split &= latin_like[starts - 1] | latin_like[ends]
        self.split = expand_runs((is_split * (ends - starts)).astype(np.int32))
        self.spaced_letter = self.gap & (_shift(letter, -1) | _shift(letter, 1))
        self.spacer = separator & ~self.blank & _shift(letter, -1) & _shift(letter, 1)


def _find_ambiguous_spans(codes: np.ndarray) -> tuple[list[int], list[int]]:
    """Return start and end offsets of words and spaced-letter runs with multiple decodings."""
    flags = _ObfuscationFlags(codes)
    is_ambiguous = (
        flags.substitute | flags.repeated_letter | flags.spaced_letter | flags.spacer
    )
    is_ambiguous |= flags.split > 0
    breaks = np.concatenate(
        [[-1], np.flatnonzero(flags.blank & ~flags.gap & (flags.split == 0))]
    )
    next_break = np.unique(np.searchsorted(breaks, np.flatnonzero(is_ambiguous)))
    starts = breaks[next_break - 1] + 1
    ends = breaks[next_break]

    chunk_bounds = strings.bounds_of(-((starts - ends) // _CHUNK_CHARACTERS))
    span_ids = strings.bounds_to_group_ids(chunk_bounds)
    starts = starts[span_ids] + _CHUNK_CHARACTERS * (
        np.arange(len(span_ids)) - chunk_bounds[span_ids]
    )
    return (
        starts.tolist(),
        np.minimum(starts + _CHUNK_CHARACTERS, ends[span_ids]).tolist(),
    )


def build_lattice(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the arc outputs and costs for each character. Missing arcs have infinite cost."""
    codes = _to_code_points(text)
    flags = _ObfuscationFlags(codes)
    letters = _lookup(_LETTERS, codes)
    deletion_costs = np.select(
        [flags.gap, flags.in_run, flags.spacer, flags.split > 0, flags.repeat],
        [
            DROP_GAP,
            DROP_FROM_RUN,
            DROP_SPACER,
            DROP_SPLIT / flags.split.clip(1),
            DROP_FROM_PAIR,
        ],
        np.inf,
    )
    substitution_costs = np.where(letters == _EPSILON, np.inf, SUBSTITUTION_COST)
    outputs = np.column_stack([codes, np.full_like(codes, _EPSILON), letters])
    return outputs, np.column_stack(
        [KEEP_GAP * flags.gap, deletion_costs, substitution_costs]
    )
