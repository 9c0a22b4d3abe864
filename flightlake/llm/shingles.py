"""Hash word shingles to 64 bits and bound how many each document shares with other documents."""

from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import strings
from flightlake.llm.frames import Batches, map_batches, map_partitions

# Target amount of text whose shingles one task compares at a time (about two million shingles).
TEXT_BYTES_PER_BUCKET = 12 * 1024 * 1024

_WORD_KINDS = strings.byte_kinds()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id``, its distinct ``shingles``, and the set's ``size`` and ``digest``."""
    schema = "doc_id long, size long, digest binary, shingles array<long>"
    return map_batches(docs, partial(_shingle_batch, width=width), schema)


def compute_overlap_bounds(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``most_shared``, an upper bound on pairwise overlap.

    Most shingles occur only once in a corpus, and one row per shingle would be several times
    larger than the text. Each batch therefore shuffles packed four-byte fingerprints, partitioned
    by hash. Two occurrences prove that a shingle is shared, so the batch counts any others
    locally. This avoids bucket skew from hot shingles, such as one in a third of all documents.
    Fingerprint collisions only loosen the bound.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, text_bytes // TEXT_BYTES_PER_BUCKET)
    packed = map_batches(
        docs,
        partial(_bucket_shingles, width=width, n_buckets=n_buckets),
        "bucket long, tallies binary, marks binary, owners binary",
    )
    buckets = packed.repartitionById(n_buckets, F.col("bucket").cast("int"))
    counts = map_partitions(
        buckets.drop("bucket"), _settle, "doc_id long, size long, shared long"
    )
    return counts.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"), F.sum("shared").alias("most_shared")
    )


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens = strings.tokenize(pc.ascii_lower(texts), _WORD_KINDS)
    word_hashes = strings.hash_tokens(tokens.distinct)

    # Zero-pad each text so shingles never span two texts and short texts still fill one shingle.
    padded = np.zeros(len(tokens.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(tokens.codes)) + width * tokens.rows] = word_hashes[
        tokens.codes
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    sets = []
    for row, (first, end) in enumerate(pairwise(tokens.bounds.tolist())):
        start = first + width * row
        count = max(end - first - width + 1, min(end - first, 1))
        ordered = np.sort(hashes[start : start + count].view(np.int64))
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def _shingle_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    sets = _hash_shingles(batch["text"], width)
    sizes = [len(shingles) for shingles in sets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [sha256(shingles).digest() for shingles in sets],
            "shingles": strings.to_list_array(
                np.concatenate(sets), strings.bounds_of(sizes)
            ),
        }
    )


def _bucket_shingles(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch into one row per bucket. Partial counts are bucketed by ``doc_id``."""
    sets = _hash_shingles(batch["text"], width)
    doc_ids = batch["doc_id"].to_numpy()
    sizes = [len(shingles) for shingles in sets]
    shingles, rows = np.concatenate(sets), strings.bounds_to_group_ids(
        strings.bounds_of(sizes)
    )
    is_counted = _is_third_or_later(shingles)
    counts = np.column_stack(
        [doc_ids, sizes, np.bincount(rows[is_counted], minlength=len(sets))]
    )
    shingles, rows = shingles[~is_counted], rows[~is_counted]

    doc_buckets = doc_ids % n_buckets
    shingle_buckets = (shingles & 0xFFFFFFFF) % n_buckets
    doc_order = _stable_order(doc_buckets)
    shingle_order = _stable_order(shingle_buckets)
    buckets = np.union1d(doc_buckets, shingle_buckets)

    def pack(values: np.ndarray, sorted_buckets: np.ndarray) -> list[bytes]:
        ends = np.searchsorted(sorted_buckets, buckets, "right").tolist()
        return [values[start:end].tobytes() for start, end in pairwise([0, *ends])]

    shingle_buckets = shingle_buckets[shingle_order]
    return pa.record_batch(
        {
            "bucket": buckets,
            "tallies": pack(counts[doc_order], doc_buckets[doc_order]),
            "marks": pack(
                (shingles[shingle_order] >> 32).astype(np.int32), shingle_buckets
            ),
            "owners": pack(doc_ids[rows[shingle_order]], shingle_buckets),
        }
    )


def _settle(batches: Batches) -> Batches:
    """Yield a bucket's partial counts, plus a row per occurrence of a duplicated fingerprint."""
    counts, fingerprints, doc_ids = buffers = bytearray(), bytearray(), bytearray()
    for batch in batches:
        for buffer, column in zip(buffers, batch.columns, strict=True):
            buffer.extend(strings.utf8_bytes(column)[0])
    matched_ids = np.frombuffer(doc_ids, np.int64)[
        _is_repeated(np.frombuffer(fingerprints, np.int32))
    ]
    deltas = np.column_stack(
        [matched_ids, np.zeros_like(matched_ids), np.ones_like(matched_ids)]
    )
    rows = np.concatenate([np.frombuffer(counts, np.int64).reshape(-1, 3), deltas])
    yield pa.record_batch(list(rows.T), names=["doc_id", "size", "shared"])


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    duplicate_idx = np.flatnonzero(ordered[1:] == ordered[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_idx]] = mask[order[duplicate_idx + 1]] = True
    return mask


def _is_third_or_later(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    mask = np.zeros(len(values), bool)
    mask[order[2:][ordered[2:] == ordered[:-2]]] = True
    return mask


def _stable_order(buckets: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``, keeping a document's entries adjacent so ids compress well."""
    return np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
