"""A pair of Bloom filters, for hashes seen once and seen twice, built and merged across a cluster.

These are blocked Bloom filters: a hash sets one bit in each byte of a single 64-bit word. Tasks therefore store and
shuffle only the words they modify, and filters are merged word by word. The seen-once filter grows with the corpus
and exists only as segments within tasks. Only the seen-twice filter, which grows with the duplicates, is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.llm.frames import materialize_to_parquet
from haulwatt.llm.tasks import prepare_tasks

_HASHES_PER_WORD = 2
_MASK_BITS = 24
_SEGMENT_BITS = 16
_ENTRY_DTYPE = np.dtype([("word", "<u2"), ("once", "<u8"), ("twice", "<u8")])


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _words_and_masks(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros_like(hashes)
    for byte in range(8):
        masks |= np.uint64(1 << 8 * byte) << ((hashes >> 3 * byte) & 7)
    return ((hashes >> _MASK_BITS) & (n_words - 1)).astype(np.int64), masks


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test unsigned 64-bit hashes for membership. False positives are possible, but false negatives are not."""
    words, masks = _words_and_masks(hashes, len(bloom))
    return bloom[words] & masks == masks


def _build_local_filters(hashes: np.ndarray, n_words: int) -> pa.RecordBatch:
    """Build both filters for a batch of hashes and return the modified words of each segment."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    words, masks = _words_and_masks(unique_hashes, n_words)
    unique_words, entry_idx = np.unique(words, return_inverse=True)
    entries = np.zeros(len(unique_words), _ENTRY_DTYPE)
    entries["word"] = unique_words & ((1 << _SEGMENT_BITS) - 1)
    np.bitwise_or.at(entries["twice"], entry_idx[counts > 1], masks[counts > 1])
    # Each iteration inserts one hash into every word that still has pending hashes.
    while len(masks):
        target_idx, mask_idx = np.unique(entry_idx, return_index=True)
        entries["twice"][target_idx] |= entries["once"][target_idx] & masks[mask_idx]
        entries["once"][target_idx] |= masks[mask_idx]
        entry_idx = np.delete(entry_idx, mask_idx)
        masks = np.delete(masks, mask_idx)
    segments, starts = np.unique(unique_words >> _SEGMENT_BITS, return_index=True)
    payloads = [
        entries[start:end].tobytes() for start, end in pairwise([*starts, len(entries)])
    ]
    return pa.record_batch(
        {"segment": segments, "entries": pa.array(payloads, pa.binary())}
    )


def _merge_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's merged seen-twice words. A bit is set if either side saw it twice or both saw it once."""
    seen_once, seen_twice = np.zeros((2, 1 << _SEGMENT_BITS), np.uint64)
    for batch in batches:
        for payload in batch["entries"].to_pylist():
            entries = np.frombuffer(payload, _ENTRY_DTYPE)
            seen_twice[entries["word"]] |= entries["twice"] | (
                seen_once[entries["word"]] & entries["once"]
            )
            seen_once[entries["word"]] |= entries["once"]
    matchable_idx = np.flatnonzero(seen_twice.view(np.uint8).reshape(-1, 8).all(axis=1))
    words = matchable_idx + (key[0].as_py() << _SEGMENT_BITS)
    yield pa.record_batch(
        {"word": words, "bits": seen_twice[matchable_idx].view(np.int64)}
    )


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    expected_hashes: int,
    max_bytes: int,
) -> np.ndarray:
    """Build a Bloom filter of at most ``max_bytes`` containing every hash that ``hash_fn`` produces more than once.

    An oversized filter is shrunk by OR-ing its words together, which adds false positives but no false negatives.
    """
    prepare_tasks(df.sparkSession)
    n_words = min(
        _next_power_of_two(expected_hashes // _HASHES_PER_WORD), 1 << 64 - _MASK_BITS
    )

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_build_local_filters(hash_fn(batch), n_words) for batch in batches)

    segments = df.mapInArrow(
        build_partition_filters, "segment long, entries binary"
    ).groupBy("segment")
    words_df = materialize_to_parquet(
        segments.applyInArrow(_merge_segment, "word long, bits long")
    )
    size = min(
        n_words,
        _next_power_of_two(4 * words_df.count()),
        _next_power_of_two(max_bytes // 16 + 1),
    )
    folded = (
        words_df.groupBy((F.col("word") % size).alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return bloom.view(np.uint64)
