"""Near-duplicate detection by SimHash fingerprints and pigeonhole blocks (Manku, Jain and Das Sarma, 2007).

A fingerprint is split into eight blocks. Two within Hamming distance ``d`` differ in at most ``d`` blocks, so they
match when fingerprints are joined on every combination of ``8 - d`` blocks. Fingerprints are deduplicated before the
join. A bucket then holds at most ``2^(8 d)`` of them, 65,536 for two bits, however many duplicates the corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.llm.components import connected_components
from haulwatt.llm.frames import (
    attach,
    row_key,
    get_shuffle_partitions,
    materialize_to_parquet,
    unique_column_name,
    with_group_extreme,
)
from haulwatt.llm.tasks import map_texts, prepare_tasks

HASH_SEED = 42
MAX_DISTANCE = 3

_BLOCKS = 8
_BLOCK_BITS = 8
_SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if more than half of its shingles' XXH64 hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _block_masks(max_distance: int) -> list[int]:
    """Return a signed bitmask for each combination of blocks that must match."""
    blocks = [
        ((1 << _BLOCK_BITS) - 1) << _BLOCK_BITS * block for block in range(_BLOCKS)
    ]
    masks = np.array(
        [sum(matching) for matching in combinations(blocks, _BLOCKS - max_distance)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair of nodes in place, pointing every node at the lowest in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _spanning_links(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Verify Hamming distances within buckets, and return a spanning forest instead of all matching pairs."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(members))
    for step in range(1, sizes.max()):
        active = active[active + step < bucket_end[active]]
        matches = active[
            np.bitwise_count((members[active] ^ members[active + step]).view(np.uint64))
            <= max_distance
        ]
        _union_roots(roots, node_indices[matches], node_indices[matches + step])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return edges (``node``, ``other``) between values of ``fingerprint``.

    The edges form the same connected components as the full set of pairs within ``max_distance`` bits.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    prepare_tasks(spark)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_links(batch["members"], max_distance) for batch in batches)

    masks = (F.lit(mask).cast("long") for mask in _block_masks(max_distance))
    blocking_keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    # The explode below multiplies the rows, so fix the partition count instead of letting AQE choose it.
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    keyed = distinct.select(
        "fingerprint", F.posexplode(blocking_keys).alias("choice", "blocks")
    )
    buckets = keyed.repartition("choice", "blocks").groupBy("choice", "blocks")
    candidates = buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
        F.size("members") > 1
    )
    return candidates.select("members").mapInArrow(
        verify_candidates, "node long, other long"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's canonical document as ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_col = map_texts(docs.sparkSession, compute_fingerprints, "long")
    fingerprints = materialize_to_parquet(
        docs.select(row_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Duplicates share a fingerprint, so salt and pre-aggregate to avoid skew when joining on it.
    salted = fingerprints.withColumn(
        "salt",
        F.pmod(F.xxhash64("key"), F.lit(get_shuffle_partitions(docs.sparkSession))),
    )
    rank = F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key")
    min_ranks = salted.groupBy("fingerprint", "salt").agg(F.min(rank).alias("rank"))
    with_root = min_ranks.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical = with_group_extreme(
        with_root, "root", F.min, F.col("rank"), "first", spread=F.col("rank")
    )
    return salted.join(canonical, ["fingerprint", "salt"]).select(
        "key", "fingerprint", F.col("first.key").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the lowest id in its component.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than a shingle is one shingle.
    A text without words has fingerprint zero and is linked like any other. Fingerprints are linked if their Hamming
    distance is at most ``max_distance``. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each group of :func:`near_duplicate_groups`.

    Ties between different texts are broken by their hashes, and rows with the same id and text are deduplicated.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("first")).alias("fact")
    ).count()
    duplicate_keys = materialize_to_parquet(
        key_counts.filter(~F.col("fact") | (F.col("count") > 1))
    )
    keep_col = unique_column_name(docs, "stays")
    unique_rows = attach(docs, row_key(), duplicate_keys, keep_col).filter(
        F.col(keep_col).isNull()
    )
    exact_duplicates = attach(
        docs, row_key(), duplicate_keys.filter("fact"), keep_col
    ).filter(F.col(keep_col))
    return unique_rows.union(exact_duplicates.dropDuplicates(["doc_id", "text"])).drop(
        keep_col
    )
