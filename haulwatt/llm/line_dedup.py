"""Deduplicate lines across documents, such as menus, notices and copied paragraphs.

Two Bloom filters identify candidate lines that may occur in more than one document. Only candidates are shuffled,
and they are compared by their text, so false positives do not affect the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.columns import evaluate_once, is_true
from haulwatt.llm.bloom import may_contain, build_duplicate_filter
from haulwatt.llm.frames import (
    attach,
    let,
    row_key,
    materialize_to_parquet,
    unique_column_name,
    with_group_extreme,
)
from haulwatt.llm.tasks import map_texts, slice_by_bytes, struct_array, text_as_bytes


class _Lines(NamedTuple):
    """Parallel arrays describing the lines in a batch of texts that meet the minimum length, in input order."""

    text: np.ndarray
    number: np.ndarray
    key: pa.Array
    hash: np.ndarray


def _extract_comparable_lines(texts: pa.Array, min_chars: int) -> _Lines:
    lines = pc.split_pattern(texts.cast(pa.binary()).view(pa.string()), "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    keys = keys.take(eligible_indices).view(pa.binary())
    text_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(keys),
    )
    return _Lines(
        text_indices,
        (eligible_indices - lines.offsets.to_numpy()[text_indices]).astype(np.int32),
        keys,
        hashes,
    )


def _distinct_hashes_per_text(lines: _Lines) -> np.ndarray:
    order = np.argsort(lines.hash, kind="stable")
    hashes = lines.hash[order]
    text_indices = lines.text[order]
    return np.delete(
        hashes,
        np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ),
    )


def _line_count() -> Column:
    n_newlines = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"), F.lit(""))
    )
    return F.coalesce(n_newlines, F.lit(0)).cast("long") + 1


def find_candidate_duplicates(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = 32 << 20
) -> DataFrame:
    """Return the document ``key``, ``number`` and ``line`` of all cross-document duplicates and a few false positives."""

    def hash_lines(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        return np.concatenate(
            [
                _distinct_hashes_per_text(
                    _extract_comparable_lines(texts[part], min_chars)
                )
                for part in slice_by_bytes(texts)
            ]
        )

    n_lines = docs.agg(F.sum(_line_count())).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        docs.select(text_as_bytes().alias("text")),
        hash_lines,
        n_lines,
        max_filter_bytes,
    )
    filter_bc = docs.sparkSession.sparkContext.broadcast(duplicate_filter)

    def find_candidates(texts: pa.Array) -> pa.Array:
        lines = _extract_comparable_lines(texts, min_chars)
        hits = np.flatnonzero(may_contain(filter_bc.value, lines.hash))
        offsets = np.searchsorted(lines.text[hits], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, struct_array(number=lines.number[hits], line=lines.key.take(hits))
        )

    candidates = map_texts(
        docs.sparkSession, find_candidates, "array<struct<number int, line binary>>"
    )
    return docs.select(row_key().alias("key"), candidates.alias("found")).select(
        "key", F.inline("found")
    )


def _with_dropped_lines(
    docs: DataFrame, output_col: str, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Add ``output_col`` with the numbers of lines that also occur under a lower ``doc_id``, or null if none do."""
    candidates = materialize_to_parquet(
        find_candidate_duplicates(docs, min_chars, max_filter_bytes)
    )
    with_min_doc_id = with_group_extreme(
        candidates, "line", F.min, F.col("key.doc_id"), "owner", spread=F.col("key")
    )
    duplicates = with_min_doc_id.filter(~F.col("key.doc_id").eqNullSafe(F.col("owner")))
    lines_to_drop = materialize_to_parquet(
        duplicates.groupBy("key").agg(F.collect_set("number").alias("fact"))
    )
    return attach(
        docs, row_key(), lines_to_drop, output_col, fact_bytes=4 * F.size("fact")
    )


def _remove_lines(dropped: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    return F.when(dropped.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = 32 << 20
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points is kept only in the lowest ``doc_id`` containing it, where all occurrences are kept.
    Rows with the same id count as one document, and rows with a null id as one document that sorts last. A null or
    empty text counts as one empty line and is unchanged. If all lines are removed, the row is kept with empty text.

    ``max_filter_bytes`` caps the size of the broadcast Bloom filter. The default suits about 20 million distinct
    duplicated lines. Beyond that, more false positives are shuffled, but the result is the same.
    """
    dropped_col = unique_column_name(docs, "dropped_lines")
    output_columns = {
        "text": _remove_lines(F.col(dropped_col)),
        "n_lines": _line_count(),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    return (
        _with_dropped_lines(docs, dropped_col, min_chars, max_filter_bytes)
        .withColumns(output_columns)
        .drop(dropped_col)
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    max_filter_bytes: int = 32 << 20,
    min_kept_share: float = 0.0,
) -> DataFrame:
    """Deduplicate lines like :func:`dedup_lines`, updating ``text`` without adding columns.

    Rows that retain less than ``min_kept_share`` of their text's bytes are dropped. Such a remainder is just the
    unique part of a near-duplicate document, which could no longer be detected as a duplicate.
    """
    dropped_col = unique_column_name(docs, "dropped_lines")
    deduped_col = unique_column_name(docs, "kept")
    annotated = _with_dropped_lines(docs, dropped_col, min_chars, max_filter_bytes)
    is_below_min_share = is_true(
        F.octet_length(deduped_col) < min_kept_share * F.octet_length("text")
    )
    deduped = annotated.withColumn(
        deduped_col, evaluate_once(_remove_lines(F.col(dropped_col)))
    ).filter(~is_below_min_share)
    return deduped.withColumn("text", F.col(deduped_col)).drop(dropped_col, deduped_col)
