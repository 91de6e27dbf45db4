"""Detect passages from evaluation benchmarks in training documents.

Each window of consecutive words in a benchmark item is a pattern for a Wu-Manber search. The patterns are broadcast,
so documents are searched within their existing partitions without shuffling their text.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.llm.frames import (
    attach,
    let,
    row_key,
    materialize_to_parquet,
    unique_column_name,
    with_fields,
)
from haulwatt.llm.tasks import map_texts, struct_array, text_as_bytes
from haulwatt.llm.words import WordBuffer
from haulwatt.llm.wu_manber import PatternSet

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HITS_DDL = "struct<n_words long, spans array<struct<start long, end long>>, item_ids array<string>>"
_ITEM_OVERHEAD_BYTES = 64


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


class BenchmarkIndex:
    """A search index over the word windows of a batch of benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self._item_ids = [item_id for item_id, _ in items]
        buffer = WordBuffer(text for _, text in items)
        windows = array("i")
        for item in np.flatnonzero(buffer.word_counts).tolist():
            offsets = list(
                accumulate(
                    (len(word) + 1 for word in buffer.words(item)),
                    initial=int(buffer.bounds[item]),
                )
            )
            ranges = zip(offsets, offsets[min(window_words, len(offsets) - 1) :])
            for start, last in {
                buffer.data[start:last]: (start, last) for start, last in ranges
            }.values():
                windows.extend((item, start, last + 1))
        self._items, starts, ends = np.array(windows, np.int32).reshape(-1, 3).T
        self._patterns = PatternSet(buffer, starts, ends)

    def _ids_of(self, windows: Iterable[list[int]]) -> list[str]:
        items = set(self._items[list(chain.from_iterable(windows))].tolist())
        return sorted({self._item_ids[item] for item in items} - {None})

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, the word spans covered by matching windows, and the matched item ids."""
        buffer = WordBuffer(texts.to_pylist())
        bounds = buffer.bounds.tolist()
        matches_by_text = [{} for _ in range(len(texts))]
        match_offsets = []
        for window_ids, start, end in self._patterns.occurrences(buffer):
            matches_by_text[bisect_right(bounds, start) - 1][window_ids[0]] = window_ids
            match_offsets.append((start, end - 1))
        start_offsets, end_offsets = np.array(match_offsets, np.int64).reshape(-1, 2).T
        (text_indices, starts), (_, ends) = buffer.locate(start_offsets), buffer.locate(
            end_offsets
        )
        spans = [[] for _ in range(len(texts))]
        for text_idx, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            spans[text_idx].append((start, end))
        return struct_array(
            n_words=buffer.word_counts,
            spans=pa.array(map(_merge_spans, spans), _SPANS_TYPE),
            item_ids=pa.array(
                [self._ids_of(matches.values()) for matches in matches_by_text],
                pa.list_(pa.string()),
            ),
        )


def _build_search_columns(
    benchmark_df: DataFrame, window_words: int, index_bytes: int
) -> Iterator[Column]:
    """Yield one search expression over ``text`` per ``index_bytes`` of benchmark data, and always at least one."""
    spark = benchmark_df.sparkSession

    def build_search_column(items: list[tuple[str | None, bytes]]) -> Column:
        broadcast_index = spark.sparkContext.broadcast(
            BenchmarkIndex(items, window_words)
        )
        return map_texts(
            spark, lambda texts: broadcast_index.value.search(texts), _HITS_DDL
        )

    items, batch_bytes = [], 0
    for item_id, text in (
        benchmark_df.select(F.col("item_id").cast("string"), text_as_bytes())
        .distinct()
        .toLocalIterator()
    ):
        if items and batch_bytes + len(text) > index_bytes:
            yield build_search_column(items)
            items, batch_bytes = [], 0
        items.append((item_id, bytes(text)))
        batch_bytes += len(text) + _ITEM_OVERHEAD_BYTES
    yield build_search_column(items)


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        n_words = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(n_words.alias("words"), end.alias("end"))

    initial = F.struct(
        F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")
    )
    return F.aggregate(spans, initial, add_span)["words"]


def _with_contamination_result(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    result_col: str,
    window_words: int,
    min_percent: int,
    index_bytes: int,
) -> DataFrame:
    """Add the contamination results as a struct column named by ``result_col``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    first_search, *other_searches = _build_search_columns(
        benchmark_df, window_words, index_bytes
    )
    df = docs_df.withColumn(result_col, first_search)
    hits = F.col(result_col)
    extra_col = unique_column_name(df, "more_hits")
    for search in other_searches:
        searched_df = docs_df.select(row_key().alias("key"), search.alias("fact"))
        matches_df = materialize_to_parquet(
            searched_df.filter(F.size("fact.spans") > 0).distinct()
        )
        hit_bytes = 32 * (F.size("fact.spans") + F.size("fact.item_ids"))
        unions = (
            F.array_union(hits[field], F.col(extra_col)[field]).alias(field)
            for field in ("spans", "item_ids")
        )
        merged = F.when(F.col(extra_col).isNull(), hits).otherwise(
            F.struct(hits["n_words"].alias("n_words"), *unions)
        )
        df = (
            attach(df, row_key(), matches_df, extra_col, fact_bytes=hit_bytes)
            .withColumn(result_col, merged)
            .drop(extra_col)
        )

    def build_result(n_hit: Column) -> Column:
        return F.struct(
            hits["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            F.sort_array(hits["spans"]).alias("hit_spans"),
            F.sort_array(hits["item_ids"]).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * hits["n_words"])).alias(
                "contaminated"
            ),
        )

    return df.withColumn(
        result_col, let(_count_covered_words(F.sort_array(hits["spans"])), build_result)
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark_df`` must have ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased; a null text has no words. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. A word is a hit if it falls within a matched window, and ``hit_spans``
    covers those words with half-open ranges. ``item_ids`` lists the matched items as sorted strings; an item with a
    null id can match but is not listed. A document is contaminated if it has hits and they make up at least
    ``min_percent`` percent of its words.

    Each broadcast index holds up to ``index_bytes`` of benchmark text, or a single longer item, and uses about ten
    times that much memory. A larger benchmark costs one more document scan per index, and the hits are merged.
    """
    result_col = unique_column_name(docs_df, "hits")
    flagged_df = _with_contamination_result(
        docs_df, benchmark_df, result_col, window_words, min_percent, index_bytes
    )
    return with_fields(flagged_df, F.col(result_col)).drop(result_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    result_col = unique_column_name(docs_df, "hits")
    flagged_df = _with_contamination_result(
        docs_df, benchmark_df, result_col, window_words, min_percent, index_bytes
    )
    return flagged_df.filter(~F.col(result_col)["contaminated"]).drop(result_col)
