"""A corpus-wide word unigram model with add-one smoothing, used as a baseline for the neural score.

The vocabulary is unbounded, so it stays in a DataFrame. Frequent words would skew a join, so they are broadcast
and scored map-side. Only occurrences of the remaining words are joined to the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.llm.frames import materialize_to_parquet
from haulwatt.llm.tasks import prepare_tasks, slice_by_bytes, text_as_bytes

WORD_STATS_DDL = (
    "n_words long, n_frequent long, frequent_logs double, rare_words array<binary>"
)

# Size of one broadcast slot. A frequent word uses ceil(byte length / slot size) slots.
_PLACE_BYTES = 48

_COUNT_SLICE_BYTES = 1 << 23


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and split each binary text on ASCII whitespace into a list of binary words."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_nonempty), offsets).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets - n_empty_before, words.filter(is_nonempty))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _COUNT_SLICE_BYTES):
            word_counts = pc.value_counts(
                split_lowercase_words(batch["text"][chunk]).flatten()
            )
            yield pa.record_batch(word_counts.flatten(), names=["word", "count"])


def tally(
    words: pa.DictionaryArray, offsets: np.ndarray, frequent: pa.RecordBatch
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the ``WORD_STATS_DDL`` fields per text: frequent-word totals and the rare words left to look up.

    ``words`` holds the flattened, dictionary-encoded words of all texts, and ``offsets`` delimits each text.
    """
    dictionary_indices = (
        pc.index_in(frequent["word"], words.dictionary).fill_null(-1).to_numpy()
    )
    log_counts = np.zeros(len(words.dictionary))
    log_counts[dictionary_indices[dictionary_indices >= 0]] = np.log10(
        frequent["count"].to_numpy()[dictionary_indices >= 0] + 1
    )
    log_counts = log_counts.take(words.indices.to_numpy())
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return {
        "n_words": np.diff(offsets).astype(np.int64),
        "n_frequent": np.diff(offsets - rare_offsets),
        "frequent_logs": np.array(
            [
                text_log_counts.sum()
                for text_log_counts in np.split(log_counts, offsets[1:-1])
            ]
        ),
        "rare_words": pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), words.take(rare_indices).dictionary_decode()
        ),
    }


@dataclass(frozen=True)
class UnigramModel:
    """Word counts, split into a size-limited batch of ``frequent`` words and a DataFrame of ``rare`` words."""

    frequent: pa.RecordBatch
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def count(cls, docs: DataFrame, max_frequent: int = 1 << 19) -> UnigramModel:
        """Fit the model by counting the words in ``text``, plus one end-of-text token per row.

        The ``max_frequent`` broadcast slots go to the words with the most occurrences per slot, so that long common
        words, such as a URL in every footer, do not become hot keys either.
        """
        prepare_tasks(docs.sparkSession)
        partial_counts = docs.select(text_as_bytes().alias("text")).mapInArrow(
            _count_words, "word binary, count long"
        )
        counts = materialize_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        slots = F.ceil(F.octet_length("word") / _PLACE_BYTES)
        magnitude = F.length(F.bin(F.floor(F.col("count") / slots)))
        aggregations = (
            F.sum(slots).alias("places"),
            F.count("*").alias("distinct"),
            F.sum("count").alias("total"),
        )
        buckets = sorted(
            counts.groupBy(magnitude.alias("magnitude")).agg(*aggregations).collect(),
            reverse=True,
        )
        exceeds_limit = np.cumsum([bucket.places for bucket in buckets]) > max_frequent
        is_frequent = magnitude > max(
            (bucket.magnitude for bucket in compress(buckets, exceeds_limit)), default=0
        )
        table = counts.filter(is_frequent).toArrow()
        frequent = pa.record_batch(
            [column.combine_chunks() for column in table.columns],
            names=table.column_names,
        )
        n_texts = docs.count()
        n_words = sum(bucket.total for bucket in buckets)
        n_distinct = sum(bucket.distinct for bucket in buckets)
        return cls(
            frequent,
            counts.filter(~is_frequent),
            n_texts,
            n_words + n_texts,
            n_distinct + (n_texts > 0),
        )

    def score(self, word_stats: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. Requires a unique ``row`` key."""
        occurrences = word_stats.select("row", F.explode("rare_words").alias("word"))
        aggregations = F.count("*").alias("n_rare"), F.sum(
            F.log10(F.col("count") + 1)
        ).alias("rare_logs")
        rare_stats = (
            occurrences.join(self.rare, "word").groupBy("row").agg(*aggregations)
        )
        n_tokens = F.col("n_words") + 1
        log_count_sum = (
            F.col("frequent_logs")
            + F.coalesce("rare_logs", F.lit(0.0))
            + math.log10(self.n_texts + 1)
        )
        score_columns = {
            "n_tokens": n_tokens,
            "n_known": F.col("n_frequent")
            + F.coalesce("n_rare", F.lit(0))
            + int(self.n_texts > 0),
            "train_tokens": F.lit(self.n_tokens).cast("long"),
            "base_score": log_count_sum
            - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1),
        }
        return word_stats.join(rare_stats, "row", "left").withColumns(score_columns)
