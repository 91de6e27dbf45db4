"""Token alignment between a byte-level tokenizer (A) and a SentencePiece model (B), per text and across a corpus.

A text's *groups* are the shortest spans that both cover with whole tokens, as needed for cross-tokenizer
distillation. Its *links* are the pairs of A and B tokens whose byte ranges overlap. Corpus-wide link counts give
the best-matching A token for each B token, for example to initialize one vocabulary's embeddings from the other's.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwatt.llm.diagonals import Links, find_links
from haulwatt.llm.frames import materialize_to_parquet, unique_column_name
from haulwatt.llm.piece_model import PieceModel, flatten_ids, read_model
from haulwatt.llm.subwords import ENCODE_SLICE_BYTES, SubwordEncoder, read_tokenizer
from haulwatt.llm.tasks import (
    binary_array,
    flatten_bytes,
    map_texts,
    prepare_tasks,
    slice_by_bytes,
    struct_array,
    text_as_bytes,
)

# Maximum number of token id pairs whose counts are broadcast, at 17 bytes each.
MAX_BROADCAST_PAIRS = 1 << 20

# Tokenization benefits from large slices, but alignment's intermediate arrays are sixty times the input size.
_ALIGN_SLICE_BYTES = 1 << 19

# A task flushes its partial counts once it has buffered this many.
_MAX_BUFFERED_PAIRS = 1 << 21

# The separator after an id in ``groups``: within one side, after the A side, after the B side, and at end of text.
_SEPARATORS = (",", "|", ";", "")

_ALIGNMENT_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
_SCORES_DDL = "struct<n_best long, count_sum long, rare array<long>>"


def _decode_byte_level_vocabulary(vocabulary: dict[str, int]) -> list[bytes]:
    """Return each token's bytes by id. Visible Latin-1 bytes encode as themselves, others as code points from 256."""
    extra_codepoints = count(256)
    byte_decoder = {
        (
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_codepoints)
        ): byte
        for byte in range(256)
    }
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", errors="replace"
        )
    return token_bytes


class _Tokens:
    """One tokenizer's flattened token ids for a batch of texts, with the offsets that delimit each text."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array):
        self.ids = ids
        self.bounds = offsets
        self._spellings = token_bytes
        data, byte_offsets = flatten_bytes(token_bytes.take(ids))
        self.ends = byte_offsets[1:].astype(np.int32)
        self.texts = binary_array(data, byte_offsets[offsets])

    def only(self, mask: np.ndarray) -> _Tokens:
        """Keep tokens only for the texts selected by ``mask``. The other texts remain as empty entries."""
        if mask.all():
            return self
        lengths = np.diff(self.bounds)
        return _Tokens(
            self.ids[np.repeat(mask, lengths)],
            np.append(0, np.cumsum(lengths * mask)),
            self._spellings,
        )


class Aligner:
    """Encodes a batch of texts with both tokenizers and aligns the flattened token sequences in bulk."""

    def __init__(self, definition: str, model: bytes):
        config = json.loads(definition) | {"added_tokens": []}
        self._a = SubwordEncoder(json.dumps(config))
        self._b = PieceModel(model)
        self._spellings = pa.array(
            _decode_byte_level_vocabulary(config["model"]["vocab"])
        ), pa.array(self._b.spellings())
        ids = range(max(map(len, self._spellings)))
        self._labels = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS],
            pa.binary(),
        )

    def align(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of :func:`align_tokens` rows for a batch of document ids and binary texts."""
        prefixed_texts = pc.binary_replace_slice(
            docs["text"].cast(pa.binary()), 0, 0, b" "
        )
        encodings = list(
            zip(
                [
                    self._a.encode(prefixed_texts),
                    flatten_ids(self._b.encode(docs["text"])),
                ],
                self._spellings,
            )
        )
        pa.default_memory_pool().release_unused()

        def slice_tokens(chunk: slice) -> Iterator[_Tokens]:
            for (ids, offsets), token_bytes in encodings:
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                yield _Tokens(
                    ids[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                    token_bytes,
                )

        for chunk in slice_by_bytes(prefixed_texts, _ALIGN_SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"][chunk],
                    **self._aligned(prefixed_texts[chunk], *slice_tokens(chunk)),
                }
            )

    def _aligned(
        self, prefixed_texts: pa.Array, a: _Tokens, b: _Tokens
    ) -> dict[str, np.ndarray | pa.Array]:
        is_lossless = pc.and_(
            pc.equal(a.texts, prefixed_texts), pc.equal(b.texts, prefixed_texts)
        ).to_numpy(zero_copy_only=False)
        a, b = a.only(is_lossless), b.only(is_lossless)

        links = find_links(a.ends, b.ends)
        link_offsets = np.searchsorted(links.a, a.bounds)
        group_ends = Links(*(field.compress(links.closes_group) for field in links))
        pairs = np.empty((len(links.a), 2), "<u4")
        pairs[:, 0], pairs[:, 1] = a.ids.take(links.a), b.ids.take(links.b)
        return {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(np.searchsorted(group_ends.a, a.bounds)),
            "n_links": np.diff(link_offsets),
            "groups": self._written(a, b, group_ends),
            "links": binary_array(pairs.ravel(), 2 * link_offsets),
        }

    def _written(self, a: _Tokens, b: _Tokens, group_ends: Links) -> pa.Array:
        labels_a, labels_b = (
            tokens.ids.astype(np.int32) * len(_SEPARATORS) for tokens in (a, b)
        )
        labels_a[group_ends.a] += _SEPARATORS.index("|")
        labels_b[group_ends.b] += _SEPARATORS.index(";")
        labels_b[np.unique(b.bounds)[1:] - 1] += 1
        group_sizes = np.diff(
            np.stack([group_ends.a, group_ends.b], axis=1), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        labels = np.empty(len(is_a), np.int32)
        labels[np.flatnonzero(is_a)], labels[np.flatnonzero(~is_a)] = labels_a, labels_b
        data, offsets = flatten_bytes(self._labels.take(labels))
        return binary_array(data, offsets[a.bounds + b.bounds]).view(pa.string())


@lru_cache(maxsize=1)
def _get_cached_aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, the ``groups`` and ``links`` of its full ``text``, and their counts.

    Duplicate rows are kept. A's input is prefixed with a space because B adds one itself. Special-token strings
    are treated as plain text. ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``. ``links`` packs each link's A and B
    ids in order as little-endian 32-bit integers. Null or empty texts produce no tokens, nor do texts that fail to
    round-trip exactly through either tokenizer, such as those containing malformed UTF-8 or U+2581.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    tokenizers_broadcast = spark.sparkContext.broadcast(
        (read_tokenizer(tokenizer_path), read_model(model_path))
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], ENCODE_SLICE_BYTES):
                yield from _get_cached_aligner(*tokenizers_broadcast.value).align(
                    batch[chunk]
                )

    return docs.select(
        F.col("doc_id").cast("long"), text_as_bytes().alias("text")
    ).mapInArrow(align_partition, _ALIGNMENT_DDL)


def _unpack_pair_keys(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each link as an int64 key with the B id in the high 32 bits, plus the per-text offsets."""
    data, byte_offsets = flatten_bytes(links)
    return np.require(data.view("<i8"), requirements="A"), byte_offsets // 8


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(counts: list[pa.Array]) -> list[pa.RecordBatch]:
        by_pair = pa.Table.from_struct_array(pa.concat_arrays(counts)).group_by(
            "values", use_threads=False
        )
        totals = by_pair.aggregate([("counts", "sum")])
        return pa.table(
            {"pair": totals["values"], "n": totals["counts_sum"]}
        ).to_batches()

    buffered_counts = []
    for batch in batches:
        buffered_counts.append(pc.value_counts(_unpack_pair_keys(batch["links"])[0]))
        if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_PAIRS:
            yield from merge_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from merge_counts(buffered_counts)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``link_count`` of each linked ``a_id`` and ``b_id`` across all rows, including duplicates.

    ``is_best`` flags the pairs with the highest count for their ``b_id``, including ties. Tasks pre-aggregate their
    links before the shuffle, and the number of pairs per B id is bounded by A's vocabulary size.
    """
    prepare_tasks(aligned.sparkSession)
    partial_counts = aligned.select("links").mapInArrow(
        _count_pairs, "pair long, n long"
    )
    a_id = F.col("pair") % 2**32
    b_id = F.shiftright("pair", 32)
    is_best = F.col("link_count") == F.max("link_count").over(
        Window.partitionBy("b_id")
    )
    totals = partial_counts.groupBy(a_id.alias("a_id"), b_id.alias("b_id")).agg(
        F.sum("n").alias("link_count")
    )
    return totals.withColumn("is_best", is_best)


def _collect_frequent_pairs(counts: DataFrame, limit: int) -> pa.Table:
    """Collect all pairs whose count reaches a threshold: the lowest power of two that yields at most ``limit`` pairs."""
    count_bit_length = F.length(F.bin("link_count"))
    cutoff_bits = 0
    for n_bits, n_pairs in sorted(
        counts.groupBy(count_bit_length).count().collect(), reverse=True
    ):
        if (limit := limit - n_pairs) < 0:
            cutoff_bits = n_bits
            break
    return counts.filter(count_bit_length > cutoff_bits).toArrow().sort_by("pair")


def _sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace each row's ``links`` with ``n_best`` (number of best links) and ``count_sum`` (sum of all link counts).

    Counts for frequent pairs are broadcast. The remaining links contain no hot keys and are joined to ``counts``.
    Pairs missing from ``counts`` contribute 0.
    """
    spark = aligned.sparkSession
    pair_key = F.shiftleft(F.col("b_id").cast("long"), 32) + F.col("a_id")
    counts = materialize_to_parquet(
        counts.select(pair_key.alias("pair"), "link_count", "is_best")
    )
    # Append a sentinel entry that sorts after every pair key and is used for lookup misses.
    columns_with_sentinels = zip(
        _collect_frequent_pairs(counts, max_broadcast_pairs).columns,
        (np.iinfo(np.int64).max, 0, False),
    )
    counts_broadcast = spark.sparkContext.broadcast(
        [
            np.append(column.to_numpy(), sentinel)
            for column, sentinel in columns_with_sentinels
        ]
    )

    def score_frequent_links(links: pa.Array) -> pa.Array:
        (frequent_keys, link_counts, is_best), (pair_keys, offsets) = (
            counts_broadcast.value,
            _unpack_pair_keys(links),
        )
        encoded = pa.array(pair_keys).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        indices = np.searchsorted(frequent_keys, distinct_keys)
        indices = np.where(frequent_keys[indices] == distinct_keys, indices, -1).take(
            encoded.indices.to_numpy()
        )
        missing = np.flatnonzero(indices < 0)
        return struct_array(
            n_best=_sum_per_text(is_best[indices], offsets),
            count_sum=_sum_per_text(link_counts[indices], offsets),
            rare=pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets).astype(np.int32), pair_keys[missing]
            ),
        )

    row_id_col, frequent_col, rare_col = (
        unique_column_name(aligned, name) for name in ("row", "near", "far")
    )
    temp_columns = {
        row_id_col: F.monotonically_increasing_id(),
        frequent_col: map_texts(
            spark, score_frequent_links, _SCORES_DDL, F.col("links")
        ),
    }
    scored = materialize_to_parquet(aligned.withColumns(temp_columns).drop("links"))
    rare_links = scored.select(
        row_id_col, F.explode(F.col(frequent_col)["rare"]).alias("pair")
    ).join(counts, "pair")
    rare_scores = F.struct(
        F.count_if("is_best").alias("n_best"), F.sum("link_count").alias("count_sum")
    )
    total_scores = {
        name: F.col(frequent_col)[name] + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        scored.join(
            rare_links.groupBy(row_id_col).agg(rare_scores.alias(rare_col)),
            row_id_col,
            "left",
        )
        .withColumns(total_scores)
        .drop(row_id_col, frequent_col, rare_col)
    )
