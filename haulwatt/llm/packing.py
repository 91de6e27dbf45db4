"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each input partition keeps a fixed number of windows open and assigns each piece to the best-fitting one. If the
piece does not fit in any, the fullest window is emitted and a new one is opened. Only windows still open at the
end of a partition are shuffled, to be merged with those of adjacent partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulwatt.llm.frames import materialize_to_parquet
from haulwatt.llm.subwords import (
    ENCODE_SLICE_BYTES,
    SubwordEncoder,
    read_tokenizer,
    shared_encoder,
)
from haulwatt.llm.tasks import prepare_tasks, slice_by_bytes, text_as_bytes

ID_BYTES = 4

_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PLACEMENT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _PIECE_COLUMNS),
        ("ids", pa.binary()),
        ("is_open", pa.bool_()),
    ]
)
_WINDOWS_PER_BATCH = 1024
_SERIAL_BITS = 32


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of token ids."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        """Return the slice of this piece from token ``start`` to ``end`` (exclusive)."""
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : end * ID_BYTES]
        )


@dataclass
class OpenWindow:
    """A partially filled sequence and its remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer with at most ``limit`` open windows, kept in ``open`` from fullest to emptiest."""

    def __init__(self, capacity: int, limit: int, max_padding: int):
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self.open: list[OpenWindow] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces and yield each window as it closes. Pieces must not exceed the capacity."""
        for piece in pieces:
            if piece.length == self._capacity:
                yield [piece]
            else:
                yield from self._place(piece)

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        sort_key = attrgetter("room")
        if len(self.open) == self._limit and self.open[-1].room < piece.length:
            fullest = self.open.pop(0)
            if fullest.room > self._max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces
        best_fit_idx = bisect_left(self.open, piece.length, key=sort_key)
        window = (
            self.open.pop(best_fit_idx)
            if best_fit_idx < len(self.open)
            else OpenWindow(self._capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(self.open, window, key=sort_key)
        else:
            yield window.pieces


def repack_remaining_pieces(
    pieces: list[Piece], capacity: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Repack pieces with best-fit decreasing, then compact windows that exceed ``max_padding`` by splitting pieces."""
    packer = BestFitPacker(capacity, len(pieces), max_padding)
    yield from packer.pack(sorted(pieces, key=attrgetter("length"), reverse=True))
    yield from (window.pieces for window in packer.open if window.room <= max_padding)
    final_packer = BestFitPacker(capacity, 1, max_padding=0)
    yield from final_packer.pack(
        piece
        for window in packer.open
        if window.room > max_padding
        for piece in window.pieces
    )
    yield from (window.pieces for window in final_packer.open)


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: SubwordEncoder,
    capacity: int,
    end_id: int,
) -> Iterator[Piece]:
    end_token = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for part in slice_by_bytes(batch["text"], ENCODE_SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"][part])
            for doc_id, (start, end) in zip(
                batch["doc_id"][part].to_pylist(), pairwise(bounds.tolist())
            ):
                full_doc = Piece(
                    doc_id,
                    0,
                    end - start + 1,
                    ids[start:end].astype("<u4", copy=False).tobytes() + end_token,
                )
                yield from (
                    full_doc.part(offset, offset + capacity)
                    for offset in range(0, full_doc.length, capacity)
                )
        pa.default_memory_pool().release_unused()


def _placed(
    windows: Iterable[tuple[list[Piece], bool]], producer_id: int
) -> Iterator[pa.RecordBatch]:
    """Convert (pieces, is_open) pairs to placement rows. Sequence ids combine ``producer_id`` and a serial number."""
    numbered_windows = enumerate(windows, producer_id << _SERIAL_BITS)
    while window_batch := list(islice(numbered_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, (pieces, is_open) in window_batch:
            offset = 0
            for doc_id, start, doc_tokens, ids in pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids) // ID_BYTES,
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids,
                        is_open,
                    )
                )
                offset += len(ids) // ID_BYTES
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PLACEMENT_SCHEMA
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    open_windows: int = 128,
    max_padding: int = 8,
    merged_partitions: int = 64,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.
    Each document is encoded as its subword ids followed by ``end_id``, so a null or empty text yields only that id.
    ``ids`` holds a piece's token ids as little-endian uint32 values. Duplicate rows are packed once per occurrence.

    Documents are split every ``capacity`` tokens, and otherwise only to fill a window that would be emitted with
    more than ``max_padding`` unused positions. Only the last sequence of a merge group can exceed that limit. Each
    group merges the open windows of ``merged_partitions`` partitions, which bounds its memory use. Which pieces
    share a sequence depends on the input partitioning. Sequence ids are unique but not consecutive.
    """
    if min(capacity, open_windows, merged_partitions) < 1 or max_padding < 0:
        raise ValueError(
            "capacity, open_windows and merged_partitions must be positive, and max_padding not negative"
        )
    prepare_tasks(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_windows, max_padding)
        closed_windows = packer.pack(
            _pieces(batches, shared_encoder(tokenizer_bc.value), capacity, end_id)
        )
        windows = chain(
            ((pieces, False) for pieces in closed_windows),
            ((window.pieces, True) for window in packer.open),
        )
        return _placed(windows, 2 * TaskContext.get().partitionId())

    def merge_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        pieces = [
            Piece(**row) for row in sorted_table.select(Piece._fields).to_pylist()
        ]
        windows = (
            (window, False)
            for window in repack_remaining_pieces(pieces, capacity, max_padding)
        )
        return pa.Table.from_batches(
            _placed(windows, 2 * key[0].as_py() + 1), _PLACEMENT_SCHEMA
        )

    schema = from_arrow_schema(_PLACEMENT_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("long"), text_as_bytes().alias("text"))
    placements = materialize_to_parquet(texts.mapInArrow(pack_partition, schema))
    group_id = F.floor(
        F.shiftright("sequence_id", _SERIAL_BITS + 1) / merged_partitions
    )
    merged = (
        placements.where("is_open")
        .withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(merge_group, schema)
    )
    return placements.where("NOT is_open").unionByName(merged).drop("is_open")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, with ``sequence_id``, ``n_tokens``, ``ids`` and ``piece_offsets``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two. The offsets mark attention boundaries.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_BYTES
    )
    padded_ids = F.rpad(
        ids, padded_bytes.cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", "n_tokens", padded_ids.alias("ids"), offsets)
