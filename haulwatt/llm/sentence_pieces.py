"""SentencePiece encoding of a corpus through a distributed lookup table of its distinct chunks, and decoding of ids.

1. A task splits a block of texts into chunks. It records the block's *layout*, which maps each position to one of its
   distinct chunks, and hash-partitions those chunks into *requests* to the table's buckets.
2. A bucket segments each of its distinct chunks once, and sends an *answer* to every requesting block.
3. The answers are cogrouped with their block's layout, which restores the ids to document order.

Whole texts are never shuffled, and chunks are deduplicated within each block. So the most frequent word causes no
more skew than any other that all blocks share, and duplicate texts add nothing to the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from haulwatt.llm.frames import get_shuffle_partitions
from haulwatt.llm.piece_model import (
    ID_LIST_TYPE,
    PieceModel,
    flatten_ids,
    gather_chunk_ids,
    read_model,
    shared_model,
)
from haulwatt.llm.tasks import (
    binary_array,
    flatten_bytes,
    prepare_tasks,
    slice_by_bytes,
    text_as_bytes,
)

BLOCK_BYTES = 16 << 20

# A lookup table has one bucket per shuffle partition, clamped to this range. It serves a few input partitions per
# bucket. Additional partitions get additional tables, so that a bucket's requests fit in a task at any corpus size.
_BUCKET_RANGE = (64, 1024)
_PARTITIONS_PER_BUCKET = 4

# Longer chunks are unlikely to be words. Their hashes are salted per block, so duplicates do not overload one bucket.
_WORD_BYTES = 1024

# A layout is joined to its ids, and the result passed to Spark, in slices of about this many layout bytes.
_JOINED_BYTES = 1 << 20

# Layouts, requests and answers are all messages holding compressed lists. Buckets have negative addresses.
_MESSAGE_DDL = (
    "address long, sender long, doc_ids array<long>, lengths binary, items binary"
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "items": pa.binary(),
    }
)
_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": ID_LIST_TYPE})


def _pack_message(
    address: int, sender: int, items: np.ndarray, offsets: np.ndarray
) -> dict:
    lengths = np.diff(offsets).astype(np.int32)
    payload = items[offsets[0] : offsets[-1]]
    packed = {
        "lengths": zstandard.compress(lengths.tobytes()),
        "items": zstandard.compress(payload.tobytes()),
    }
    return {"address": address, "sender": sender, **packed}


def _unpack_message(message: dict, item_type: type) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.frombuffer(zstandard.decompress(message["lengths"]), np.int32)
    return np.frombuffer(
        zstandard.decompress(message["items"]), item_type
    ), np.concatenate([[0], np.cumsum(lengths)])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            block = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield block
    if buffer:
        yield pa.concat_batches(buffer)


def _build_encode_requests(
    model: PieceModel, docs: pa.RecordBatch, block_id: int, buckets: range
) -> pa.RecordBatch:
    """Build a block's layout and requests. Slots index into the requested chunks, concatenated in bucket order."""
    chunks, text_offsets = model.cut(docs["text"])
    distinct = chunks.dictionary
    pa.default_memory_pool().release_unused()
    hashes = np.fromiter(
        map(zlib.crc32, distinct.to_numpy(zero_copy_only=False)),
        np.int64,
        len(distinct),
    )
    hashes[pc.binary_length(distinct).to_numpy() > _WORD_BYTES] += zlib.crc32(
        block_id.to_bytes(8)
    )
    bucket_indices = (hashes % len(buckets)).astype(np.int16)
    order = np.argsort(bucket_indices, kind="stable")
    slots = np.empty(len(order), np.int32)
    slots[order] = np.arange(len(order))
    layout = _pack_message(
        block_id, block_id, slots[chunks.indices.to_numpy()], text_offsets
    )

    data, offsets = flatten_bytes(distinct.take(order))
    spans = zip(
        *np.unique(bucket_indices[order], return_index=True, return_counts=True)
    )
    requests = [
        _pack_message(buckets[i], block_id, data, offsets[start : start + size + 1])
        for i, start, size in spans
    ]
    return pa.RecordBatch.from_pylist(
        [layout | {"doc_ids": docs["doc_id"].to_pylist()}, *requests], _MESSAGE_SCHEMA
    )


def _encode_requested_chunks(model: PieceModel, requests: list[dict]) -> pa.Table:
    requested_chunks = [
        binary_array(*_unpack_message(request, np.uint8)) for request in requests
    ]
    chunks = pa.concat_arrays(requested_chunks).dictionary_encode()
    lookup = model.segment(chunks.dictionary)
    answers = []
    start = 0
    for request, size in zip(requests, map(len, requested_chunks)):
        chunk_ids = lookup.take(chunks.indices[start : start + size])
        answers.append(
            _pack_message(
                request["sender"], request["address"], *flatten_ids(chunk_ids)
            )
        )
        start += size
    return pa.Table.from_pylist(answers, _MESSAGE_SCHEMA)


def _is_bucket(key: tuple[pa.Scalar, ...]) -> bool:
    return key[-1].as_py() < 0


def _assemble_documents(
    key: tuple[pa.Scalar, ...], layouts: pa.Table, answers: pa.Table
) -> pa.Table:
    if _is_bucket(key):
        return _ENCODED_SCHEMA.empty_table()
    [layout] = layouts.to_pylist()
    unpacked = (
        _unpack_message(answer, np.int32)
        for answer in answers.sort_by("sender").to_pylist()
    )
    parts = (
        pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        for ids, offsets in unpacked
    )
    lookup, (slots, offsets) = pa.concat_arrays(
        [pa.array([], ID_LIST_TYPE), *parts]
    ), _unpack_message(layout, np.int32)
    spans = (
        offsets[rows.start : rows.stop + 1]
        for rows in slice_by_bytes(binary_array(slots, offsets), _JOINED_BYTES)
    )
    ids = [
        gather_chunk_ids(lookup, slots[span[0] : span[-1]], span - span[0])
        for span in spans
    ]
    pa.default_memory_pool().release_unused()
    return pa.table(
        {"doc_id": layout["doc_ids"], "ids": pa.chunked_array(ids)}, _ENCODED_SCHEMA
    )


def _group_by_address(messages: DataFrame) -> GroupedData:
    """Group messages by address. Addresses are partitioned round-robin, as hashing gives some tasks several blocks."""
    n_tasks = get_shuffle_partitions(messages.sparkSession)
    address = F.col("address")
    task = F.pmod(F.shiftright(address, 32) + address % 2**32, F.lit(n_tasks)).cast(
        "int"
    )
    return (
        messages.withColumn("task", task)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "address")
    )


def encode_texts(
    docs: DataFrame, model_path: str | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for every row, matching SentencePiece's ``encode`` on the whole ``text``.

    There are no BOS or EOS ids and no sampling. A null or empty text has no ids, and malformed UTF-8 is read as
    U+FFFD. Duplicate rows and rows with a duplicate or null ``doc_id`` each get their own result. A task holds about
    ``block_bytes`` of text at a time, or one text if that is longer.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    model = spark.sparkContext.broadcast(read_model(model_path))
    n_buckets = int(np.clip(get_shuffle_partitions(spark), *_BUCKET_RANGE))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        table_index = partition_id // (n_buckets * _PARTITIONS_PER_BUCKET)
        buckets = range(-(table_index + 1) * n_buckets, -table_index * n_buckets)
        for block_index, block in enumerate(_coalesce_batches(batches, block_bytes)):
            yield _build_encode_requests(
                shared_model(model.value),
                block,
                partition_id << 32 | block_index,
                buckets,
            )
            pa.default_memory_pool().release_unused()

    def answer_requests(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return (
            _encode_requested_chunks(shared_model(model.value), group.to_pylist())
            if _is_bucket(key)
            else _MESSAGE_SCHEMA.empty_table()
        )

    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts = docs.select(F.col("doc_id").cast("long"), text_as_bytes().alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", F.xxhash64("text"))
    # Both downstream steps get all messages and skip the other's. Filtering here would make Spark run this step twice.
    messages = _group_by_address(sorted_texts.mapInArrow(build_requests, _MESSAGE_DDL))
    answers = _group_by_address(messages.applyInArrow(answer_requests, _MESSAGE_DDL))
    return messages.cogroup(answers).applyInArrow(
        _assemble_documents, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add a ``text`` column, matching SentencePiece's ``decode`` on ``ids``.

    A null or empty array gives an empty text. A null or out-of-vocabulary id is decoded as the unknown piece.
    """
    spark = encoded.sparkSession
    prepare_tasks(spark)
    model = spark.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return shared_model(model.value).decode(id_lists)

    return encoded.withColumn(
        "text", decode_udf(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    )
