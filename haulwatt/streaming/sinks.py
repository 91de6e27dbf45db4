"""Checkpointed sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from haulwatt.sources.paths import Location

_MAX_BYTES_PER_BATCH = 64 << 30


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run writers concurrently until they have processed all currently available data."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def build_parquet_writer(
    stream: DataFrame, folder: Location, name: str, *partition_by: str
) -> DataStreamWriter:
    """Build a writer that appends a stream to the Parquet table ``name`` with exactly-once semantics."""
    return (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .options(
            path=(folder / name).path,
            checkpointLocation=(folder / "checkpoints" / name).path,
        )
    )


def read_committed_files(
    folder: Location, name: str, schema: StructType | str
) -> DataFrame:
    """Read the rows committed so far by a :func:`build_parquet_writer` sink."""
    return folder.spark.read.schema(schema).parquet((folder / name).path)


def stream_committed_files(
    folder: Location, name: str, schema: StructType | str
) -> DataFrame:
    """Read the rows committed by a :func:`build_parquet_writer` sink as a new stream."""
    (folder / name).make_folder()
    reader = folder.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _MAX_BYTES_PER_BATCH
    )
    return reader.parquet((folder / name).path)


def foreach_batch(
    stream: DataFrame,
    folder: Location,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Pass each micro-batch to ``process_batch``, which must be idempotent because failed batches are retried."""
    return foreach_batch_with_id(
        stream, folder, name, lambda batch, _: process_batch(batch)
    )


def foreach_batch_with_id(
    stream: DataFrame,
    folder: Location,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Like :func:`foreach_batch`, but also pass the batch ID, which is stable across retries."""
    return stream.writeStream.option(
        "checkpointLocation", (folder / "checkpoints" / name).path
    ).foreachBatch(process_batch)


def get_batch_partition(table_dir: Location, batch_id: int) -> Location:
    """Return the location of a batch's partition in a Parquet table."""
    return table_dir / f"batch_number={batch_id}"


def write_once(write: Callable[[str], object], target: Location) -> bool:
    """Create ``target`` atomically by running ``write`` on a staging folder. Return False if it already exists."""
    if target.exists():
        return False
    staging_dir = Location(
        target.spark, f"{target.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    write(staging_dir.path)
    staging_dir.move_to(target)
    return True
