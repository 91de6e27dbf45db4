"""Helpers for running NumPy and Arrow code on executors over size-bounded slices of text."""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from haulwatt.sources.workspace import new_scratch_folder

# Keep slices small: intermediate arrays are a few dozen times the size of the input text.
SLICE_BYTES = 1 << 21

# Spark and the Python worker each hold two copies of an Arrow batch, and Spark's default is 64 MiB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_package_upload_lock = threading.Lock()


@cache
def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    # A package imported from an archive has already been distributed with --py-files.
    if not _PACKAGE_DIR.is_dir():
        return
    with _package_upload_lock:
        archive_name = f"{_PACKAGE_DIR.name}-{hashlib.sha256(_build_package_archive()).hexdigest()[:16]}.zip"
        if not any(
            file_uri.endswith(archive_name) for file_uri in spark.sparkContext.listFiles
        ):
            archive_path = new_scratch_folder(spark) / archive_name
            archive_path.create_file(_build_package_archive())
            spark.sparkContext.addPyFile(archive_path.uri)


def text_as_bytes(column: str = "text") -> Column:
    """Cast a text column to binary so malformed UTF-8 cannot fail a task. Nulls become empty bytes."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each at most ``max_bytes`` in size excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // max_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of binary texts in an Arrow UDF, returning a column with one value per text.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for a filter.
    """
    prepare_tasks(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(batch[chunk]) for chunk in slice_by_bytes(batch, slice_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return results

    return apply_in_slices.asNondeterministic()(
        text_as_bytes() if text_col is None else text_col
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the offsets that delimit its values."""
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, offset_dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the given element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select lists by index from a flattened ``(values, offsets)`` pair and return them in the same layout."""
    starts = offsets.take(indices)
    lengths = offsets[1:].take(indices) - starts
    new_offsets = np.concatenate([[0], np.cumsum(lengths)])
    return (
        values.take(
            np.arange(new_offsets[-1]) + np.repeat(starts - new_offsets[:-1], lengths)
        ),
        new_offsets,
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )
