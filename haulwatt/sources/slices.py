"""Executor-side readers for file slices, which load a range of rows without reading the whole file.

Spark's file source can only limit a micro-batch to whole files, so slices are read with pyarrow.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

# Files with these extensions are decompressed on read and are not splittable.
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst")

_LINES_PER_BATCH = 2_000
_BUFFER_BYTES = 1 << 20


class FileSlice(NamedTuple):
    """A slice of ``row_count`` rows at offset ``first_row``, out of the ``range_rows`` that start in a byte range.

    ``source`` identifies the file across runs. ``first_number`` is the number of rows replayed before this slice.
    """

    source: str
    uri: str
    start: int
    end: int
    range_rows: int = 0
    first_row: int = 0
    row_count: int = 0
    first_number: int = 0

    def after(self, num_rows: int) -> FileSlice:
        """Return the remainder of the range after skipping this slice's first ``num_rows`` rows."""
        return self._replace(
            first_row=self.first_row + num_rows,
            row_count=self.range_rows - self.first_row - num_rows,
        )


SLICE_SCHEMA = ", ".join(
    f"{name} {'string' if name in ('source', 'uri') else 'bigint'}"
    for name in FileSlice._fields
)
RANGE_COUNT_SCHEMA = "source string, start bigint, range_rows bigint"
LINE_SCHEMA = "source string, line_number bigint, line binary"


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[FileSlice]:
    return (FileSlice(**row) for batch in batches for row in batch.to_pylist())


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a pyarrow file system and path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_range_lines(file_slice: FileSlice) -> Iterator[bytes]:
    """Yield the lines that start in the slice's byte range, even if they extend past its end."""
    file_system, path = _resolve(file_slice.uri)
    stream = (
        file_system.open_input_file(path)
        if file_slice.start
        else file_system.open_input_stream(path)
    )
    with io.BufferedReader(stream, _BUFFER_BYTES) as file:
        position = (
            file.seek(file_slice.start - 1) + len(file.readline())
            if file_slice.start
            else 0
        )
        while (position < file_slice.end or path.endswith(COMPRESSED_EXTENSIONS)) and (
            line := file.readline()
        ):
            position += len(line)
            yield line.removesuffix(b"\n")


def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the number of lines in each text file slice's byte range as ``range_rows``."""
    for file_slice in _iter_slices(batches):
        line_count = sum(1 for _ in _read_range_lines(file_slice))
        yield pa.record_batch(
            {
                "source": [file_slice.source],
                "start": [file_slice.start],
                "range_rows": [line_count],
            }
        )


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read text file slices into batches of numbered lines."""
    for file_slice in _iter_slices(batches):
        lines = islice(
            _read_range_lines(file_slice),
            file_slice.first_row,
            file_slice.first_row + file_slice.row_count,
        )
        line_number = file_slice.first_number
        while chunk := list(islice(lines, _LINES_PER_BATCH)):
            line_numbers = range(line_number, line_number := line_number + len(chunk))
            yield pa.record_batch(
                {
                    "source": [file_slice.source] * len(chunk),
                    "line_number": line_numbers,
                    "line": chunk,
                }
            )


def _parse_partition_value(path: str, column: str) -> pa.Scalar:
    """Return the value of the Hive-style ``column=value`` partition in the path, or null."""
    match = re.search(
        f"/{re.escape(column)}=(?!__HIVE_DEFAULT_PARTITION__/)([^/]*)/", path
    )
    return pa.scalar(match and unquote(match[1]))


def read_rows(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read Parquet file slices as the schema's columns plus ``source``, skipping row groups outside each slice."""
    for file_slice in _iter_slices(batches):
        file_system, path = _resolve(file_slice.uri)
        with pq.ParquetFile(
            path, filesystem=file_system, coerce_int96_timestamp_unit="us"
        ) as file:
            row_groups, rows_to_skip, rows_remaining = (
                list(range(file.num_row_groups)),
                file_slice.first_row,
                file_slice.row_count,
            )
            while rows_to_skip >= (
                group_size := file.metadata.row_group(row_groups[0]).num_rows
            ):
                row_groups, rows_to_skip = row_groups[1:], rows_to_skip - group_size
            file_columns = [
                name for name in schema.names if name in file.schema_arrow.names
            ]
            partition_values = {
                name: _parse_partition_value(path, name) for name in schema.names
            }
            for batch in file.iter_batches(
                row_groups=row_groups, columns=file_columns, use_threads=False
            ):
                rows = batch.slice(min(rows_to_skip, len(batch)), rows_remaining)
                rows_to_skip, rows_remaining = max(
                    0, rows_to_skip - len(batch)
                ), rows_remaining - len(rows)
                raw_columns = (
                    (
                        rows[name]
                        if name in file_columns
                        else pa.repeat(partition_values[name], len(rows))
                    )
                    for name in partition_values
                )
                columns = [
                    column.cast(data_type, safe=False)
                    for column, data_type in zip(raw_columns, schema.types)
                ]
                yield pa.record_batch(
                    [*columns, pa.repeat(file_slice.source, len(rows))],
                    [*schema.names, "source"],
                )
                if not rows_remaining:
                    break
