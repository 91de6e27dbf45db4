"""Stream stored files in place, with bounded batch sizes, rate limiting and graceful shutdown.

No data is copied or sorted. Spark's file source watches a folder of small manifests (*tickets*), each listing the file
slices that tasks read for one batch. The next manifest is written once the query commits the previous one, so a run
starts immediately and can stop between any two batches. The manifests also let a later run resume.
"""

from __future__ import annotations

import json
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulwatt.sources import slices
from haulwatt.sources.paths import Location
from haulwatt.sources.slices import SLICE_SCHEMA, FileSlice
from haulwatt.sources.workspace import ship_module_with_tasks

ship_module_with_tasks(slices)

# Upper bounds on how much a single task reads.
_ROWS_PER_SLICE = 2_000_000
_RANGE_BYTES = 16 << 20

_OBSERVATION_NAME = "playback"
_STOP_CHECK_SECONDS = 1.0


class AlreadyRunningError(RuntimeError):
    """Raised when another run in the same folder has started but not ended."""


class RunRegistry:
    """Tracks playback runs with marker files so they are visible to other applications."""

    def __init__(self, folder: Location):
        self._markers = folder / "runs"

    def _latest(self) -> int:
        return sum(name.endswith(".started") for name in self._markers.names())

    def _marker(self, run: int, event: str) -> Location:
        return self._markers / f"{run:06d}.{event}"

    def request_stop(self) -> None:
        """Signal the latest run to stop after its current batch."""
        stop_marker = self._marker(self._latest(), "stop")
        if not stop_marker.exists():
            stop_marker.create_text("")

    @contextmanager
    def exclusive(self, take_over: bool = False) -> Iterator[Callable[[], bool]]:
        """Acquire the exclusive run lock and yield a function that checks whether a stop was requested."""
        previous_run = self._latest()
        if (
            previous_run
            and not take_over
            and not self._marker(previous_run, "ended").exists()
        ):
            raise AlreadyRunningError(
                f"run {previous_run} in {self._markers.path} has not ended; if it died, pass take_over"
            )
        try:
            self._marker(previous_run + 1, "started").create_text(
                self._markers.spark.sparkContext.applicationId
            )
        except FileExistsError as exc:
            raise AlreadyRunningError(
                f"another run has just started in {self._markers.path}"
            ) from exc
        try:
            yield self._marker(previous_run + 1, "stop").exists
        finally:
            self._marker(previous_run + 1, "ended").create_text("")


def observe_batch_metrics(
    stream: DataFrame, rate_count: Column, **metrics: Column
) -> DataFrame:
    """Attach per-batch observed metrics for :meth:`Playback.play`. The rate limit applies to ``rate_count``."""
    return stream.observe(
        _OBSERVATION_NAME,
        rate_count.alias("paced"),
        *(value.alias(name) for name, value in metrics.items()),
    )


def _get_last_batch_metrics(query: StreamingQuery) -> tuple[int, Row | None]:
    """Return the ID and observed metrics of the latest non-empty batch in the query's progress reports."""
    last_progress = query.lastProgress
    reports = (
        [last_progress]
        if last_progress and last_progress.numInputRows
        else reversed(query.recentProgress)
    )
    return next(
        (
            (p.batchId, p.observedMetrics[_OBSERVATION_NAME])
            for p in reports
            if p.numInputRows
        ),
        (-1, None),
    )


def _batches(
    parts: Iterable[FileSlice], limit: int, number: int
) -> Iterator[list[FileSlice]]:
    """Split slices into batches of up to ``limit`` rows, yielding each full batch before consuming the next slice."""
    batch, remaining = [], limit
    for part in parts:
        while row_count := min(part.row_count, remaining, _ROWS_PER_SLICE):
            batch.append(part._replace(row_count=row_count, first_number=number))
            part = part.after(row_count)
            remaining = remaining - row_count
            number = number + row_count
            if not remaining:
                yield batch
                batch, remaining = [], limit
    if batch:
        yield batch


class Playback(ABC):
    """Base class for a resumable run over files. ``reached`` maps each source to its last slice in the manifests."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self._tickets = folder / "tickets"
        self._tickets.make_folder()
        self._ticket_count = sum(
            name.endswith(".json") for name in self._tickets.names()
        )
        self.reached: dict[str, FileSlice] = {}
        if self._ticket_count:
            slices_by_source = self.spark.read.json(
                self._tickets.literal, SLICE_SCHEMA
            ).groupBy("source")
            last_slices = slices_by_source.agg(
                F.max_by(F.struct(*FileSlice._fields), "first_number")
            ).collect()
            self.reached = {
                source: FileSlice(*last_slice) for source, last_slice in last_slices
            }

    @abstractmethod
    def unplayed(self) -> Iterator[FileSlice]:
        """Yield the slices remaining after ``reached``, in playback order."""

    def _slice_stream(self) -> DataFrame:
        manifests = self.spark.readStream.option("maxFilesPerTrigger", 1).json(
            self._tickets.literal, SLICE_SCHEMA
        )
        return manifests.repartition(self.spark.sparkContext.defaultParallelism)

    def play(
        self,
        writer: DataStreamWriter,
        rows_per_batch: int,
        rate_per_second: float | None,
        stop_requested: Callable[[], bool],
        on_batch: Callable[[Row], None],
    ) -> None:
        """Run the writer of an :func:`observe_batch_metrics` stream until the input ends or a stop is requested.

        ``on_batch`` receives each batch's metrics after it commits. A rate of 0 or ``None`` disables rate limiting.
        """
        if rows_per_batch < 1:
            raise ValueError("the limit per batch must be at least 1")
        start_offset = max(
            (
                last_slice.first_number + last_slice.row_count
                for last_slice in self.reached.values()
            ),
            default=0,
        )
        manifest_writes = map(
            self._issue, _batches(self.unplayed(), rows_per_batch, start_offset)
        )
        if stop_requested():
            return
        query = writer.start()
        next_batch_at = time.monotonic()
        last_reported_id = -1
        try:
            # A failed run may have left its last manifest uncommitted, so process that first.
            for _ in chain([None] if self.reached else [], manifest_writes):
                query.processAllAvailable()
                batch_id, metrics = _get_last_batch_metrics(query)
                if batch_id > last_reported_id:
                    last_reported_id, next_batch_at = (
                        batch_id,
                        next_batch_at + metrics.paced / (rate_per_second or math.inf),
                    )
                    on_batch(metrics)
                while (
                    not stop_requested()
                    and (wait_seconds := next_batch_at - time.monotonic()) > 0
                ):
                    time.sleep(min(wait_seconds, _STOP_CHECK_SECONDS))
                if stop_requested():
                    break
        finally:
            query.stop()

    def _issue(self, batch: list[FileSlice]) -> None:
        manifest = self._tickets / f"{self._ticket_count:012d}.json"
        manifest.create_text(
            "".join(f"{json.dumps(part._asdict())}\n" for part in batch)
        )
        self._ticket_count += 1
        self.reached |= {part.source: part for part in batch}


class TablePlayback(Playback):
    """Streams the rows of a Parquet scan file by file, reading only the footers up front.

    Each source is one version of a file. A rewrite creates a new source, and the old one is listed in ``withdrawn``.
    """

    def __init__(self, scan: DataFrame, folder: Location):
        super().__init__(folder)
        path, size, modified_at = (
            F.col(f"_metadata.file_{name}")
            for name in ("path", "size", "modification_time")
        )
        source = F.md5(F.concat_ws(" ", path, size, F.unix_micros(modified_at)))
        files = sorted(scan.groupBy(path, source, size).count().collect())
        self._files = [
            FileSlice(source, uri, 0, size, row_count, 0, row_count)
            for uri, source, size, row_count in files
        ]
        self._schema = scan.schema
        self.row_count = sum(file.row_count for file in self._files)
        self.withdrawn = sorted(
            self.reached.keys() - {file.source for file in self._files}
        )

    def unplayed(self) -> Iterator[FileSlice]:
        for file in self._files:
            last_slice = self.reached.get(file.source)
            yield last_slice.after(last_slice.row_count) if last_slice else file

    def stream(self) -> DataFrame:
        """Return a stream with the scan's columns and each row's ``source``."""
        read_rows = partial(slices.read_rows, schema=to_arrow_schema(self._schema))
        parts = self._slice_stream().where(~F.col("source").isin(self.withdrawn))
        return parts.mapInArrow(read_rows, f"{self._schema.toDDL()}, source string")


class LinePlayback(Playback):
    """Streams text lines in order. An input may be a folder of part files, and whole lines may be appended between runs.

    Lines are counted lazily, just ahead of playback. The lookahead starts at one byte range and doubles each time,
    up to one full range per core.
    """

    def __init__(
        self,
        files: Mapping[str, Location],
        folder: Location,
        range_bytes: int = _RANGE_BYTES,
    ):
        super().__init__(folder)
        self._files = files
        self._range_bytes = range_bytes

    def unplayed(self) -> Iterator[FileSlice]:
        pending, pending_bytes, max_ranges = [], 0, 1
        max_bytes = self.spark.sparkContext.defaultParallelism * self._range_bytes
        for part in self._ranges():
            pending.append(part)
            if (
                pending_bytes := pending_bytes + part.end - part.start
            ) >= max_bytes or len(pending) == max_ranges:
                yield from self._counted(pending)
                pending, pending_bytes, max_ranges = [], 0, 2 * len(pending)
        if pending:
            yield from self._counted(pending)

    def _ranges(self) -> Iterator[FileSlice]:
        for name, file in self._files.items():
            root = file.uri
            for uri, size in file.file_sizes().items():
                source = f"{name}/{quote(uri.removeprefix(root), safe='')}"
                last_slice = self.reached.get(
                    source, FileSlice(source, uri, 0, 0)
                )._replace(uri=uri)
                if (remainder := last_slice.after(last_slice.row_count)).row_count:
                    yield remainder
                split_size = (
                    max(size, 1)
                    if uri.endswith(slices.COMPRESSED_EXTENSIONS)
                    else self._range_bytes
                )
                for start in range(last_slice.end, size, split_size):
                    yield FileSlice(source, uri, start, min(start + split_size, size))

    def _counted(self, parts: list[FileSlice]) -> list[FileSlice]:
        ranges = self.spark.createDataFrame(
            pa.Table.from_pylist([part._asdict() for part in parts])
        )
        repartitioned = ranges.repartition(
            min(len(parts), self.spark.sparkContext.defaultParallelism)
        )
        line_counts = {
            row[:2]: row.range_rows
            for row in repartitioned.mapInArrow(
                slices.count_lines, slices.RANGE_COUNT_SCHEMA
            ).collect()
        }
        return [
            part._replace(range_rows=line_counts[part.source, part.start]).after(0)
            for part in parts
        ]

    def stream(self) -> DataFrame:
        """Return a stream of ``file`` (the key in ``files``), ``line_number`` (in playback order) and ``line_text``."""
        lines = self._slice_stream().mapInArrow(slices.read_lines, slices.LINE_SCHEMA)
        file = F.regexp_replace("source", r"/[^/]*\z", "").alias("file")
        return lines.select(
            file, "line_number", F.col("line").cast("string").alias("line_text")
        )
