"""Replay a stored table as a stream, in arrival order and in micro-batches of bounded size."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulwatt.functions.columns import evaluate_once
from haulwatt.operators.series import Series, with_cuts_passed
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import PARQUET_OPTIONS
from haulwatt.sources.workspace import materialize
from haulwatt.streaming.sinks import run_available_now

# By default, new rows are split into DEFAULT_BATCHES batches, or more if needed to stay within the row limit.
DEFAULT_BATCHES = 3
DEFAULT_MAX_ROWS_PER_BATCH = 1_000_000_000

# Each batch is written as one file per core, subject to these file size limits.
_MIN_ROWS_PER_FILE = 2_000
_MAX_ROWS_PER_FILE = 2_000_000


def default_batch_size(row_count: int) -> int:
    """Return the default maximum batch size for replaying ``row_count`` rows."""
    return min(
        max(1, math.ceil(row_count / DEFAULT_BATCHES)), DEFAULT_MAX_ROWS_PER_BATCH
    )


class Replay:
    """A folder-backed source that simulates a feed. Each run appends the table rows that are not yet in the folder.

    Spark's file source and the query checkpoint track what has been read, so a later run resumes where the
    previous one stopped and picks up any rows added to the table.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_column: str,
        folder: Location,
        rows_per_batch: int | None = None,
    ):
        if rows_per_batch is not None and rows_per_batch < 1:
            raise ValueError("rows_per_batch must be at least 1")
        self._rows = df
        self._arrival = arrival_column
        self._rows_per_batch = rows_per_batch
        self._drafts = folder / "drafts"
        self._batches = folder / "batches"

    def play(
        self,
        *writers: Callable[[DataFrame], DataStreamWriter],
        max_batches: int | None = None,
    ) -> None:
        """Build each writer on the stream and run it until it has read all rows or ``max_batches`` new batches."""
        is_resumed = bool(self._batches.names())
        if is_resumed:
            self._drain(writers)
        new_rows = (
            materialize(self._rows.exceptAll(self._appended()))
            if is_resumed
            else self._rows
        )
        if self._append(new_rows, max_batches) or not is_resumed:
            self._drain(writers)

    def _appended(self) -> DataFrame:
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            f"{self._batches.literal}/*"
        )

    def _drain(
        self, writers: tuple[Callable[[DataFrame], DataStreamWriter], ...]
    ) -> None:
        """Process unread batches. They come from one run, so all share the file count in the latest batch's name."""
        files_per_batch = int(
            max(self._batches.names(), default="1").rpartition("-")[2]
        )
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        run_available_now(
            *(
                writer(reader.parquet(f"{self._batches.literal}/*"))
                for writer in writers
            )
        )

    def _append(self, df: DataFrame, max_batches: int | None) -> bool:
        """Write rows as equally sized batches in a single pass. Return whether anything was written."""
        if max_batches == 0 or not (row_count := df.count()):
            return False
        max_batch_size = self._rows_per_batch or default_batch_size(row_count)
        batch_count = math.ceil(row_count / max_batch_size)
        batch_size = row_count // batch_count
        cores = df.sparkSession.sparkContext.defaultParallelism
        files_per_batch = max(
            math.ceil(batch_size / _MAX_ROWS_PER_FILE),
            min(cores, batch_size // _MIN_ROWS_PER_FILE),
        )
        file_count = min(batch_count, max_batches or batch_count) * files_per_batch
        staging_dir = self._drafts / uuid.uuid4().hex
        assigned = self._with_file(df, row_count, batch_count * files_per_batch).filter(
            F.col("_file") < file_count
        )
        assigned.repartitionById(file_count, "_file").drop("_file").write.options(
            **PARQUET_OPTIONS
        ).parquet(staging_dir.path)
        self._hand_over(staging_dir, files_per_batch)
        return True

    def _with_file(self, df: DataFrame, row_count: int, file_count: int) -> DataFrame:
        """Add a ``_file`` index that splits rows evenly by arrival. Only arrival keys are sorted to find boundaries."""
        # Break ties by scan position so that a burst of rows with the same arrival time is also spread across files.
        keyed = df.withColumn(
            "_place",
            F.struct(self._arrival, F.monotonically_increasing_id().alias("_row")),
        )
        numbered = Series(["_feed"], ["_place"]).numbered(
            keyed.select(F.lit(0).alias("_feed"), "_place"), "number"
        )
        # File ``n`` starts after ``n * row_count // file_count`` rows.
        is_file_start = (
            F.pmod((1 - F.col("number")) * file_count, F.lit(row_count)) < file_count
        )
        file_starts = numbered.filter(is_file_start & (F.col("number") > 1))
        boundaries = F.broadcast(
            file_starts.agg(F.sort_array(F.collect_list("_place")).alias("_borders"))
        )
        indexed = with_cuts_passed(
            keyed.crossJoin(boundaries), "_file", "_borders", "_place", file_count - 1
        )
        return indexed.select(*df.columns, evaluate_once(F.col("_file")).alias("_file"))

    def _hand_over(self, staging_dir: Location, files_per_batch: int) -> None:
        """Move staged files into the source folder, one whole batch at a time. Spark reads the oldest files first."""
        part_files = sorted(
            (int(name.split("-")[1]), name)
            for name in staging_dir.names()
            if name.startswith("part-")
        )
        batch_offset = len(self._batches.names())
        now = time.time()
        self._batches.make_folder()
        for batch_index, start in enumerate(range(0, len(part_files), files_per_batch)):
            batch_dir = staging_dir / str(batch_index)
            batch_dir.make_folder()
            for _, name in part_files[start : start + files_per_batch]:
                (staging_dir / name).move_to(batch_dir / name)
                (batch_dir / name).set_modified(now + batch_index)
            batch_dir.move_to(
                self._batches
                / f"{batch_offset + batch_index:012d}-files-{files_per_batch}"
            )
