"""Rate-limited, in-place telemetry backfill with progress reporting, graceful stop and an exclusive run lock."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulwatt.functions.clock import HOUR, period_start
from haulwatt.functions.message import is_timer, timeliness_flags
from haulwatt.operators.rows import union_by_name
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import resolve_output_folder
from haulwatt.streaming.playback import (
    RunRegistry,
    TablePlayback,
    observe_batch_metrics,
)
from haulwatt.streaming.replay import default_batch_size
from haulwatt.streaming.sinks import (
    get_batch_partition,
    foreach_batch_with_id,
    write_once,
)

_log = logging.getLogger(__name__)

_COUNTS_TABLE = "hourly_feed_counts"
_INPUT_COLUMNS = ("ts", "received_at", "vehicle_type", "ingested_by", "trigger_type")
_FEED_HOUR_KEY = ("hour_start", "vehicle_type", "ingested_by")


class BackfillProgress(NamedTuple):
    """Backfill progress after a batch. ``event_clock`` is the latest event time seen, as an ISO 8601 string."""

    batch_rows: int
    rows_so_far: int
    target_rows: int
    event_clock: str | None


def _counted(telemetry: DataFrame) -> DataFrame:
    source = F.col("source") if "source" in telemetry.columns else F.lit("")
    with_hour = telemetry.withColumns(
        {"hour_start": period_start("ts", HOUR), "source": source}
    )
    return with_hour.groupBy(*_FEED_HOUR_KEY, "source").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_timer()).alias("timer_count"),
        F.count_if(timeliness_flags("received_at")["late"]).alias("late_count"),
        F.max("ts").alias("last_ts"),
    )


def _sum_feed_counts(counts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("row_count", "timer_count", "late_count")
    )
    return counts.groupBy(*_FEED_HOUR_KEY).agg(*sums, F.max("last_ts").alias("last_ts"))


def build_feed_count_writer(
    telemetry: DataFrame, folder: Location, excluded_sources: Sequence[str] = ()
) -> DataStreamWriter:
    """Return a writer that maintains ``hourly_feed_counts``. It has a few rows per hour and never drops late data.

    Per-batch counts are also stored, grouped by ``source`` if that column exists. They are used to rebuild the
    table after a retry, leaving out ``excluded_sources``.
    """
    table = Table(folder / _COUNTS_TABLE)
    batch_counts_folder = folder / "batch_counts"
    schema = _counted(telemetry).schema

    def read_counts(location: Location) -> DataFrame:
        return (
            folder.spark.read.schema(schema)
            .parquet(location.literal)
            .filter(~F.col("source").isin(list(excluded_sources)))
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        partition = get_batch_partition(batch_counts_folder, batch_id)
        is_new = write_once(_counted(batch).write.parquet, partition)
        table.publish(
            _sum_feed_counts(
                union_by_name([table.read(), read_counts(partition)])
                if is_new
                else read_counts(batch_counts_folder)
            )
        )

    table.create_if_missing(_sum_feed_counts(_counted(telemetry)).schema)
    if batch_counts_folder.exists():
        table.publish(_sum_feed_counts(read_counts(batch_counts_folder)))
    return foreach_batch_with_id(telemetry, folder, _COUNTS_TABLE, merge_batch)


def stream_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
    rows_per_second: float | None = None,
    take_over: bool = False,
    on_progress: Callable[[BackfillProgress], None] | None = None,
) -> DataFrame:
    """Replay stored telemetry as a rate-limited stream and aggregate hourly counts per vehicle type and feed.

    The table's files are read in place. The run ends when they are consumed, or after
    :meth:`RunRegistry.request_stop`. A later run resumes, picks up new files and replaces the counts of any rewritten
    file. Concurrent runs are rejected unless ``take_over`` is set, which treats the active run as dead.
    """
    folder, pings = resolve_output_folder(spark, out_dir), Warehouse(spark, data_dir)[
        "telemetry"
    ].select(*_INPUT_COLUMNS)
    counts_table = Table(folder / _COUNTS_TABLE)
    with RunRegistry(folder).exclusive(take_over) as stop_requested:
        playback, max_event_time = TablePlayback(pings, folder), F.unix_micros(
            F.max("last_ts")
        )
        stream = observe_batch_metrics(
            playback.stream(), F.count("*"), clock=F.unix_micros(F.max("ts"))
        )
        writer = build_feed_count_writer(stream, folder, playback.withdrawn)
        latest_micros = (
            counts_table.read().agg(max_event_time).first()[0]
            if playback.reached
            else None
        )
        remaining_batches = math.inf if max_batches is None else max_batches

        def count_remaining_rows() -> int:
            return sum(part.row_count for part in playback.unplayed())

        def report_progress(metrics: Row) -> None:
            nonlocal latest_micros, remaining_batches
            latest_micros = max(
                (
                    micros
                    for micros in (latest_micros, metrics.clock)
                    if micros is not None
                ),
                default=None,
            )
            remaining_batches -= 1
            progress = BackfillProgress(
                metrics.paced,
                playback.row_count - count_remaining_rows(),
                playback.row_count,
                _micros_to_iso(latest_micros),
            )
            _log.info(
                "backfill: %d rows in this batch, %d of %d so far, event clock %s",
                *progress,
            )
            if on_progress:
                on_progress(progress)

        batch_size = (
            default_batch_size(count_remaining_rows())
            if rows_per_batch is None
            else rows_per_batch
        )
        playback.play(
            writer,
            batch_size,
            rows_per_second,
            lambda: remaining_batches <= 0 or stop_requested(),
            report_progress,
        )
    return counts_table.read()


def _micros_to_iso(micros: int | None) -> str | None:
    if micros is None:
        return None
    return (
        (datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros))
        .isoformat()
        .replace("+00:00", "Z")
    )
