"""Replay raw archive files to the live topic, so live consumers can be run on historical data."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from posixpath import basename
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from haulwatt.functions import json
from haulwatt.operators.series import Series
from haulwatt.plans import reporting
from haulwatt.plans.manifest import listed_line_files
from haulwatt.sources.drop import unpack_documents
from haulwatt.sources.lookups import MANIFEST_FILE
from haulwatt.sources.paths import Location
from haulwatt.sources.records import field, with_record
from haulwatt.sources.topic import Topic
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import (
    run_concurrently,
    new_scratch_folder,
    resolve_output_folder,
)
from haulwatt.streaming.playback import LinePlayback, RunRegistry, observe_batch_metrics
from haulwatt.streaming.replay import default_batch_size
from haulwatt.streaming.sinks import build_parquet_writer, write_once

_log = logging.getLogger(__name__)

MESSAGES_PER_SECOND = 500.0
LINES_PER_BATCH = 5_000

# The first non-empty field is used as the message key.
_KEY_FIELDS = ("truck_id", "pod_id", "vehicle_id")


class PlaybackReport(NamedTuple):
    """Cumulative metrics for a playback run."""

    messages_sent: int
    skipped_lines: int
    messages_per_second: float
    missing_files: list[str]


_REPORT_SCHEMA = "messages_sent bigint, skipped_lines bigint, messages_per_second double, missing_files array<string>"


def play_archive(
    archive: Location,
    folder: Location,
    lines_per_batch: int = LINES_PER_BATCH,
    messages_per_second: float = MESSAGES_PER_SECOND,
    take_over: bool = False,
    on_progress: Callable[[PlaybackReport], None] | None = None,
    paths: Sequence[str] | None = None,
) -> PlaybackReport:
    """Publish the line-delimited files in an archive's manifest to ``topic`` in ``folder`` and return a run report.

    A line containing a single JSON object with a vehicle ID is sent unchanged, keyed by that ID. Other lines are
    skipped. A rate of 0 disables rate limiting. The run ends when the archive is consumed, or after
    :meth:`RunRegistry.request_stop`. A later run resumes from there and picks up newly added files and lines.
    Concurrent runs are rejected unless ``take_over`` is set, which treats the active run as dead. If given,
    ``paths`` overrides the manifest.
    """
    with RunRegistry(folder).exclusive(take_over) as stop_requested:
        files = {
            path: archive / path
            for path in (listed_line_files(archive) if paths is None else paths)
        }
        playback = LinePlayback(files, folder)
        lines = with_record(playback.stream(), "line_text", *_KEY_FIELDS).select(
            F.col("line_number").alias("sequence_number"),
            F.current_timestamp().alias("enqueued_at"),
            json.first_non_empty(*map(field, _KEY_FIELDS)).alias("message_key"),
            F.col("line_text").alias("body"),
            F.substring_index("file", "/", -1).alias("file_name"),
        )
        messages = observe_batch_metrics(
            lines, F.count("message_key"), lines=F.count("*")
        ).dropna(subset="message_key")
        report, start_time = (
            PlaybackReport(
                0, 0, 0.0, [path for path in files if not files[path].exists()]
            ),
            time.monotonic(),
        )

        def report_progress(metrics: Row) -> None:
            nonlocal report
            sent, skipped = (
                report.messages_sent + metrics.paced,
                report.skipped_lines + metrics.lines - metrics.paced,
            )
            report = PlaybackReport(
                sent,
                skipped,
                sent / (time.monotonic() - start_time),
                report.missing_files,
            )
            _log.info(
                "archive: %d messages sent, %d lines skipped, %.0f a second, missing files: %s",
                *report,
            )
            if on_progress:
                on_progress(report)

        playback.play(
            build_parquet_writer(messages, folder, "topic"),
            lines_per_batch,
            messages_per_second,
            stop_requested,
            report_progress,
        )
    return report


def _unpack_archive(warehouse: Warehouse, archive: Location) -> tuple[list[str], int]:
    """Restore the manifest's files from the warehouse's packed drop and return their names and total line count.

    Each file is restored as a folder of parts. Later runs append any new lines as an additional part.
    """
    manifest_folder = new_scratch_folder(archive.spark)
    archive_lines = warehouse["archive_lines"]
    unpack_documents(warehouse, manifest_folder, [MANIFEST_FILE])
    file_names = list(dict.fromkeys(map(basename, listed_line_files(manifest_folder))))
    file_stats = (
        archive_lines.filter(F.col("file_name").isin(file_names))
        .groupBy("file_name")
        .agg(F.max("line_id"), F.count("*"))
    )

    def restore_file(name: str, max_line_id: int, line_count: int) -> int:
        part_end_ids = [
            int(part.rpartition("_")[2])
            for part in (archive / name).names()
            if part[0].isdigit()
        ]
        if all(max_line_id > line_id for line_id in part_end_ids):
            is_new = (
                F.col("line_id") > max(part_end_ids) if part_end_ids else F.lit(True)
            )
            new_lines = (
                archive_lines.filter((F.col("file_name") == name) & is_new)
                .orderBy("line_id")
                .select("line_text")
            )
            write_once(
                partial(new_lines.write.text, lineSep="\n"),
                archive / name / f"{len(part_end_ids):06d}_to_{max_line_id}",
            )
        return line_count

    return file_names, sum(
        run_concurrently(
            archive.spark, (partial(restore_file, *row) for row in file_stats.collect())
        )
    )


def stream_archive_to_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
    lines_per_batch: int | None = None,
    messages_per_second: float | None = None,
    take_over: bool = False,
) -> DataFrame:
    """Read raw archive files in place and replay them to the live topic, keyed by vehicle and rate-limited.

    Files in ``archive_dir`` are replayed with :func:`play_archive`, at 500 messages per second by default. If it is
    omitted, the warehouse's own drop is restored to ``archive`` and replayed at full speed, stopping after the first
    batch and restarting to exercise the resume path. Returns the topic's messages, numbered in send order per file
    and key. Writes one row per run to ``playback_report``.
    """
    folder = resolve_output_folder(spark, out_dir)
    if archive_dir:
        rate = (
            MESSAGES_PER_SECOND if messages_per_second is None else messages_per_second
        )
        reports = [
            play_archive(
                Location(spark, archive_dir),
                folder,
                lines_per_batch or LINES_PER_BATCH,
                rate,
                take_over,
            )
        ]
    else:
        file_names, line_count = _unpack_archive(
            Warehouse(spark, data_dir), folder / "archive"
        )
        batch_size = lines_per_batch or default_batch_size(line_count)
        rate = messages_per_second or 0
        run_playback = partial(
            play_archive,
            folder / "archive",
            folder,
            batch_size,
            rate,
            take_over,
            paths=file_names,
        )
        reports = [
            run_playback(on_progress=lambda _: RunRegistry(folder).request_stop()),
            run_playback(),
        ]
    reporting.report(
        folder,
        "playback_report",
        spark.createDataFrame(
            pa.table([*zip(*reports)], PlaybackReport._fields), _REPORT_SCHEMA
        ),
    )
    messages = Topic(folder / "topic").read(headers={"file_name": "string"})
    numbered_messages = Series(
        ["file_name", "message_key"], ["sequence_number"]
    ).numbered(messages, "key_position")
    return numbered_messages.select("file_name", "message_key", "key_position", "body")
