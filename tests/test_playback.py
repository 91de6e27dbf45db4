"""Replaying stored files in place as a stream: batch size limits, rate limiting, stopping and resuming."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulwatt.sources import slices
from haulwatt.sources.paths import Location
from haulwatt.sources.topic import Topic
from haulwatt.sources.warehouse import open_ping_table
from haulwatt.streaming import archive_topic, backfill, hub, playback
from haulwatt.streaming.sinks import run_available_now, build_parquet_writer
from tests.support import (
    assert_matches_definition,
    at,
    make_df,
    make_mapping_file_rows,
    make_archive_line_rows,
    ping,
    open_output_table,
    records,
    to_json,
    values,
    write_files,
)


@pytest.fixture
def pauses(monkeypatch):
    """Install a fake clock that advances only on sleep, and return the recorded sleep durations."""
    sleep_durations = []
    monkeypatch.setattr(
        playback,
        "time",
        SimpleNamespace(
            monotonic=lambda: sum(sleep_durations), sleep=sleep_durations.append
        ),
    )
    return sleep_durations


def make_manifest(*file_names):
    return [{"folder": "", "file": name, "format": "ndjson"} for name in file_names]


def make_task_input(*file_slices):
    return iter(
        [
            pa.RecordBatch.from_pylist(
                [file_slice._asdict() for file_slice in file_slices]
            )
        ]
    )


@settings(deadline=None)
@given(st.text("aå\n\r", min_size=1, max_size=30), st.integers(1, 12))
def test_byte_ranges_of_any_size_read_each_line_exactly_once(
    tmp_path_factory, text, range_bytes
):
    file = tmp_path_factory.getbasetemp() / "some lines.txt"
    size = file.write_bytes(text.encode())
    file_slices = [
        slices.FileSlice("", file.as_uri(), start, start + range_bytes, row_count=99)
        for start in range(0, size, range_bytes)
    ]
    lines = [
        line.decode()
        for batch in slices.read_lines(make_task_input(*file_slices))
        for line in batch["line"].to_pylist()
    ]
    assert lines == text.removesuffix("\n").split("\n")
    assert sum(
        batch["range_rows"][0].as_py()
        for batch in slices.count_lines(make_task_input(*file_slices))
    ) == len(lines)


@pytest.mark.parametrize(("first", "count"), [(0, 3), (7, 7), (12, 20), (49, 1)])
def test_parquet_slice_spans_row_groups_and_fills_missing_columns(
    tmp_path, first, count
):
    file = tmp_path / "feed=a%3Ab" / "rows"
    file.parent.mkdir()
    pq.write_table(pa.table({"n": range(50)}), file, row_group_size=7)
    schema = pa.schema({"n": pa.int64(), "feed": pa.string(), "gone": pa.float64()})
    batches = slices.read_rows(
        make_task_input(
            slices.FileSlice("rows", file.as_uri(), 0, 0, 50, first, count)
        ),
        schema,
    )
    constants = {"feed": "a:b", "gone": None, "source": "rows"}
    assert pa.Table.from_batches(batches).to_pylist() == [
        {"n": n, **constants} for n in range(first, first + count)
    ]


def test_large_file_is_counted_lazily_and_replayed_in_order(spark, tmp_path, out_dir):
    lines = [f"line {n}" for n in range(400)]
    location = Location(spark, out_dir)
    batch_metrics = []
    (tmp_path / "big").write_text("".join(f"{line}\n" for line in lines))
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"zipped\n" * 150))
    files = {
        name: Location(spark, str(tmp_path / name)) for name in ("big", "packed.gz")
    }
    range_bytes = 2_000 // spark.sparkContext.defaultParallelism + 1
    for stop_requested in (lambda: bool(batch_metrics), lambda: False):
        line_playback = playback.LinePlayback(files, location, range_bytes=range_bytes)
        assert all(
            last_slice.end < 2_000 for last_slice in line_playback.reached.values()
        )
        writer = build_parquet_writer(
            playback.observe_batch_metrics(line_playback.stream(), F.count("*")),
            location,
            "lines",
        )
        line_playback.play(writer, 160, None, stop_requested, batch_metrics.append)
    assert [metrics.paced for metrics in batch_metrics] == [160, 160, 160, 70]
    actual = values(spark.read.parquet(f"{out_dir}/lines"), "line_number", "line_text")
    assert actual == list(enumerate(lines + ["zipped"] * 150))


def test_archive_replay_is_rate_limited_reported_and_consumed(
    spark, tmp_path, out_dir, pauses
):
    # The malformed lines are synthetic test data.
    valid_lines = [
        ' {"truck_id":"","pod_id":"På"}\r',
        '{"vehicle_id":"V1","Truck_id":"no"}',
        '{"truck_id":"V1"}',
    ]
    invalid_lines = ["", '{"truck_id":"V1"', '{"region":"Z1"}', '[{"pod_id":"P"}]']
    files = {
        "a.ndjson": [*valid_lines, *invalid_lines, valid_lines[2]],
        "unlisted.ndjson": valid_lines,
    }
    manifest = {"manifest.json": make_manifest("a.ndjson", "gone.ndjson", "a.ndjson")}
    archive = Location(spark, write_files(tmp_path / "archive", files | manifest))
    location = Location(spark, out_dir)

    def check_lock_and_request_stop(report):
        with pytest.raises(playback.AlreadyRunningError):
            archive_topic.play_archive(archive, location)
        playback.RunRegistry(location).request_stop()

    first_report = archive_topic.play_archive(
        archive, location, lines_per_batch=2, on_progress=check_lock_and_request_stop
    )
    assert (
        first_report[:2] == (2, 0)
        and first_report.messages_per_second > 0
        and first_report.missing_files == ["gone.ndjson"]
    )
    assert not pauses
    assert archive_topic.play_archive(archive, location)[:2] == (2, 4) and sum(
        pauses
    ) == pytest.approx(2 / 500)

    with Path(archive.path, "a.ndjson").open("a") as file:
        file.write('{"pod_id":"new"}\n')
    result = archive_topic.stream_archive_to_topic(
        spark, "unused", out_dir, archive.path
    )
    assert values(result, "message_key", "key_position", "body") == [
        ("På", 1, valid_lines[0]),
        ("V1", 1, valid_lines[1]),
        ("V1", 2, valid_lines[2]),
        ("V1", 3, valid_lines[2]),
        ("new", 1, '{"pod_id":"new"}'),
    ]
    report_df = open_output_table(spark, out_dir, "playback_report").read()
    assert values(report_df, "messages_sent", "skipped_lines", "missing_files") == [
        (1, 0, ["gone.ndjson"])
    ]
    run_available_now(hub.routing_writer(Topic(location / "topic").follow(), location))
    assert (
        values(spark.read.parquet(f"{out_dir}/routed"), "kind")
        == ["dead_letter"] + ["telemetry"] * 4
    )


def test_archive_table_replay_sends_only_appended_lines(spark, warehouse, out_dir):
    lines = [{"pod_id": "P", "n": n} for n in range(3)]
    manifest = make_mapping_file_rows({"manifest.json": make_manifest("a")})
    for count in (2, 3):
        data_dir = warehouse(
            archive_lines=make_archive_line_rows({"a": lines[:count]})[::-1],
            mapping_files=manifest,
        )
        result = archive_topic.stream_archive_to_topic(
            spark, data_dir, out_dir, lines_per_batch=9
        )
    assert values(result, "key_position", "body") == list(
        enumerate(map(to_json, lines), 1)
    )


def test_backfill_reports_progress_stops_on_request_and_resumes(
    spark, awkward_dir, out_dir
):
    progress_updates = []

    def check_lock_and_request_stop(progress):
        progress_updates.append(progress)
        with pytest.raises(playback.AlreadyRunningError):
            backfill.stream_backfill(spark, awkward_dir, out_dir)
        playback.RunRegistry(Location(spark, out_dir)).request_stop()

    backfill.stream_backfill(
        spark,
        awkward_dir,
        out_dir,
        rows_per_batch=600,
        on_progress=check_lock_and_request_stop,
    )
    assert len(progress_updates) == 1
    result = backfill.stream_backfill(
        spark, awkward_dir, out_dir, on_progress=progress_updates.append
    )
    assert_matches_definition(result, "stream_backfill", awkward_dir)
    assert all(0 < progress.batch_rows <= 600 for progress in progress_updates)
    assert (
        sum(progress.batch_rows for progress in progress_updates)
        == progress_updates[-1].rows_so_far
        == progress_updates[-1].target_rows
    )
    assert progress_updates[-1].event_clock == to_json(at(400_000)).strip('"')
    assert not any(
        "received_at" in pq.read_schema(file).names
        for file in Path(out_dir).rglob("*.parquet")
    )


def test_backfill_respects_rate_limit_and_polls_stop_flag_every_second(
    spark, warehouse, pauses
):
    backfill.stream_backfill(
        spark, warehouse(telemetry=[ping(n) for n in range(10)]), rows_per_second=0.1
    )
    assert sum(pauses) == pytest.approx(100) and max(pauses) <= 1


def test_resumed_backfill_ingests_appended_row(spark, warehouse, out_dir):
    backfill.stream_backfill(spark, warehouse(telemetry=[ping()]), out_dir)
    result = backfill.stream_backfill(
        spark, warehouse(telemetry=[ping(), ping()]), out_dir
    )
    assert values(result, "row_count") == [2]


def test_resumed_backfill_replays_only_new_files(spark, warehouse, out_dir):
    data_dir, progress_updates = warehouse(), []
    table = open_ping_table(Location(spark, data_dir) / "telemetry")
    table.insert_new(
        make_df(spark, "telemetry", [ping(0), ping(1), ping(2), ping(86_400)]),
        ["event_id"],
    )
    backfill.stream_backfill(spark, data_dir, out_dir, rows_per_batch=9)
    table.insert_new(make_df(spark, "telemetry", [ping(86_401)]), ["event_id"])
    result = backfill.stream_backfill(
        spark, data_dir, out_dir, rows_per_batch=9, on_progress=progress_updates.append
    )
    assert progress_updates == [(2, 5, 5, "2025-02-04T00:00:01Z")]
    assert [row["row_count"] for row in records(result, "hour_start")] == [3, 2]


def test_backfill_can_take_over_stale_lock(spark, warehouse, out_dir):
    data_dir = warehouse(telemetry=[ping()])
    with playback.RunRegistry(Location(spark, out_dir)).exclusive():
        assert values(
            backfill.stream_backfill(spark, data_dir, out_dir, take_over=True),
            "row_count",
        ) == [1]
