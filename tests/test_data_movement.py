"""Tests for shuffle counts on wide columns and for output compression."""

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from haulwatt.operators import attribution, history
from haulwatt.operators.series import Series
from haulwatt.plans import exports, refresh, series
from haulwatt.sources.paths import Location
from haulwatt.sources.workspace import materialize
from haulwatt.streaming import board, ordering, usage
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch
from tests.awkward_fleet import OEM_FIELD_MAPPINGS, to_raw_payload
from tests.support import (
    at,
    make_df,
    leg,
    make_mapping_file_rows,
    make_archive_line_rows,
    ping,
    open_output_table,
    values,
    write_warehouse,
)

OEM_CONFIG_ROWS = make_mapping_file_rows(
    {
        "oem_config.json": {
            name: {"telemetry_fields": keys}
            for name, keys in OEM_FIELD_MAPPINGS.items()
        }
    }
)
LARGE_ROW_COUNT = 26_000


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    pings = [ping(second, driver_id="Åsa") for second in range(LARGE_ROW_COUNT)]
    legs = [leg(f"L{second}", second) for second in range(LARGE_ROW_COUNT)]
    data_dir = tmp_path_factory.mktemp("large")
    return write_warehouse(
        data_dir,
        telemetry=[*pings[::-1], *pings[:9]],
        legs=legs,
        mapping_files=OEM_CONFIG_ROWS,
    )


def make_duplicated_pings(**overrides):
    """Return three pings spaced 10 km apart, each appearing twice."""
    return [
        ping(60 * n, cumulative_distance_km=10.0 * n, **overrides) for n in range(3)
    ] * 2


def read_gzip_lines(spark, out_dir, table_name, partition=""):
    (table_dir,) = open_output_table(spark, out_dir, table_name).folders()
    files = sorted(Path(table_dir, partition).glob("part-*"))
    return [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]


@pytest.fixture
def shuffles_of(spark, monkeypatch, capsys):
    """Return a function that counts shuffles containing a column in the query plans of all writes and checkpoints."""

    def patch_with_explain(cls, name, get_df):
        action = getattr(cls, name)

        def explain_and_run(self, *args, **kwargs):
            get_df(self).explain("formatted")
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, explain_and_run)

    for name in ("save", "parquet", "text"):
        patch_with_explain(DataFrameWriter, name, lambda writer: writer._df)
    patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
    return lambda column: len(
        re.findall(rf"\) Exchange\nInput .*[\[ ](?:{column})#", capsys.readouterr().out)
    )


def test_body_is_shuffled_once_per_send_deliver_and_release_stage(
    small_spark, warehouse, shuffles_of
):
    late = ping(0, event_id="late", received_at=at(9))
    data_dir = warehouse(telemetry=[late, late, ping(1, event_id="held")])
    result = ordering.stream_restore_key_order(small_spark, data_dir, rows_per_batch=3)
    assert values(result, "key_position", "previous_record_id", "was_held") == [
        (1, None, False),
        (2, "late", True),
    ]
    assert shuffles_of("body") == 3


def test_replay_shuffles_once_into_equal_batches_in_arrival_order(
    spark, tmp_path, out_dir, shuffles_of
):
    df = spark.range(13_001, numPartitions=3).selectExpr(
        "id AS payload", "nullif(least(id % 7, 2), 0) AS arrival"
    )
    df.write.parquet(str(tmp_path / "feed"))
    folder, batches = Location(spark, out_dir), []

    def build_writer(stream):
        return foreach_batch(
            stream,
            folder,
            "seen",
            lambda batch: batches.append(values(batch, "arrival", "payload")),
        )

    Replay(spark.read.parquet(str(tmp_path / "feed")), "arrival", folder).play(
        build_writer
    )
    arrivals, payloads = zip(*sum(batches, []))
    assert [len(batch) for batch in batches] == [4_333, 4_334, 4_334]
    assert (list(arrivals), sorted(payloads)) == (
        values(df, "arrival"),
        list(range(13_001)),
    )
    assert shuffles_of("payload") == 1


def test_fleet_board_bootstraps_from_large_compressed_history(
    spark, large_dir, out_dir
):
    result = board.stream_live_fleet_board(spark, large_dir, out_dir)
    assert values(result, "state_from", "last_ts", "dispatch_id") == [
        ("handoff", at(LARGE_ROW_COUNT - 1), f"L{LARGE_ROW_COUNT - 1}")
    ]
    for name in ("truck_pings", "shipments"):
        assert (
            len(read_gzip_lines(spark, out_dir, f"history/{name}")) == LARGE_ROW_COUNT
        )


def test_history_is_sorted_and_deduplicated_in_one_shuffle_per_family(
    spark, large_dir, out_dir, shuffles_of
):
    exports.rebuild_history(spark, large_dir, out_dir, stage="pings")
    # The third shuffle sorts the handoff snapshot, which has one row per vehicle.
    assert shuffles_of("battery_temp_c") == 3
    pings = [
        json.loads(line) for line in read_gzip_lines(spark, out_dir, "truck_pings")
    ]
    expected = [
        (f"{at(second):%Y-%m-%dT%H:%M:%SZ}", "Åsa") for second in range(LARGE_ROW_COUNT)
    ]
    assert [(row["ts"], row["driver_id"]) for row in pings] == expected


def test_refresh_deduplicates_across_days_and_sorts_by_vehicle(
    spark, warehouse, out_dir
):
    stored = [ping(9 - n, vehicle_id=f"V{n % 2}") for n in range(6)]
    live = ping(-86_400, event_id="moved", ingested_by="event_hub_stream")
    lines = make_archive_line_rows(
        {"truck_pings.ndjson": [to_raw_payload(ping(0, event_id="moved"))]}
    )
    data_dir = warehouse(
        telemetry=[*stored, *stored, live],
        archive_lines=lines,
        mapping_files=OEM_CONFIG_ROWS,
    )
    refresh.refresh_lakehouse(spark, data_dir, out_dir)
    merged = (
        open_output_table(spark, out_dir, "telemetry")
        .read()
        .selectExpr("vehicle_id", "second(ts)")
        .collect()
    )
    assert merged == [
        ("V0", 5),
        ("V0", 7),
        ("V0", 9),
        ("V1", 0),
        ("V1", 4),
        ("V1", 6),
        ("V1", 8),
    ]


def test_rollup_and_leg_consumption_deduplicate_without_extra_shuffle(
    spark, shuffles_of
):
    telemetry = make_df(
        spark, "telemetry", make_duplicated_pings(charge_session_id="S1")
    )
    assert values(materialize(history.roll_up(telemetry)), "sessions") == [1]
    assert shuffles_of("charge_session_id") == 1
    consumption = materialize(
        attribution.measure_leg_consumption(
            telemetry, make_df(spark, "legs", [leg("L1")])
        )
    )
    assert values(consumption, "interval_count", "measured_km") == [(2, 20)]
    assert shuffles_of("cumulative_distance_km") == 1


def test_large_export_is_gzipped_unless_compression_is_disabled(
    spark, large_dir, out_dir
):
    lines = values(
        exports.export_dialect_archive(spark, large_dir, out_dir), "line_text"
    )
    assert len(lines) == LARGE_ROW_COUNT
    assert (
        sorted(
            read_gzip_lines(
                spark, out_dir, "dialect_archive", "vehicle_type=human_driven"
            )
        )
        == lines
    )
    exports.export_dialect_archive(spark, large_dir, out_dir, compression="none")
    (table_dir,) = open_output_table(spark, out_dir, "dialect_archive").folders()
    uncompressed = [
        line
        for file in Path(table_dir).glob("*/part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(uncompressed) == lines


def test_publish_numbers_messages_and_drops_only_exact_duplicates_in_one_shuffle(
    spark, warehouse, shuffles_of
):
    pings = make_duplicated_pings()
    result = exports.publish_keyed_messages(
        spark, warehouse(telemetry=[*pings, pings[0] | {"soc_pct": 1.0}])
    )
    assert values(result, "key_position", "event_at") == [
        (1, at(0)),
        (2, at(0)),
        (3, at(60)),
        (4, at(120)),
    ]
    assert shuffles_of("body|battery_temp_c") == 1


def test_daily_run_pairs_messages_once_for_intervals_trips_and_sessions(
    small_spark, warehouse, monkeypatch
):
    calls, original = [], Series._with_neighbour
    monkeypatch.setattr(
        Series,
        "_with_neighbour",
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    result = series.continue_series_from_state(
        small_spark, warehouse(telemetry=make_duplicated_pings(route_id="R1"))
    )
    assert values(result, "last_ts", "interval_count", "open_trip_km") == [
        (at(120), 2, 20)
    ]
    assert len(calls) == 1


def test_daily_usage_shuffles_each_increment_once(small_spark, warehouse, shuffles_of):
    late = ping(30, cumulative_distance_km=4.0, received_at=at(days=1))
    result = usage.incremental_daily_usage(
        small_spark, warehouse(telemetry=[*make_duplicated_pings(), late, late])
    )
    assert values(result, "interval_count", "distance_km") == [(3, 20)]
    assert shuffles_of("cumulative_distance_km") == 2
