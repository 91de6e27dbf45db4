"""Stateful streams backed by Spark's state store: what they read, when they emit, and how they handle late data."""

import json
import math
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatt.sources.paths import Location
from haulwatt.sources.tables import MergedLog
from haulwatt.streaming import bursts, faults, stretches, tracking, vehicles
from haulwatt.streaming.sinks import run_available_now
from tests.support import (
    FileStreamSource,
    assert_matches_definition,
    at,
    day,
    make_df,
    ping,
    corrupt_files,
    values,
)


def metered_ping(seconds, km, **more):
    return ping(
        seconds,
        **{"cumulative_distance_km": float(km), "cumulative_energy_kwh": float(km)}
        | more,
    )


def lit(minute, **more):
    return ping(60 * minute, alerts=["brake_fault"], **more)


def resumed_writer(stream, folder):
    return vehicles.resumed_state_writer(
        stream, make_df(folder.spark, "telemetry", [metered_ping(-10, -4)]), folder
    )


@pytest.mark.parametrize(
    ("writer", "kind", "column", "expected"),
    [
        (vehicles.vehicle_state_writer, vehicles.RunningState, "distance_km", [290]),
        (resumed_writer, vehicles.LiveProgress, "live_km", [290]),
        (faults.episode_writer, faults.FaultEpisodes, "report_count", [30]),
        (
            faults.throttle_writer,
            faults.PassedAlerts,
            "suppressed_before",
            [0] + [1] * 14,
        ),
    ],
)
def test_in_order_batches_do_not_read_log_across_restart(
    small_spark, side_by_side, tmp_path, writer, kind, column, expected
):
    def run_stream(writer, kind, column, expected):
        source = FileStreamSource(small_spark, tmp_path / kind.name)
        location = Location(small_spark, f"{tmp_path}/out/{kind.name}")
        pings = [
            metered_ping(600 * n, 10 * n, alerts=["brake_fault"]) for n in range(30)
        ]
        for batch_indices in (range(15), range(15, 30)):
            query = writer(source.stream, location).start()
            for n in batch_indices:
                source.deliver(*pings[max(n - 1, 0) : n + 1])
                query.processAllAvailable()
                for suffix in ("log", "savepoints"):
                    corrupt_files(f"{location.path}/{kind.name}_{suffix}")
            assert query.lastProgress.stateOperators[0].numRowsTotal == 1
            query.stop()
        return values(kind(location).read(), column)

    assert side_by_side(run_stream) == expected


def test_late_message_recomputes_only_its_vehicle_from_its_hour(
    small_spark, tmp_path, out_dir
):
    source = FileStreamSource(small_spark, tmp_path / "inbox")
    state = vehicles.RunningState(Location(small_spark, out_dir))

    def process_batch(*pings):
        source.deliver(*pings)
        run_available_now(state.writer(source.stream))
        return values(
            state.read(),
            "vehicle_id",
            "message_count",
            "distance_km",
            "regression_count",
            "milestone_count",
        )

    daily_pings = [
        metered_ping(86_400 * n, 40 * n, vehicle_id=vehicle_id)
        for n in range(5)
        for vehicle_id in ("V1", "V2")
    ]
    assert process_batch(*daily_pings) == [("V1", 5, 160, 0, 3), ("V2", 5, 160, 0, 3)]
    for day_offset in range(3):
        assert corrupt_files(out_dir, f"**/utc_day={day(day_offset)}/*.parquet")
    assert process_batch(metered_ping(86_400 * 3 + 7_200, 210)) == [
        ("V1", 6, 210, 1, 3),
        ("V2", 5, 160, 0, 3),
    ]
    assert (
        state.savepoints.read_days([day(3), day(4)]).where("vehicle_id = 'V2'").count()
        == 2
    )
    assert process_batch(metered_ping(86_400 * 5, 255))[0] == ("V1", 7, 305, 1, 4)
    assert process_batch(daily_pings[8])[0] == ("V1", 7, 305, 1, 4)


def test_state_recomputed_from_compacted_logs_matches_definition(
    small_spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tracking, "MergedLog", partial(MergedLog, fan_in=2))
    pings = [
        metered_ping(
            1_500 * n,
            7 * n,
            vehicle_id=f"V{n % 3}",
            received_at=at(days=2 + n * 7 % 11),
        )
        for n in range(90)
    ]
    data_dir = warehouse(telemetry=pings)
    result = vehicles.stream_vehicle_state(small_spark, data_dir, rows_per_batch=30)
    assert_matches_definition(result, "stream_vehicle_state", data_dir)


def test_handoff_seeds_state_store_and_recomputation(small_spark, tmp_path, out_dir):
    source = FileStreamSource(small_spark, tmp_path / "inbox")
    location = Location(small_spark, out_dir)
    source.deliver(
        metered_ping(-20, 99), metered_ping(-2, 6), metered_ping(0, 1, vehicle_id="V2")
    )
    source.deliver(metered_ping(-5, 1))
    run_available_now(resumed_writer(source.stream, location))
    state_df = small_spark.read.format("statestore").load(
        f"{out_dir}/checkpoints/live_state"
    )
    states = values(
        state_df.select("key.vehicle_id", "value.groupState.state"),
        "vehicle_id",
        "state",
    )
    assert [
        (vehicle_id, json.loads(state)["first"]["is_handoff"])
        for vehicle_id, state in states
    ] == [("V1", True), ("V2", False)]
    columns = "vehicle_id", "live_count", "handoff_step_km", "live_km"
    assert values(vehicles.LiveProgress(location).read(), *columns) == [
        ("V1", 2, 5, 5),
        ("V2", 1, None, 0),
    ]


def test_single_second_burst_above_task_row_limit_gives_exact_state(
    small_spark, warehouse, monkeypatch
):
    session = small_spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(stretches, "_GATHERED_ROWS", 20)
    health_values = [100.0, math.nan, None, math.inf, 90.0]
    pings = [
        metered_ping(
            0,
            n * 37 % 500,
            event_id=str(n * 7),
            state_of_health_pct=health_values[n % 5],
        )
        for n in range(300)
    ]
    data_dir = warehouse(telemetry=pings * 2)
    result = vehicles.stream_vehicle_state(session, data_dir, rows_per_batch=600)
    assert_matches_definition(result, "stream_vehicle_state", data_dir)


class FakeGroupState:
    """In-memory GroupState for a single key, with an event-time timeout."""

    def __init__(self):
        self.getOption = None
        self.hasTimedOut = False
        self.watermark_ms = 0
        self.timeout_ms = 0

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def setTimeoutTimestamp(self, timeout_ms):
        assert timeout_ms > self.watermark_ms
        self.timeout_ms = timeout_ms

    def update(self, value):
        self.getOption = value


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9), st.lists(st.integers(-8, 12), min_size=1, max_size=4)
        )
    ),
    st.booleans(),
)
def test_sessions_from_state_alone_are_correct_with_expiry_and_late_data(
    batches, counts_from_first
):
    sessionizer = bursts.Sessionizer(4_000, counts_from_first)
    state = FakeGroupState()
    seen = set()
    expected = {}
    for elapsed_ms, offsets_ms in batches:
        state.watermark_ms += elapsed_ms
        if state.timeout_ms < state.watermark_ms:
            state.update(None)
        times = [1_000 * (state.watermark_ms + offset) for offset in offsets_ms]
        [result] = sessionizer.follow(
            ("V1", "brake_fault"), iter([pd.DataFrame({"times": [times]})]), state
        )

        seen, stored, expected, group = seen | set(times), expected, {}, None
        for time in sorted(seen):
            extends_group = (
                group and time < group[0 if counts_from_first else 1] + 4_000
            )
            group = [group[0], time, group[2] + 1] if extends_group else [time, time, 1]
            expected[group[0]] = group
        if (groups := result["groups"][0]) is not None:
            assert stored | {group[0]: group for group in groups} == expected


def test_late_report_merges_episodes_and_shifts_throttle_window(
    small_spark, tmp_path, out_dir
):
    source = FileStreamSource(small_spark, tmp_path / "inbox")
    location = Location(small_spark, out_dir)
    episodes = faults.FaultEpisodes(location)
    passed_alerts = faults.PassedAlerts(location)

    def process_batch(*minutes):
        source.deliver(*map(lit, minutes))
        run_available_now(
            episodes.writer(source.stream), passed_alerts.writer(source.stream)
        )

    process_batch(-10, 20)
    assert values(episodes.read(), "report_count") == [1, 1]
    assert values(passed_alerts.read(), "ts") == [at(minutes=-10), at(minutes=20)]
    process_batch(6, 20)
    assert values(episodes.read(), "started_at", "lit_seconds", "report_count") == [
        (at(minutes=-10), 1_800, 3)
    ]
    assert values(passed_alerts.read(), "ts") == [at(minutes=-10), at(minutes=6)]
    process_batch(21)
    assert values(episodes.read(), "report_count") == [4]
    assert values(
        small_spark.read.parquet(f"{out_dir}/alert_feed"),
        "ts",
        "action",
        "is_correction",
    ) == [
        (at(minutes=-10), "pass", False),
        (at(minutes=6), "pass", True),
        (at(minutes=20), "pass", False),
        (at(minutes=20), "withdraw", True),
        (at(minutes=21), "pass", True),
    ]


def test_alerts_are_emitted_immediately_and_inactive_fault_state_expires(
    small_spark, tmp_path, out_dir
):
    source = FileStreamSource(small_spark, tmp_path / "inbox")
    passed_alerts = faults.PassedAlerts(Location(small_spark, out_dir))
    query = passed_alerts.writer(source.stream).start()

    def process_batch(*pings):
        """Process the pings and return that batch's alerts and the number of faults left in the state store."""
        source.deliver(*pings)
        query.processAllAvailable()
        batch_id = max(
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        )
        batch_dir = Path(out_dir, "alert_feed", f"batch_number={batch_id}")
        emitted = (
            values(
                small_spark.read.parquet(str(batch_dir)),
                "ts",
                "action",
                "is_correction",
            )
            if batch_dir.exists()
            else []
        )
        return emitted, query.lastProgress.stateOperators[0].numRowsTotal

    assert process_batch(lit(0), lit(10)) == ([(at(), "pass", False)], 1)
    assert process_batch(lit(14), ping(10 * 365 * 86_400, received_at=at(840))) == (
        [],
        1,
    )
    assert process_batch(ping(3 * 3_600)) == ([], 0)
    assert process_batch(lit(200)) == ([(at(minutes=200), "pass", False)], 1)
    assert process_batch(lit(-5))[0] == [
        (at(minutes=-5), "pass", True),
        (at(), "withdraw", True),
        (at(600), "pass", True),
    ]
    assert process_batch(lit(215)) == ([(at(minutes=215), "pass", False)], 1)
    query.stop()
