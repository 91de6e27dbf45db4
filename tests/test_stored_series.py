"""Test incremental daily series processing from saved state and lifetime counter repair."""

import math
import random

import pytest

from haulwatt.operators import charging, meters, timeline
from haulwatt.plans import series
from haulwatt.sources.paths import Location
from haulwatt.sources.warehouse import Warehouse, open_ping_table
from tests.support import (
    assert_matches_definition,
    assert_same_table,
    at,
    day,
    make_df,
    ping,
    open_output_table,
    records,
    corrupt_files,
    values,
)


def metered_ping(hour, km, **overrides):
    return ping(
        3_600 * hour,
        **{"cumulative_distance_km": float(km), "cumulative_energy_kwh": 2.0 * km}
        | overrides,
    )


def test_incremental_runs_match_full_recompute_after_resume_and_rerun(
    small_spark, awkward_dir, out_dir
):
    warehouse = Warehouse(small_spark, awkward_dir)
    tables = series.SeriesTables(Location(small_spark, out_dir))
    series.continue_series_from_state(
        small_spark, awkward_dir, out_dir, run_date=day(-3)
    )
    series.continue_series_from_state(small_spark, awkward_dir, out_dir)
    result = series.continue_series_from_state(
        small_spark, awkward_dir, out_dir, run_date=day(-1)
    )
    assert_matches_definition(result, "continue_series_from_state", awkward_dir)
    batch_transforms = (
        timeline.describe_intervals,
        timeline.find_trips,
        charging.find_sessions,
    )
    for table, transform in zip(
        (tables.intervals, tables.trips, tables.sessions), batch_transforms
    ):
        assert_same_table(
            table.read().toArrow(), transform(warehouse["telemetry"]).toArrow()
        )
    version = tables.state.version()
    series.continue_series_from_state(small_spark, awkward_dir, out_dir)
    assert tables.state.version() == version


def test_run_reads_only_its_time_range_and_replaces_open_trip(
    small_spark, warehouse, out_dir
):
    data_dir = warehouse()
    tables = series.SeriesTables(Location(small_spark, out_dir))
    charging_ping = metered_ping(
        1, 0, vehicle_id="silent", charge_session_id="S1", event_id="plugged"
    )
    trip_pings = [
        metered_ping(22, 10, route_id="R1", event_id="left"),
        metered_ping(23, 40, route_id="R1"),
        metered_ping(49, 90),
    ]
    source = Warehouse(small_spark, data_dir)
    open_ping_table(source.location / "telemetry").replace_days(
        make_df(small_spark, "telemetry", [charging_ping, *trip_pings])
    )

    tables.run(source, at(), at(days=1))
    assert values(tables.trips.read(), "start_event_id", "is_open", "distance_km") == [
        ("left", True, 30)
    ]
    corrupt_files(data_dir, f"**/utc_day={day(0)}/**/*.parquet")
    tables.run(source, at(days=2), at(days=3))
    closed_trips = values(
        tables.trips.read(), "start_event_id", "is_open", "message_count", "energy_kwh"
    )
    assert closed_trips == [("left", False, 2, 160)]
    columns = (
        "vehicle_id",
        "interval_count",
        "distance_km",
        "closed_trip_kwh",
        "open_session_event_id",
    )
    last_run_df = tables.summary().filter(f"run_date = '{day(2)}'")
    assert values(last_run_df, *columns) == [
        ("V1", 1, 50, 160, None),
        ("silent", 0, 0, 0, "plugged"),
    ]
    with pytest.raises(ValueError, match="overlaps"):
        tables.run(source, at(hours=12), at(days=2))


def test_late_arriving_message_reprocesses_its_day_and_later_days(
    small_spark, warehouse, out_dir
):
    initial_pings = [metered_ping(6, 0), metered_ping(30, 100)]
    series.continue_series_from_state(
        small_spark, warehouse(telemetry=initial_pings), out_dir
    )
    updated_data_dir = warehouse(telemetry=[*initial_pings, metered_ping(7, 60)])
    assert (
        series.continue_series_from_state(
            small_spark, updated_data_dir, out_dir, run_date=day(0)
        ).count()
        == 1
    )
    result = series.continue_series_from_state(small_spark, updated_data_dir, out_dir)
    assert values(result, "run_date", "distance_km") == [(day(0), 60), (day(1), 40)]


def test_repaired_counters_stay_constant_across_dips_resets_and_feed_changes(
    spark, warehouse, out_dir
):
    pings = [
        metered_ping(n, km)
        for n, km in enumerate([100, 104, 103, 106, 0, 5, math.inf, 0])
    ]
    pings += [
        metered_ping(n, km, ingested_by="event_hub_stream")
        for n, km in [(8, 900), (9, 902)]
    ]
    repaired = records(
        series.repair_lifetime_counters(spark, warehouse(telemetry=pings * 2), out_dir),
        "ts",
    )
    assert [row["repaired_km"] for row in repaired] == [
        100,
        104,
        104,
        106,
        106,
        111,
        111,
        111,
        113,
    ]
    assert [row["meter_run"] for row in repaired] == [1, 1, 1, 1, 2, 2, 2, 3, 3]
    assert [index for index, row in enumerate(repaired) if row["is_dip"]] == [2, 6]
    assert all(row["repaired_kwh"] == 2 * row["repaired_km"] for row in repaired)
    assert 902 in values(
        open_output_table(spark, out_dir, "repaired_counters").read(),
        "cumulative_distance_km",
    )


def test_repair_is_monotonic_despite_rounding_and_preserves_valid_counters(spark):
    rng = random.Random(0)
    valid_km = sorted(rng.uniform(0, 1e6) for _ in range(50))
    reset_pings = [
        metered_ping(n, rng.choice([0, 0.1, 30, 60]) + rng.random() * (n % 3 == 0))
        for n in range(9_000)
    ]
    pings = [
        *reset_pings,
        *(metered_ping(n, km, vehicle_id="V2") for n, km in enumerate(valid_km)),
    ]
    repaired = records(meters.repair_counters(make_df(spark, "telemetry", pings)), "ts")
    assert [
        row["repaired_km"] for row in repaired if row["vehicle_id"] == "V2"
    ] == valid_km
    repaired_km = [row["repaired_km"] for row in repaired if row["vehicle_id"] == "V1"]
    assert repaired_km == sorted(repaired_km)
