"""Test business rules against hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from haulwatt.operators import (
    alerts,
    anomalies,
    archive,
    attribution,
    battery,
    charging,
    consumption,
    deliveries,
    depots,
    dispatch,
    ledger,
    network,
    timeline,
    vehicles,
)
from haulwatt.operators.weather import RouteWeather
from haulwatt.sources.schemas import LEG_SCHEMA
from haulwatt.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    at,
    day,
    depot,
    make_df,
    leg,
    make_archive_line_rows,
    ping,
    records,
    route,
    values,
    vehicle,
    vehicle_day,
)


def counters(km, kwh):
    return {"cumulative_distance_km": float(km), "cumulative_energy_kwh": float(kwh)}


@pytest.fixture
def telemetry(spark):
    return lambda *rows: make_df(spark, "telemetry", rows)


@pytest.fixture
def specs(spark):
    schema = "battery_chemistry string, degradation_rate double, cycle_life int, max_charge_rate_c double"
    return spark.createDataFrame([("NMC", 0.0002, 1500, 1.5)], schema)


def test_clears_stale_speed_and_ids_for_parked_vehicle(telemetry):
    stale_fields = {"speed_kmh": 74.0, "shipment_id": "H1"}
    labelled_df = timeline.label_states(
        telemetry(ping(0, **stale_fields), ping(1, trigger_type=None, **stale_fields))
    )
    assert values(labelled_df, "operating_state", *stale_fields) == [
        ("idle", 0.0, None),
        ("unknown", 74.0, "H1"),
    ]


def test_efficiency_is_ratio_of_sums_within_feed(telemetry):
    readings = [
        ping(0, **counters(1000, 5000)),
        ping(1, **counters(1010, 5012)),
        ping(2, **counters(1040, 5054)),
    ]
    new_feed_ping = ping(3, ingested_by="event_hub_stream", **counters(9000, 9000))
    result = consumption.efficiency_by_grain(
        telemetry(*readings, readings[1], new_feed_ping)
    )
    assert values(result, "grain", "distance_km", "kwh_per_km") == [
        (g, 40, 1.35) for g in ("fleet", "oem", "vehicle")
    ]


def test_expected_consumption_accounts_for_load_and_weather(spark, telemetry):
    snow = {"region": "Z1", "observed_at": at(), "consumption_factor": 1.15}
    weather = RouteWeather(
        make_df(spark, "routes", [route("R1", "A", "B", 100)]),
        make_df(spark, "depots", [depot()]),
        make_df(spark, "weather_hours", [snow, snow]),
    )
    trip_df = telemetry(
        ping(60, route_id="R1", cargo_weight_kg=13_000),
        ping(5_000, **counters(100, 150)),
    )
    result = consumption.compare_to_expected(
        trip_df, make_df(spark, "vehicles", []), weather
    )
    assert values(result, "expected_kwh") == pytest.approx([147.91875])


def test_flags_only_decreasing_reading_as_regression(telemetry):
    readings = (ping(n, **counters(0, kwh)) for n, kwh in enumerate([100, 110, 90, 95]))
    assert values(anomalies.find_regressions(telemetry(*readings)), "ts") == [at(2)]


def test_charging_tapers_above_eighty_percent(telemetry):
    charge_fields = {
        "is_charging": True,
        "charge_power_kw": 150.0,
        "charge_session_id": "S1",
    }
    df = telemetry(
        ping(0, soc_pct=80.0, **charge_fields),
        ping(60),
        ping(100, soc_pct=85.0, **charge_fields),
        ping(160),
    )
    sessions = records(charging.find_sessions(df), "started_at")
    assert [session["grid_kwh"] for session in sessions] == pytest.approx([2.5, 0.875])
    assert [session["pack_kwh"] for session in sessions] == pytest.approx(
        [2.35, 0.8225]
    )


def test_adjacent_sessions_do_not_overlap(spark):
    session_rows = [
        ("A", at(start), at(end)) for start, end in [(0, 100), (100, 200), (150, 400)]
    ]
    sessions_df = spark.createDataFrame(
        session_rows, "depot_id string, started_at timestamp, ended_at timestamp"
    )
    result = charging.occupancy(
        sessions_df, make_df(spark, "depots", [depot("A"), depot("B")])
    )
    assert values(
        result, "depot_id", "peak_sessions", "first_peak_at", "over_capacity_seconds"
    ) == [
        ("A", 2, at(150), 50),
        ("B", 0, None, 0),
    ]


def test_alert_episode_continues_across_sixteen_minute_gap(telemetry):
    alerts_df = alerts.explode_alert_codes(
        telemetry(
            *(
                ping(60 * minute, alerts=["brake_fault"])
                for minute in (0, 15, 15, 31, 48)
            )
        )
    )
    assert values(alerts.find_episodes(alerts_df), "started_at", "report_count") == [
        (at(), 3),
        (at(minutes=48), 1),
    ]


def test_suppressed_alerts_do_not_reset_throttle_window(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    alert_pings = [
        ping(60 * minute, alerts=["lamp_failure"]) for minute in (0, 5, 10, 15, 29, 30)
    ]
    throttled_df = alerts.throttle(
        alerts.explode_alert_codes(make_df(session, "telemetry", alert_pings))
    )
    assert values(throttled_df, "ts", "suppressed_after") == [
        (at(), 2),
        (at(minutes=15), 1),
        (at(minutes=30), 0),
    ]


def test_low_charge_warning_applies_hysteresis(telemetry):
    readings = (
        ping(n, route_id="R1", soc_pct=soc)
        for n, soc in enumerate([21, 15, 14.9, 18, 20, 20.1, 14])
    )
    transitions = records(
        alerts.find_low_charge_transitions(telemetry(*readings)), "ts"
    )
    assert [(row["soc_pct"], row["light_on"]) for row in transitions] == [
        (14.9, True),
        (20.1, False),
        (14, True),
    ]


def test_milestones_carry_over_remainder_without_duplicates(telemetry):
    odometers = [1010.1, 1060.0, 1060.1, 1112, 1070, 1115, 1300]
    milestones_df = timeline.find_milestones(
        telemetry(*(ping(n, **counters(km, 0)) for n, km in enumerate(odometers)))
    )
    assert values(milestones_df, "cumulative_distance_km", "milestone") == [
        (1060.1, 1),
        (1112, 2),
        (1300, 5),
    ]


def test_interval_spanning_midnight_is_prorated_by_duration(telemetry):
    result = timeline.daily_time_by_state(
        telemetry(ping(-600, route_id="R1"), ping(1_800, **counters(40, 50)))
    )
    assert values(result, "report_date", "driving_seconds", "distance_km") == [
        (day(-1), 600, 10),
        (day(0), 1_800, 30),
    ]


def test_downsampling_is_idempotent(spark, awkward_dir):
    pings_df = Warehouse(spark, awkward_dir)["telemetry"]
    downsampled_df = timeline.downsample(pings_df)
    assert (
        downsampled_df.agg(F.sum("stands_for")).first()[0]
        == pings_df.select("event_id").distinct().count()
    )
    assert values(
        timeline.downsample(downsampled_df.drop("stands_for")), "event_id"
    ) == values(downsampled_df, "event_id")


def test_open_leg_ends_at_next_dispatch(spark, telemetry):
    legs_df = make_df(
        spark,
        "legs",
        [
            leg("open", 10),
            leg("closed", 30, actual_arrival_at=at(40)),
            leg("unseen", 90),
        ],
    )
    pings_df = telemetry(*(ping(10 * n, **counters(n * n, n)) for n in range(7)))
    consumption_df = attribution.measure_leg_consumption(pings_df, legs_df)
    assert values(consumption_df, "dispatch_id", "measured_km") == [
        ("closed", 7),
        ("open", 8),
        ("unseen", None),
    ]


def test_matches_depots_across_antimeridian_and_at_pole(spark, telemetry):
    depots_df = make_df(
        spark,
        "depots",
        [
            depot("east", latitude=0.0, longitude=179.998),
            depot("pole", latitude=89.999),
        ],
    )
    coordinates = [(0.0, -179.998), (89.999, -165.0), (0.0, 179.98)]
    parked_df = telemetry(
        *(
            ping(n, latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(coordinates)
        )
    )
    assert [
        row["depot_id"]
        for row in records(depots.locate_parked(parked_df, depots_df), "ts")
    ] == ["east", "pole", None]


def test_arrival_one_second_after_promised_time_is_late(spark):
    arrivals = {"a": 100, "b": 101, "c": None}
    promised_legs = [
        leg(name, promised_arrival_at=at(100), actual_arrival_at=s and at(s))
        for name, s in arrivals.items()
    ]
    status_df = deliveries.with_delivery_status(
        make_df(spark, "legs", [*promised_legs, leg("d", actual_arrival_at=at(5))])
    )
    assert [row["status"] for row in records(status_df, "dispatch_id")] == [
        "on_time",
        "late",
        "open",
        "no_promise",
    ]


def test_change_feed_rebuilds_arrived_legs(spark, awkward_dir):
    arrived_df = Warehouse(spark, awkward_dir)["legs"].filter(
        F.col("actual_arrival_at").isNotNull()
    )
    changes_df = ledger.to_change_feed(arrived_df)
    rebuilt_df = ledger.latest_changes(changes_df.union(changes_df).orderBy(F.rand(1)))
    assert_same_table(rebuilt_df.select(*LEG_SCHEMA).toArrow(), arrived_df.toArrow())


def test_returns_only_routes_within_vehicle_range(spark, telemetry):
    vehicles_df = make_df(spark, "vehicles", [vehicle()])
    states_df = dispatch.current_states(
        telemetry(ping(soc_pct=80.0, state_of_health_pct=95.0)), vehicles_df
    )
    routes_df = make_df(
        spark, "routes", [route("near", "B", "A", 160), route("far", "A", "B", 175)]
    )
    in_range_df = dispatch.routes_in_range(
        states_df, make_df(spark, "depots", [depot()]), routes_df
    )
    assert values(dispatch.readiness(states_df), "range_km") == pytest.approx(
        [162.84], abs=0.01
    )
    assert values(in_range_df, "route_id", "direction", "usable_kwh") == [
        ("near", "reverse", 228)
    ]


def test_self_loop_produces_single_edge(spark):
    routes_df = make_df(
        spark, "routes", [route("R1", "A", "B", 5), route("R2", "A", "A", 5)]
    )
    assert network.route_edges(routes_df).count() == 3


def test_selects_highest_power_charger_within_pack_and_depot_limits(spark, specs):
    packs_df = vehicles.pack_limits(make_df(spark, "vehicles", [vehicle()]), specs)
    depots_df = make_df(
        spark,
        "depots",
        [depot(f"D{kw:04d}", max_charger_power_kw=kw) for kw in range(10, 1_300)],
    )
    chargers_df = spark.createDataFrame(
        [(f"{kw} kW", kw) for kw in (22, 50, 150, 500)], ["charger_name", "power_kw"]
    )
    power_by_depot = dict(
        values(
            charging.choose_chargers(packs_df, depots_df, chargers_df),
            "depot_id",
            "power_kw",
        )
    )
    assert len(power_by_depot) == depots_df.count()
    assert [
        power_by_depot[depot_id] for depot_id in ("D0010", "D0120", "D0150", "D1200")
    ] == [22, 50, 150, 150]


def test_fast_charging_increases_battery_degradation(spark, specs):
    history = [
        vehicle_day(0),
        vehicle_day(1, cumulative_energy_kwh=300.0),
        vehicle_day(2, cumulative_energy_kwh=600.0, fast_charge_sessions_total=1),
    ]
    degradation_df = battery.estimate_degradation(
        make_df(spark, "vehicle_days", history),
        make_df(spark, "vehicles", [vehicle()]),
        specs,
    )
    assert values(degradation_df, "fade_pct") == pytest.approx(
        [0, 0.013533, 0.021533], abs=1e-6
    )


def test_file_is_truncated_at_first_line_exceeding_byte_budget(spark):
    lines = make_archive_line_rows({"f": ["x" * 39, "å" * 24 + "x", "x" * 29, "x" * 4]})
    cutoffs_df = archive.compute_budget_cutoffs(
        make_df(spark, "archive_lines", lines), [100, 90, 39]
    )
    assert values(cutoffs_df, "budget_bytes", "kept_bytes", "last_line_id") == [
        (39, 0, None),
        (90, 90, 1),
        (100, 90, 1),
    ]
