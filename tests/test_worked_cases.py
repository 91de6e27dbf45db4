"""End-to-end job tests on small inputs with hand-calculated results. Each case covers its job's boundary conditions."""

from decimal import Decimal
from typing import NamedTuple

import pytest

from haulwatt.catalog import discover_jobs
from tests.awkward_fleet import to_raw_payload
from tests.support import (
    at,
    day,
    depot,
    hub_messages,
    leg,
    leg_change,
    make_mapping_file_rows,
    make_archive_line_rows,
    ping,
    route,
    values,
    vehicle,
    vehicle_day,
    write_warehouse,
)

JOBS = discover_jobs()
KM_PER_DEGREE = 111.194927


class Case(NamedTuple):
    """A job's input tables and the expected sorted rows for the selected output columns."""

    columns: str
    expected: list[tuple]
    tables: dict


def case(columns, expected, lookups=None, **tables):
    return Case(
        columns,
        expected,
        tables | {"mapping_files": make_mapping_file_rows(lookups or {})},
    )


def metered_ping(seconds, km, kwh=0, **overrides):
    return ping(
        seconds,
        cumulative_distance_km=float(km),
        cumulative_energy_kwh=float(kwh),
        **overrides,
    )


def weather_observation(hours, condition, **overrides):
    return {
        "region": "Z1",
        "observed_at": at(hours=hours),
        "weather_condition": condition,
    } | overrides


def carbon(hour, intensity):
    return {
        "price_zone": "Z1",
        "hour_of_day": hour,
        "carbon_intensity_gco2_per_kwh": intensity,
    }


DRIVING_FIELDS = {"route_id": "R1"}
CHARGING_FIELDS = {
    "is_charging": True,
    "charge_power_kw": 100.0,
    "charge_session_id": "S1",
}
POD_FIELDS = {"vehicle_type": "autonomous_pod"}
LIVE_FEED_FIELDS = {"ingested_by": "event_hub_stream"}
NETWORK_TABLES = {
    "depots": [depot("A"), depot("B", latitude=61.0, region="Z2")],
    "routes": [route("R1", "A", "B", 100)],
}

# From 07:30 to 08:30 at full power, then tapered until 09:00. Only the peak hour has a price.
MORNING_CHARGE_TABLES = {
    "telemetry": [
        ping(27_000, soc_pct=80.0, **CHARGING_FIELDS),
        ping(30_600, soc_pct=80.1, **CHARGING_FIELDS),
        ping(32_400),
    ],
    "depots": [depot()],
    "lookups": {
        "tariffs.json": [
            {
                "price_zone": "Z1",
                "hour_of_day": 8,
                "day_type": "weekday",
                "price_sek_per_kwh": 2,
            }
        ],
        "grid_carbon_intensity.json": [carbon(7, 20), carbon(8, 40)],
    },
}

CASES = {
    "asset_health_dashboard": case(
        "vehicle_id cycle_count cycle_life_used fast_session_share is_end_of_life days_in_service age_expected_soh_pct",
        [
            ("V1", 150, 0.1, 0.25, True, 999, 95.005),
            ("V2", None, None, None, None, 4_000, 92),
        ],
        vehicles=[
            vehicle(battery_chemistry="lfp", purchase_date=at(1, days=-1_000)),
            vehicle("V2", deployment_date=at(days=-4_000), **POD_FIELDS),
        ],
        vehicle_days=[
            vehicle_day(-1),
            vehicle_day(0, state_of_health_pct=80.0, cumulative_energy_kwh=45_000.0)
            | {"charge_sessions_total": 8, "fast_charge_sessions_total": 2},
        ],
        lookups={
            "battery_specs.json": {
                "battery_chemistries": {
                    "NMC": {"cycle_life": 1500},
                    "LFP": {"cycle_life": 1},
                }
            }
        },
    ),
    "ops_dashboard": case(
        "dispatch_date leg_count total_km deadhead_ratio settled_count otif_ratio fill_rate tonne_km",
        [
            (day(0), 4, 312, 0.25, 2, 0.5, 0.5, 3_042),
            (day(1), 1, 78, 1, 0, None, None, 0),
        ],
        legs=[
            leg("punctual", delivered_on_time=True),
            leg("late", delivered_on_time=False),
            leg("open", 86_399),
            leg("empty", is_deadhead=True, delivered_on_time=False),
            leg("next day", 86_400, is_deadhead=True),
        ],
    ),
    "sustainability_dashboard": case(
        "customer_id leg_count energy_kwh tonne_km electric_co2_kg diesel_co2_kg avoided_co2_kg",
        [("(none)", 1, 47, 0, 1.5, None, None), ("C1", 1, 94, 1_300, 2, 104, 102)],
        telemetry=[
            metered_ping(0, 0, **CHARGING_FIELDS),
            metered_ping(3_600, 0, **DRIVING_FIELDS),
            metered_ping(7_200, 100, 94),
            metered_ping(9_000, 105, 99),
            metered_ping(0, 0, vehicle_id="V2"),
            metered_ping(60, 40, 47, vehicle_id="V2"),
        ],
        legs=[
            leg("loaded", 3_600, customer_id="C1", actual_arrival_at=at(7_200)),
            leg("empty", vehicle_id="V2", cargo_weight_kg=0),
        ],
        vehicles=[vehicle(), vehicle("V2")],
        depots=[depot()],
        lookups={
            "grid_carbon_intensity.json": [carbon(0, 20), carbon(1, 40)],
            "customers.json": [
                {"customer_id": "C1", "diesel_baseline_gco2_per_tonkm": baseline}
                for baseline in (1, 80)
            ],
        },
    ),
    "trips": case(
        "started_at ended_at route_id is_open message_count distance_km energy_kwh",
        [
            (at(0), at(90_000), "R1", False, 3, 14, 17),
            (at(90_000), at(90_000), "R2", True, 1, 0, 0),
        ],
        telemetry=[
            metered_ping(0, 100, 100, **DRIVING_FIELDS),
            metered_ping(60, 110, 112, **DRIVING_FIELDS),
            metered_ping(120, 109, 113, **DRIVING_FIELDS),
            metered_ping(90_000, 113, 118, route_id="R2"),
        ],
    ),
    "ping_intervals": case(
        "event_id seconds km soc_change operating_state driver_id is_valid",
        [
            ("a", 0, 0, 0, "idle", None, True),
            ("b", 60, 2, -1.5, "en_route", "P1", False),
        ],
        telemetry=[
            metered_ping(0, 5, event_id="b", driver_id="P1", **DRIVING_FIELDS),
            *[metered_ping(0, 5, event_id="a", driver_id="P1")] * 2,
            metered_ping(60, 7, soc_pct=48.5, **LIVE_FEED_FIELDS),
        ],
    ),
    "build_daily_rollup": case(
        "report_date end_of_day_soc_pct full_cycle_equivalents charge_sessions_total fast_charge_sessions_total",
        [(day(-1), 50, 0, 10, 4), (day(0), 60, 0.5, 11, 5), (day(1), None, 2, 12, 5)],
        telemetry=[
            metered_ping(86_399, 0, 150, soc_pct=60.0, **CHARGING_FIELDS),
            metered_ping(86_400, 0, 150, **CHARGING_FIELDS),
            metered_ping(
                90_000,
                0,
                600,
                soc_pct=None,
                charge_session_id="S2",
                charge_power_kw=99.9,
            ),
            ping(99_000, cumulative_distance_km=None),
        ],
        vehicle_days=[
            vehicle_day(-1, charge_sessions_total=10, fast_charge_sessions_total=4),
            vehicle_day(0, charge_sessions_total=99),
        ],
        vehicles=[vehicle()],
    ),
    "merge_leg_changes": case(
        "dispatch_id actual_arrival_at change_seq outcome",
        [
            ("a", at(9), None, "stale"),
            ("b", at(7), 2, "updated"),
            ("c", None, None, "untouched"),
            ("d", None, 1, "inserted"),
        ],
        legs=[leg("a", actual_arrival_at=at(9)), leg("b"), leg("c")],
        leg_changes=[
            leg_change("a", 5),
            leg_change("b", 2, actual_arrival_at=at(7)),
            leg_change("b"),
            leg_change("d"),
        ],
    ),
    "charging_hour_slices": case(
        "hour_start tariff_band grid_kwh price_sek_per_kwh gco2_per_kwh",
        [
            (at(hours=7), "off_peak", 50, None, 20),
            (at(hours=8), "peak", 67.5, Decimal(2), 40),
        ],
        **MORNING_CHARGE_TABLES,
    ),
    "charging_cost_emissions": case(
        "grid_kwh peak_share cost_sek unpriced_kwh co2_kg",
        [(117.5, 67.5 / 117.5, 135, 50, 3.7)],
        **MORNING_CHARGE_TABLES,
    ),
    "sla_breaches": case(
        "customer_id otif_pct in_breach sla_tier penalty_rate",
        [
            ("met", 75, False, "gold", 0.05),
            ("missed", 75, True, "gold", 0.05),
            ("unlisted", 75, None, None, None),
        ],
        legs=[
            leg(f"{customer_id} {i}", customer_id=customer_id, delivered_on_time=i > 0)
            for customer_id in ("met", "missed", "unlisted")
            for i in range(4)
        ],
        lookups={
            "customers.json": [
                {"customer_id": "met", "sla_otif_target_pct": 75},
                {"customer_id": "missed", "sla_otif_target_pct": 75.1},
            ],
            "sla_tiers.json": {
                "sla_tiers": {
                    "gold": {"otif_target": 75, "penalty_rate": 0.05},
                    "top": {"otif_target": 76},
                }
            },
        },
    ),
    "driver_hours": case(
        "driver_id vehicle_count driving_seconds overlap_seconds over_limit",
        [("long", 1, 32_401, 0, True), ("shared", 2, 21_600, 14_400, False)],
        telemetry=[
            metered_ping(
                start + offset,
                0,
                vehicle_id=vehicle_id,
                driver_id=driver_id,
                **DRIVING_FIELDS,
            )
            for vehicle_id, driver_id, start, duration in [
                ("V1", "shared", 0, 18_000),
                ("V2", "shared", 3_600, 18_000),
                ("V3", "long", 0, 32_401),
            ]
            for offset in (0, 60, duration)
        ],
    ),
    "depot_turnaround": case(
        "depot_id stop_count standing_seconds rest_count mean_turnaround_seconds",
        [("A", 2, 22_200, 1, 600)],
        legs=[
            leg("before midnight", dest_depot_id="A", actual_arrival_at=at(86_100)),
            leg(
                "after midnight",
                86_700,
                dest_depot_id="A",
                actual_arrival_at=at(90_000),
            ),
            leg("six hours later", 111_600),
        ],
    ),
    "stream_signal_loss": case(
        "vehicle_id last_heard_at operating_state",
        [("lost", at(60), "en_route")],
        telemetry=[
            ping(2_700, vehicle_id="parked", received_at=at(), **DRIVING_FIELDS),
            ping(60, vehicle_id="parked"),
            ping(2_700, vehicle_id="lost", received_at=at()),
            ping(60, vehicle_id="lost", **DRIVING_FIELDS),
            ping(7_200, vehicle_id="still heard", **DRIVING_FIELDS),
        ],
    ),
    "way_home": case(
        "vehicle_id is_reachable home_km leg_count",
        [
            ("at home", True, 0, 0),
            ("direct", True, 130, 2),
            ("hops", True, 140, 7),
            ("stuck", False, None, None),
        ],
        routes=[
            *(route(src, src, dst, 20) for src, dst in zip("ABCDEFG", "BCDEFGH")),
            route("short cut", "G", "A", 110),
        ],
        vehicles=[
            vehicle(vehicle_id, battery_capacity_kwh=kwh)
            for vehicle_id, kwh in [
                ("at home", 0),
                ("direct", 172),
                ("hops", 171),
                ("stuck", 31),
            ]
        ],
        legs=[
            leg(vehicle_id, vehicle_id=vehicle_id, dest_depot_id="H")
            for vehicle_id in ("direct", "hops", "stuck")
        ],
    ),
    "fleet_drift_forecast": case(
        "depot_id vehicles_now after_1_leg after_5_legs after_20_legs",
        [("A", 1, 1 / 2, 1 / 32, 2**-20), ("B", 0, 1 / 2, 31 / 32, 1 - 2**-20)],
        legs=[leg("away"), leg("loop", 1, dest_depot_id="A")],
    ),
    "close_silent_legs": case(
        "dispatch_id evidence inferred_arrival_at inferred_on_time",
        [
            ("a", "telemetry", at(5_000), True),
            ("b", "next_dispatch", at(8_600), None),
            ("c", "next_dispatch", at(20_100), None),
            ("d", "none", None, None),
        ],
        leg_changes=[
            leg_change(
                dispatch_id,
                dispatched_at=at(seconds),
                promised_arrival_at=at(seconds + 5_000),
            )
            for dispatch_id, seconds in zip("abcd", (0, 5_000, 20_000, 20_100))
        ],
        telemetry=[
            ping(0, latitude=61.0),
            ping(10, latitude=61.0, trigger_type=None),
            ping(20, latitude=61.0, **DRIVING_FIELDS),
            ping(30, latitude=61.0091),
            ping(5_000, latitude=61.0089),
        ],
        **NETWORK_TABLES,
    ),
    "measure_pack_capacity": case(
        "vehicle_id interval_count soc_drop_pct measured_capacity_kwh measured_soh_pct reported_soh_pct",
        [("V1", 2, 20, 270, 90, 100), ("V2", 0, 0, None, None, None)],
        telemetry=[
            metered_ping(seconds, 0, kwh, soc_pct=soc, **DRIVING_FIELDS)
            for seconds, kwh, soc in [
                (0, 0, 100.0),
                (60, 9, 90.0),
                (360, 60, 69.0),
                (400, 63, 70.0),
                (701, 99, 10.0),
            ]
        ],
        vehicles=[vehicle(), vehicle("V2")],
    ),
    "feed_latency": case(
        "message_count future_count late_count mean_delay_seconds max_delay_seconds",
        [(4, 1, 1, 1_650, 3_601)],
        telemetry=[
            ping(-delay, received_at=at()) for delay in (-301, -300, 3_600, 3_601)
        ],
    ),
    "ledger_breaks": case(
        "dispatch_id previous_left_open overlaps_previous starts_elsewhere",
        [("c", False, True, False), ("d", True, False, True)],
        legs=[
            leg("a", dest_depot_id="A", actual_arrival_at=at(10)),
            leg("b", 10, dest_depot_id="A", actual_arrival_at=at(21)),
            leg("c", 20),
            leg("d", 30),
        ],
    ),
    "lane_performance": case(
        "origin_depot_id leg_count deadhead_ratio fill_rate",
        [("A", 1, 0, 0.65), ("B", 1, 1, None)],
        legs=[
            leg("out"),
            leg("back", origin_depot_id="B", dest_depot_id="A", is_deadhead=True),
        ],
        vehicles=[vehicle(payload_capacity_kg=20_000)],
    ),
    "flatten_pod_messages": case(
        "event_id objects_detected closest_object_distance_m fallback_mode_active disengagement_count",
        [("p", None, 2.5, False, None)],
        archive_lines=make_archive_line_rows(
            {
                "pod_pings.ndjson": [
                    {
                        "event_id": "p",
                        "pod_id": "P",
                        "timestamp": at(),
                        "safety": {"fallback_mode_active": False},
                    }
                    | {
                        "perception": {
                            "objects_detected": "n/a",
                            "closest_object_distance_m": "2.5",
                        }
                    },
                    {"event_id": "p", "pod_id": "P", "timestamp": at()},
                    {"event_id": "q", "pod_id": "", "timestamp": at()},
                ]
            }
        ),
    ),
    "normalize_alerts": case(
        "code alert_class severity",
        [
            ("Brake_Fault", "other", None),
            ("WARN_LOW_SOC", "legacy", "medium"),
            ("brake_fault", "fault", None),
        ],
        telemetry=[
            ping(alerts=["brake_fault", "brake_fault", "WARN_LOW_SOC"]),
            ping(alerts=["Brake_Fault", None]),
        ],
        archive_lines=make_archive_line_rows(
            {
                "truck_pings.ndjson": [
                    to_raw_payload(ping())
                    | {"alerts": [{"code": "WARN_LOW_SOC", "severity": "medium"}]}
                ]
            }
        ),
    ),
    "threshold_alerts": case(
        "code reading already_reported",
        [("WARN_BATTERY_COLD", 4.9, False), ("WARN_LOW_SOC", 19.9, True)],
        telemetry=[
            ping(soc_pct=20.0, battery_temp_c=5.0),
            ping(soc_pct=19.9, battery_temp_c=4.9, alerts=["WARN_LOW_SOC"]),
        ],
    ),
    "rekey_grid_carbon": case(
        "hour_of_day carbon_intensity_gco2_per_kwh entry_count",
        [(3, 7, 1), (14, 25, 2)],
        lookups={
            "grid_carbon_intensity.json": [carbon(3, 7)],
            "grid_carbon_dated.json": [
                carbon(None, intensity)
                | {"datetime_hour": f"2025-01-{day_of_month}T14:00:00"}
                for day_of_month, intensity in [(29, 20), (30, 30), (31, None)]
            ],
        },
    ),
    "unify_vehicles": case(
        "vehicle_id vehicle_type oem in_service_at is_new",
        [
            ("P1", "autonomous_pod", "Last", at(), True),
            ("V1", "human_driven", "Alpha", None, False),
        ],
        vehicles=[vehicle()],
        lookups={
            "trucks.json": [
                {"truck_id": "V1", "oem": "Other"},
                {"truck_id": "P1", "oem": "First"},
                {"oem": "No id"},
            ],
            "autonomous_pods.json": [
                {
                    "pod_id": "P1",
                    "oem": "Last",
                    "deployment_date": "2025-02-03T00:00:00",
                }
            ],
        },
    ),
    "expected_transit": case(
        "dispatch_id expected_arrival_at slack_seconds at_risk",
        [("loop", at(7_200), -1, True), ("snow", at(4_140), 0, False)],
        legs=[
            leg(
                "snow",
                origin_depot_id="B",
                dest_depot_id="A",
                promised_arrival_at=at(4_140),
            ),
            leg(
                "loop",
                3_600,
                dest_depot_id="A",
                planned_distance_km=42,
                promised_arrival_at=at(7_199),
            ),
        ],
        weather_hours=[weather_observation(0, "snow")] * 2,
        lookups={
            "weather_mapping.json": {
                "weather_conditions": {"snow": {"rolling_resistance": 1.15}}
            }
        },
        **NETWORK_TABLES,
    ),
    "route_progress": case(
        "km_done progress expected_latitude off_line_m",
        [(0, 0, 60, 0), (39, 0.5, 60.5, 11_119), (100, 1, 61, 0)],
        telemetry=[
            metered_ping(i, km, latitude=latitude, **DRIVING_FIELDS)
            for i, (km, latitude) in enumerate([(500, 60.0), (539, 60.4), (600, 61.0)])
        ],
        legs=[leg("L1")],
        **NETWORK_TABLES,
    ),
    "load_weather_feed": case(
        "road_condition rolling_resistance normal_temp_c temp_anomaly_c",
        [("wet", 1, 3, 2)],
        weather_hours=[weather_observation(15 - 19 * 24, "snow")],
        archive_lines=make_archive_line_rows(
            {
                "weather_hourly.ndjson": [
                    weather_observation(15 - 19 * 24, "rain", air_temp_c="5")
                ]
            }
        ),
    ),
    "dispatch_readiness": case(
        "vehicle_id usable_kwh readiness",
        [
            ("a", 66, "available"),
            ("b", 65.7, "must_charge"),
            ("c", 66, "off_shift"),
            ("d", None, "no_data"),
        ],
        telemetry=[
            ping(75_599, vehicle_id="a", soc_pct=22.0),
            ping(75_599, vehicle_id="b", soc_pct=21.9),
            ping(75_600, vehicle_id="c", soc_pct=22.0),
        ],
        vehicles=[vehicle(vehicle_id) for vehicle_id in "abcd"],
    ),
    "enrich_vehicle_days": case(
        "vehicle_id home_region payload_capacity_kg spec_chemistry effective_capacity_kwh",
        [("V1", "Z1", 26_000, "LFP", 270), ("unlisted", None, 26_000, "NMC", None)],
        vehicle_days=[
            *[vehicle_day(0, state_of_health_pct=90.0)] * 2,
            vehicle_day(0, vehicle_id="unlisted"),
        ],
        vehicles=[vehicle(battery_chemistry="LFP")],
        lookups={"battery_specs.json": {"battery_chemistries": {"NMC": {}, "LFP": {}}}},
        **NETWORK_TABLES,
    ),
    "join_weather": case(
        "ts region weather_condition",
        [(at(0), "Z2", None), (at(3_599), "Z1", "fog"), (at(3_600), "Z1", None)],
        telemetry=[
            ping(0),
            ping(3_599, **DRIVING_FIELDS),
            ping(3_600, **DRIVING_FIELDS),
        ],
        vehicles=[vehicle(home_depot_id="B")],
        weather_hours=[weather_observation(0, "fog")] * 2,
        **NETWORK_TABLES,
    ),
    "stranded_vehicles": case(
        "vehicle_id usable_kwh shortest_route_km needs_charge",
        [("short", 139.8, 100, True)],
        telemetry=[
            ping(vehicle_id="short", soc_pct=46.6),
            ping(vehicle_id="enough", soc_pct=46.7),
        ],
        vehicles=[vehicle("short"), vehicle("enough")],
        **NETWORK_TABLES,
    ),
    "audit_route_distances": case(
        "route_id straight_km detour_ratio too_short leg_count",
        [
            ("R1", KM_PER_DEGREE, 111 / KM_PER_DEGREE, True, 1),
            ("loop", 0, None, False, 0),
        ],
        routes=[route("R1", "A", "B", 111), route("loop", "A", "A", 30)],
        depots=NETWORK_TABLES["depots"],
        legs=[leg("L1")],
    ),
    "reconcile_messages": case(
        "event_id sent_count received_count status",
        [
            ("a", 2, 1, "delivered"),
            ("b", 1, 2, "duplicated"),
            ("c", 1, 0, "lost"),
            ("d", 0, 2, "unexpected"),
        ],
        archive_lines=make_archive_line_rows(
            {"truck_pings.ndjson": [{"event_id": event_id} for event_id in "aabc"]}
        ),
        hub_messages=hub_messages({"event_id": event_id} for event_id in "abbdd"),
    ),
    "orphan_keys": case(
        "table_name column_name missing_value row_count",
        [("vehicle_days", "vehicle_id", "v1", 2), ("vehicles", "oem", "Alpha", 1)],
        vehicle_days=[vehicle_day(0), *[vehicle_day(0, vehicle_id="v1")] * 2],
        vehicles=[vehicle()],
        **NETWORK_TABLES,
    ),
    "health_trend": case(
        "day_count slope_per_day fitted_soh_pct days_to_end_of_life",
        [(3, -0.3, 89, 30)],
        vehicle_days=[
            vehicle_day(offset, state_of_health_pct=soh)
            for offset, soh in [(0, 96), (0, 96), (10, 90), (20, 90)]
        ],
    ),
    "fast_charge_share": case(
        "oem session_count fast_session_share grid_kwh fast_energy_share",
        [("unknown", 2, 0.5, 125, 0.8)],
        telemetry=[
            ping(0, **CHARGING_FIELDS),
            ping(3_600, charge_session_id="S2", charge_power_kw=25.0),
            ping(7_200),
        ],
    ),
    "weather_impact": case(
        "weather_condition kwh_per_km mean_speed_kmh late_share consumption_vs_clear speed_vs_clear late_vs_clear",
        [("clear", 1, 80, 0, 1, 1, None), ("snow", 1.5, 60, 1, 1.5, 0.75, None)],
        telemetry=[
            metered_ping(0, 0, 0, **DRIVING_FIELDS),
            metered_ping(3_600, 80, 80, **DRIVING_FIELDS),
            metered_ping(7_200, 140, 170),
        ],
        legs=[
            leg("a", 3_599, delivered_on_time=True),
            leg("b", 3_600, delivered_on_time=False),
        ],
        weather_hours=[weather_observation(0, "clear"), weather_observation(1, "snow")],
        **NETWORK_TABLES,
    ),
    "driver_behaviour": case(
        "driver_id harsh_braking over_speed distance_km events_per_100km",
        [("P1", 1, 0, 50, 2)],
        telemetry=[
            *(
                metered_ping(
                    0, 0, driver_id="P1", alerts=["harsh_braking"], **DRIVING_FIELDS
                )
                for _ in range(2)
            ),
            metered_ping(60, 50, driver_id="P1", alerts=["over_speed"]),
            metered_ping(120, 60),
        ],
    ),
    "pod_safety": case(
        "message_count degraded_share disengagements distance_km disengagements_per_1000km",
        [(4, 0.25, 2, 500, 4)],
        telemetry=[
            metered_ping(
                0,
                0,
                safety={"system_health": "degraded", "disengagement_count": 1},
                **POD_FIELDS,
            ),
            metered_ping(5, 100, safety={"disengagement_count": 1}, **POD_FIELDS),
            metered_ping(10, 200, **POD_FIELDS),
            metered_ping(15, 500, **POD_FIELDS),
        ],
    ),
    "fault_summary": case(
        "oem episode_count report_count reports_per_episode lit_seconds longest_seconds",
        [("unknown", 2, 4, 2, 1_039, 960)],
        telemetry=[
            ping(seconds, alerts=["lamp_failure"])
            for seconds in (0, 0, 960, 1_921, 2_000)
        ],
    ),
    "feed_completeness": case(
        "report_date expected_count observed_count",
        [(day(0), 1_440, 1), (day(1), 1_440, 0), (day(2), 1_440, 0)],
        telemetry=[*[ping()] * 2, ping(172_800, trigger_type="IGNITION_ON")],
        vehicles=[vehicle()],
    ),
    "feed_profile": case(
        "feed_name row_count byte_count max_row_bytes rows_per_second",
        [("f.ndjson", 2, 4, 3, None), ("hub", 2, 2, 1, 4)],
        archive_lines=make_archive_line_rows({"f.ndjson": ["å", ""]}),
        hub_messages=[
            {"sequence_number": i, "enqueued_at": at(i / 2)} for i in range(2)
        ],
    ),
    "soc_jumps": case(
        "ts soc_pct expected_soc_pct",
        [(at(2), 29.9, 32)],
        telemetry=[
            metered_ping(0, 0, 0),
            metered_ping(1, 0, 30, soc_pct=42.0),
            metered_ping(2, 0, 60, soc_pct=29.9),
        ],
        vehicles=[vehicle()],
    ),
    "position_jumps": case(
        "seconds implied_kmh",
        [(3_079, KM_PER_DEGREE * 3_600 / 3_079)],
        telemetry=[
            ping(0),
            ping(3_080, latitude=61.0),
            ping(6_159, latitude=62.0),
            ping(6_159, latitude=70.0),
        ],
    ),
    "reporting_gaps": case(
        "gap_seconds interval_seconds was_parked",
        [(11, 5, False), (121, 60, True)],
        telemetry=[
            ping(0),
            ping(120),
            ping(241, **POD_FIELDS),
            ping(251, **POD_FIELDS, **DRIVING_FIELDS),
            ping(262),
        ],
    ),
    "daily_increments": case(
        "report_date days_covered distance_km counter_fell is_rest_day",
        [
            (day(0), None, None, False, False),
            (day(3), 3, 0, False, True),
            (day(4), 1, None, True, False),
        ],
        vehicle_days=[
            vehicle_day(offset, cumulative_distance_km=km)
            for offset, km in [(0, 90.0), (3, 90.0), (4, 10.0)]
        ],
    ),
    "latest_vehicle_state": case(
        "as_of age_seconds soc_pct",
        [(at(100), 40, None), (at(86_500), 0, 7)],
        telemetry=[
            ping(0),
            ping(60, soc_pct=None),
            ping(101),
            ping(86_500, soc_pct=7.0),
        ],
    ),
    "feed_continuity": case(
        "from_feed to_feed gap_seconds step_km counter_fell",
        [("daily_rollup", "event_hub_stream", -60, -10, True)],
        vehicle_days=[vehicle_day(0, cumulative_distance_km=100.0)],
        telemetry=[
            metered_ping(-60, 90, **LIVE_FEED_FIELDS),
            metered_ping(0, 200, **LIVE_FEED_FIELDS),
        ],
    ),
    "derive_triggers": case(
        "derived_trigger ts driver_id",
        [
            ("CHARGING_STARTED", at(2), None),
            ("DRIVER_LOGOUT", at(2), "P2"),
            ("IGNITION_OFF", at(2), None),
        ],
        telemetry=[
            ping(0, driver_id="P1", **DRIVING_FIELDS),
            ping(1, driver_id="P2", route_id="R2"),
            ping(2, **CHARGING_FIELDS),
        ],
    ),
    "thermal_residuals": case(
        "activity battery_temp_c expected_temp_c",
        [("driving", 35, 24), ("resting", 40, 28.1)],
        telemetry=[
            metered_ping(0, 0, 0, battery_temp_c=22.0, **DRIVING_FIELDS),
            metered_ping(60, 0, 100, battery_temp_c=35.0),
            metered_ping(9_000, 0, 100, battery_temp_c=40.0, **DRIVING_FIELDS),
            metered_ping(9_060, 0, 100, battery_temp_c=43.0),
        ],
    ),
    "weather_coverage": case(
        "hour_start leg_count",
        [(at(hours=1), 0), (at(hours=2), 1)],
        legs=[leg("a", 3_599), leg("b", 7_200)],
        depots=[depot()],
        weather_hours=[weather_observation(0, None)],
    ),
    "fit_consumption_model": case(
        "observation_count empty_kwh_per_km full_load_extra_kwh_per_km load_penalty",
        [(2, 1.2, 0.6, 0.5)],
        telemetry=[
            metered_ping(0, 0, **DRIVING_FIELDS),
            metered_ping(3_600, 50, 60, cargo_weight_kg=13_000, **DRIVING_FIELDS),
            metered_ping(7_200, 90, 120),
        ],
    ),
    "stream_daily_rollup": case(
        "report_date first_ts last_ts cumulative_distance_km",
        [(day(0), at(0), at(86_399), 9), (day(1), at(86_400), at(86_400), 10)],
        telemetry=[
            metered_ping(0, 1),
            metered_ping(86_400, 10),
            metered_ping(86_399, 9, received_at=at(days=30)),
        ],
    ),
    "stream_apply_leg_changes": case(
        "dispatch_id change_seq actual_arrival_at",
        [("a", 2, at(7)), ("b", 3, None)],
        leg_changes=[
            leg_change("a", 2, actual_arrival_at=at(7)),
            leg_change("b", 2, actual_arrival_at=at(7)),
            leg_change("a", 1, received_at=at(days=9)),
            leg_change("b", 3, received_at=at(days=9)),
        ],
    ),
    "stream_customer_otif": case(
        "customer_id leg_count open_count overdue_count settled_count otif_ratio",
        [("C1", 2, 2, 1, 0, None), ("C2", 1, 0, 0, 1, 1)],
        leg_changes=[
            leg_change("due now", customer_id="C1", promised_arrival_at=at(500)),
            leg_change("overdue", customer_id="C1", promised_arrival_at=at(499)),
            leg_change("moved", customer_id="C1", changed_at=at(500)),
            leg_change(
                "moved",
                2,
                customer_id="C2",
                dispatched_at=at(days=-3),
                received_at=at(9),
            )
            | {"actual_arrival_at": at(), "delivered_on_time": True},
        ],
    ),
    "stream_resume_from_archive": case(
        "vehicle_id has_handoff live_count handoff_step_km live_km",
        [("V1", True, 3, -10, 7), ("new", False, 1, None, 0)],
        telemetry=[
            metered_ping(10, 100),
            *(
                metered_ping(seconds, km, **LIVE_FEED_FIELDS)
                for seconds, km in [(9, 500), (11, 90), (12, 97), (13, 95)]
            ),
            metered_ping(0, 5, vehicle_id="new", **LIVE_FEED_FIELDS),
        ],
    ),
    "stream_restore_key_order": case(
        "message_key key_position previous_record_id released_at was_held",
        [
            ("V1", 1, None, at(1), False),
            ("V1", 2, "a", at(50), False),
            ("V1", 3, "b", at(50), True),
            ("V2", 1, None, at(4), False),
        ],
        telemetry=[
            ping(1, event_id="a"),
            ping(2, event_id="b", received_at=at(50)),
            *[ping(3, event_id="c")] * 2,
            ping(4, vehicle_id="V2"),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_values(spark, side_by_side, tmp_path, name):
    def run_job(name):
        (tmp_path / name).mkdir()
        result_df = JOBS[name](
            spark, write_warehouse(tmp_path / name, **CASES[name].tables)
        )
        return values(result_df, *CASES[name].columns.split())

    def approx_if_numeric(value):
        return pytest.approx(value) if type(value) in (int, float) else value

    assert side_by_side(run_job) == [
        tuple(map(approx_if_numeric, row)) for row in CASES[name].expected
    ]
