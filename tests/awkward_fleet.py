"""A small fleet in which every odd case is common. All of it, the corrupted lines too, is made up for the tests.

Values are drawn from short lists that sit on the rules' boundaries, one vehicle sends half of all
messages, and messages arrive in random order.
"""

import random
from datetime import timedelta

from tests.support import (
    at,
    depot,
    leg,
    make_mapping_file_rows,
    make_archive_line_rows,
    ping,
    route,
    to_json,
    vehicle,
    vehicle_day,
)

OEM_FIELD_MAPPINGS = {
    "Alpha": {"soc": "Charge (%)", "speed": "Wheel Speed", "energy": "batt.kwh"},
    "Beta": {"soc": "soc", "speed": "Wheel speed", "energy": "drawn[0]"},
    "Gamma": {"soc": "level", "speed": "speed_kmh", "energy": "cumulative_energy_kwh"},
}

DEPOTS = [
    depot("A"),
    depot("A2", region="Z2"),
    depot("B", latitude=60.5, region="Z2", charger_count=2, max_charger_power_kw=10),
    depot("C", latitude=60.012, charger_count=0, max_charger_power_kw=100),
    depot("D", latitude=-16.5, longitude=179.999, region="Z3"),
]
ROUTES = [
    route("R1", "A", "B", 60),
    route("R2", "A", "B", 40),
    route("R3", "C", "C", 25),
    route("R4", "B", "C", 40),
    route("R5", "A", "C", 80),
    route("R6", "nowhere", "C", 15),
    route("R7", "B", "D", 0),
]
VEHICLES = [
    vehicle(
        "V1",
        battery_chemistry="LFP",
        payload_capacity_kg=24_000,
        purchase_date=at(days=-400, hours=5),
    ),
    vehicle(
        "V2",
        oem="Beta",
        battery_chemistry="lfp",
        payload_capacity_kg=0,
        purchase_date=at(days=90),
    ),
    vehicle(
        "V3",
        oem="Gamma",
        vehicle_type="autonomous_pod",
        deployment_date=at(days=-4000),
        home_depot_id="C",
    ),
    vehicle(
        "V4",
        oem="ALPHA",
        vehicle_type="yard_tractor",
        battery_capacity_kwh=0,
        home_depot_id="gone",
    ),
    vehicle(
        "V5",
        oem="Gamma",
        vehicle_type="autonomous_pod",
        battery_capacity_kwh=80,
        home_depot_id="B",
    ),
    vehicle("silent", home_depot_id="D"),
]

_REPORTING_VEHICLES = [*VEHICLES[:5], vehicle("v1 "), *[VEHICLES[2]] * 4]
_COORDINATES = [
    (60.0, 15.0),
    (60.0, 15.0),
    (60.007, 15.0),
    (60.5, 15.01),
    (0.0, 0.0),
    (0.0, 15.0),
    (-16.5, -179.999),
]
_FAULT_CODES = [
    *["brake_fault"] * 2,
    "low_state_of_charge",
    "over_speed",
    "harsh_braking",
    "WARN_LOW_SOC",
    "Brake_Fault",
]
_MALFORMED_LINES = [
    "",
    " \t",
    "[]",
    "null",
    "17",
    '"text"',
    "<timeout>",
    '{"event_id":"a"}{"event_id":"b"}',
    "{'a':1}",
    "{}",
]


def _generate_telemetry(rng):
    rows = []
    for vehicle_row in _REPORTING_VEHICLES:
        seconds = rng.randrange(-200_000, 0)
        km = rng.randrange(1_000, 9_000) / 10
        kwh = 500.0
        state = {}
        for _ in range(140):
            seconds += rng.choice(
                [0, 0, 1, 5, 10, 11, 60, 120, 121, 899, 900, 960, 961, 3_600, 20_000]
            )
            km = round(km + rng.choice([0, 0, 0.1, 4.9, 25, 50, 120, -30]), 1)
            kwh = round(kwh + rng.choice([0, 0.25, 6.17, 31.3, -4]), 2)
            if not state or rng.random() < 0.3:
                state = {
                    "route_id": rng.choice(
                        [None, None, None, "R1", "R3", "R6", "unlisted"]
                    ),
                    "is_charging": rng.random() < 0.35,
                    "charge_session_id": rng.choice([None, "S1", "S2"]),
                    "ingested_by": rng.choice(
                        [
                            "batch_archive",
                            "event_hub_stream",
                            "event_hub_stream",
                            "depot_wifi",
                        ]
                    ),
                    "driver_id": rng.choice([None, "P1", "P2", "stranger"]),
                    "shipment_id": rng.choice([None, "H1", "H2"]),
                    "customer_id": rng.choice([None, "C1", "c1"]),
                }
            latitude, longitude = rng.choice(_COORDINATES)
            readings = {
                "event_id": f"{rng.getrandbits(64):016x}",
                "vehicle_id": vehicle_row["vehicle_id"],
                "vehicle_type": rng.choice(
                    [vehicle_row["vehicle_type"]] * 19 + ["human_driven"]
                ),
                "oem": rng.choice([vehicle_row["oem"]] * 19 + ["Beta"]),
                "received_at": at(rng.randrange(-86_400, 2 * 86_400)),
                "trigger_type": rng.choice(
                    ["TIMER", "TIMER", "TIMER", "TELL_TALE", None]
                ),
                "latitude": latitude,
                "longitude": longitude,
                "speed_kmh": rng.choice([None, 0.0, 74.5]),
                "soc_pct": rng.choice(
                    [
                        None,
                        0.0,
                        14.9,
                        15.0,
                        19.9,
                        20.0,
                        20.1,
                        22.0,
                        55.5,
                        80.0,
                        80.1,
                        90.0,
                        100.0,
                    ]
                ),
                "state_of_health_pct": rng.choice([None, 0.0, 91.0, 91.0, 91.5]),
                "battery_temp_c": rng.choice([4.9, 5.0, 12.0, 47.9, 55.0]),
                "cargo_weight_kg": rng.choice([None, 0, 9_000, 9_000, 26_000]),
                "charge_power_kw": rng.choice([None, 43.0, 99.9, 100.0]),
                "cumulative_distance_km": rng.choice([km] * 9 + [None]),
                "cumulative_energy_kwh": kwh,
                "alerts": rng.choices(
                    [*_FAULT_CODES, None], k=rng.choice([0, 1, 2, 5])
                ),
                "perception": rng.choice(
                    [None, {}, {"objects_detected": 3, "closest_object_distance_m": km}]
                ),
                "safety": rng.choice(
                    [
                        None,
                        {
                            "system_health": "degraded",
                            "fallback_mode_active": True,
                            "emergency_stop_triggered": True,
                        },
                        {
                            "system_health": "normal",
                            "disengagement_count": 2,
                            "teleoperation_active": True,
                        },
                    ]
                ),
                "safety_confidence_score": rng.choice([None, 0.5, 0.99]),
            }
            rows.append(ping(seconds, **state, **readings))
    parked_vehicles = [("V1", 90.0), ("V2", 5.0), ("V3", None)]
    live_fields = {"received_at": at(), "ingested_by": "event_hub_stream"}
    rows += [
        ping(400_000, vehicle_id=vehicle_id, soc_pct=soc, **live_fields)
        for vehicle_id, soc in parked_vehicles
    ]
    rows += rng.choices(rows, k=100) + [rows[0]] * 300
    return rng.sample(rows, len(rows))


def _leg(rng, leg_number):
    vehicle_row = rng.choice(_REPORTING_VEHICLES)
    seconds = rng.randrange(-120, 60) * 3_600
    promised_offset = rng.choice([None, 3_600, 3_600, 9_000])
    arrival_offset = rng.choice([None, 0, 3_600, 3_601, 30_000])
    return leg(
        f"L{leg_number}",
        seconds,
        vehicle_id=vehicle_row["vehicle_id"],
        vehicle_type=vehicle_row["vehicle_type"],
        shipment_id=rng.choice([None, "H1"]),
        customer_id=rng.choice([None, "C1", "C2", "C3", "C4", "unlisted"]),
        route_id=rng.choice(["R1", "R3", "R4", "R6", "unlisted"]),
        origin_depot_id=rng.choice(["A", "B", "C", "gone"]),
        dest_depot_id=rng.choice(["A", "B", "C", "D", "nowhere"]),
        planned_distance_km=rng.choice([0, 40, 78, 300]),
        promised_arrival_at=(
            None if promised_offset is None else at(seconds + promised_offset)
        ),
        actual_arrival_at=(
            None if arrival_offset is None else at(seconds + arrival_offset)
        ),
        delivered_on_time=rng.choice([None, True, True, False]),
        is_deadhead=rng.random() < 0.2,
    )


def _generate_leg_changes(rng):
    rows = [
        _leg(rng, leg_number)
        | {
            "change_seq": change_seq,
            "change_type": rng.choice(["DISPATCHED", "ARRIVED"]),
            "changed_at": at(rng.randrange(-9, 9) * 10_000),
            "received_at": at(rng.randrange(86_400)),
        }
        for leg_number in range(100, 200)
        for change_seq in rng.sample([2, 9, 10, 11], rng.randint(1, 3))
    ]
    return rows + rng.choices(rows, k=30)


def _generate_vehicle_days(rng):
    rows = [vehicle_day(-9, vehicle_id="once")]
    rows += [
        vehicle_day(-days_ago, vehicle_id="V4", state_of_health_pct=79.1)
        for days_ago in range(7)
    ]
    for vehicle_id in ("V1", "V2", "V3", "v1 "):
        km, sessions, health_pct = 100.0, 5, 83.0
        for day_offset in sorted(rng.sample(range(-60, 1), 45)):
            km = km + rng.choice([0, 250.5, 9_000, -40])
            sessions = sessions + rng.choice([0, 1, 2, -1])
            health_pct = round(health_pct - rng.choice([0, 0.1, 0.2, -0.1]), 1)
            counters = {
                "cumulative_distance_km": km,
                "cumulative_energy_kwh": km * 9,
                "charge_sessions_total": sessions,
                "fast_charge_sessions_total": sessions // 2,
            }
            rows.append(
                vehicle_day(
                    day_offset,
                    vehicle_id=vehicle_id,
                    state_of_health_pct=health_pct,
                    **counters,
                )
            )
    return rows + rng.choices(rows, k=20)


def _generate_weather(rng):
    rows = [
        {
            "region": region,
            "observed_at": at(hours=hour, minutes=rng.choice([0] * 9 + [30])),
            "hour_of_day": hour % 24,
            "weather_condition": rng.choice(["clear", "rain", "snow", "Snow", "fog"]),
            "air_temp_c": rng.choice([None, -3.5]),
            "consumption_factor": rng.choice([1.0, 1.18]),
            "ingested_by": "weather_api",
        }
        for region in ("Z1", "Z2")
        for hour in range(-110, 70)
    ]
    return rows + rng.choices(rows, k=40)


def to_raw_payload(row):
    """Convert a telemetry row to the raw, OEM-specific payload sent by its vehicle."""
    field_mapping = OEM_FIELD_MAPPINGS.get(row["oem"], OEM_FIELD_MAPPINGS["Alpha"])
    payload = {
        name: value
        for name, value in row.items()
        if name not in ("vehicle_id", "ts", "soc_pct", "speed_kmh")
    }
    return payload | {
        "pod_id" if row["vehicle_type"] == "autonomous_pod" else "truck_id": row[
            "vehicle_id"
        ],
        "timestamp": row["ts"],
        field_mapping["soc"]: row["soc_pct"],
        field_mapping["speed"]: row.get("speed_kmh"),
        field_mapping["energy"]: row["cumulative_energy_kwh"] * 2,
    }


def _serialize_with_corruption(rng, record):
    """Serialize a record to a JSON line that is randomly left intact, altered, truncated or replaced by a bad line."""
    target_field = rng.choice(sorted(record))
    json_line = to_json(record)
    quoted_numbers = {
        key: str(value) for key, value in record.items() if type(value) in (int, float)
    }
    legacy_alerts = [
        {"code": "WARN_LOW_SOC", "severity": rng.choice(["low", "medium"])},
        {"severity": "low"},
        "åäö",
    ]
    variants = [
        record | {target_field: rng.choice([None, "", "n/a", "2025-02-30T25:00:00Z"])},
        {key: value for key, value in record.items() if key != target_field},
        record | quoted_numbers | {"extra": {"event_id": "nested"}},
        record | {"alerts": legacy_alerts},
        " " + json_line.replace('Z"', '"') + "\r",
        json_line[: rng.randrange(len(json_line))],
        rng.choice(_MALFORMED_LINES),
    ]
    return to_json(
        rng.choices([record, *variants], weights=[6, 6, 2, 1, 1, 1, 1, 1])[0]
    )


def _generate_lookups(rng):
    def generate_hourly_rows(value_field, **fixed_fields):
        zone_hours = [
            {"price_zone": zone, "hour_of_day": hour}
            for zone in ("Z1", "Z2")
            for hour in [*range(22), 5, 6]
        ]
        return [
            zone_hour | fixed_fields | {value_field: rng.randrange(1, 900) / 100}
            for zone_hour in zone_hours
        ]

    price_field = "price_sek_per_kwh"
    intensity_field = "carbon_intensity_gco2_per_kwh"
    manifest = [
        ("data", "truck_pings.ndjson", "ndjson"),
        ("data", "shipments.ndjson", "ndjson"),
    ] * 2
    manifest += [
        ("other", "shipments.ndjson", "json"),
        ("data", "tariffs.json", "ndjson"),
        ("data", "absent", "ndjson"),
    ]
    manifest += [
        ("mapping", name, "json")
        for name in ("tariffs.json", "sla_tiers.json", "cut [1].json", "void.json")
    ]
    return {
        "manifest.json": [
            dict(zip(("folder", "file", "format"), entry)) for entry in manifest
        ],
        "cut [1].json": '[{"å": 1}',
        "void.json": "",
        "oem_config.json": [
            {
                oem: {
                    "telemetry_fields": field_mapping,
                    "units": {"soc": "%"},
                    "models": ["a", "b"],
                }
                for oem, field_mapping in OEM_FIELD_MAPPINGS.items()
            }
        ],
        "oem_config_legacy.json": {
            "Alpha": {"telemetry_fields": {"soc": "s", "energy_type": "delta"}},
            "Bare": {},
        },
        "customers.json": [
            {
                "customer_id": "C1",
                "sla_otif_target_pct": 99,
                "diesel_baseline_gco2_per_tonkm": 80,
            },
            {
                "customer_id": "C2",
                "sla_otif_target_pct": 50.0,
                "diesel_baseline_gco2_per_tonkm": 95,
            },
            {"customer_id": "C3", "sla_otif_target_pct": 10},
            {"customer_id": "C4"},
            {"customer_id": "C1", "sla_otif_target_pct": 75},
        ],
        "tariffs.json": generate_hourly_rows(price_field, day_type="weekday")
        + generate_hourly_rows(price_field, day_type="weekend"),
        "grid_carbon_intensity.json": generate_hourly_rows(intensity_field),
        "grid_carbon_dated.json": [
            {
                "price_zone": "Z1",
                "datetime_hour": "2025-01-31T14:00:00",
                intensity_field: 20,
            },
            {
                "price_zone": "Z1",
                "datetime_hour": "2025-02-01T14:00:00",
                intensity_field: 31.5,
            },
            {
                "price_zone": "Z1",
                "datetime_hour": "2025-02-01T09:00:00",
                "hour_of_day": 14,
                intensity_field: 5,
            },
            {"price_zone": "Z1", "datetime_hour": "soon", intensity_field: 1},
            {"price_zone": "Z1", "datetime_hour": "2025-02-01T15:00:00"},
            {"datetime_hour": "2025-02-01T15:00:00", intensity_field: 1},
            None,
        ],
        "trucks.json": [
            {"truck_id": "V1", "oem": "Changed"},
            {"truck_id": "N1", "oem": "First", "battery_capacity_kwh": 400},
            {"truck_id": "N1", "oem": "Second", "purchase_date": "2025-01-31T10:00:00"},
            {"truck_id": "N2", "oem": "Listed as a truck"},
            {"truck_id": "", "oem": "Nameless"},
        ],
        "autonomous_pods.json": [
            {"truck_id": "", "pod_id": "N2", "deployment_date": "2025-02-01T00:00:00"}
        ],
        "battery_specs.json": {
            "battery_chemistries": {
                "NMC": {
                    "degradation_rate": 0.0002,
                    "cycle_life": 1500,
                    "max_charge_rate_c": 1.5,
                },
                "LFP": {
                    "degradation_rate": 1.5e-4,
                    "cycle_life": 3000,
                    "max_charge_rate_c": 0.25,
                    "grade": "7",
                },
            }
        },
        "charger_types.json": {
            "charger_types": {
                name: {"power_kw": kw}
                for name, kw in zip("yxmqp", [22, 22, 75, 100, 100])
            }
        },
        "vehicle_types.json": {
            "vehicle_types": {
                "pod": {
                    "data_sources": ["lidar", "imu"],
                    "has_driver": False,
                    "note": None,
                }
            }
        },
        "weather_mapping.json": {
            "weather_conditions": {"clear": {}, "snow": {"rolling_resistance": 1.13}}
        },
        "sla_tiers.json": {
            "sla_tiers": {
                "top": {"otif_target": 99, "penalty_rate": 0.05},
                "mid_b": {"otif_target": 50, "penalty_rate": 0.02},
                "mid_a": {"otif_target": 50, "penalty_rate": 0.01},
            }
        },
    }


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    telemetry = _generate_telemetry(rng)
    vehicle_days = _generate_vehicle_days(rng)
    weather = _generate_weather(rng)
    leg_changes = _generate_leg_changes(rng)
    new_events = [
        row | {"event_id": row["event_id"][::-1]} for row in rng.sample(telemetry, 400)
    ]
    resent_events = [
        row | {"soc_pct": 33.3, "ingested_by": "batch_archive"}
        for row in rng.sample(telemetry, 40)
    ]
    pings = [
        to_raw_payload(row) for row in rng.choices(new_events + resent_events, k=700)
    ]
    rollups = [
        row | {"date": row["report_date"] + timedelta(rng.choice([0, 3]))}
        for row in rng.choices(vehicle_days, k=80)
    ]
    records_by_file = {
        "truck_pings.ndjson": [payload for payload in pings if "truck_id" in payload],
        "pod_pings.ndjson": [payload for payload in pings if "pod_id" in payload]
        + pings[:30],
        "shipments.ndjson": [_leg(rng, rng.randrange(120, 180)) for _ in range(120)],
        "daily_rollup.ndjson": rollups,
        "weather_hourly.ndjson": rng.choices(_generate_weather(rng), k=80),
    }
    # Duplicate pings on the event hub are identical because streaming deduplication may keep any one of them.
    messages_by_event_id = {
        payload["event_id"]: (
            payload["timestamp"],
            _serialize_with_corruption(rng, payload),
        )
        for payload in pings[::2]
    }
    non_ping_records = [
        change | {"message_type": "shipment"} for change in leg_changes[:20]
    ] + rollups[:20]
    hub_messages = rng.choices(list(messages_by_event_id.values()), k=500)
    hub_messages += [
        (at(), None),
        *(
            (at(), _serialize_with_corruption(rng, record))
            for record in [*non_ping_records, to_raw_payload(telemetry[5])]
        ),
    ]
    lines_by_file = {
        name: [_serialize_with_corruption(rng, record) for record in records]
        for name, records in records_by_file.items()
    }
    return {
        "telemetry": telemetry,
        "archive_lines": make_archive_line_rows(lines_by_file),
        "hub_messages": [
            {
                "sequence_number": sequence_number,
                "enqueued_at": event_time
                + timedelta(
                    seconds=rng.choice([-300.5, -300, 0.25, 2, 3_600, 3_600.5])
                ),
                "message_key": rng.choice([None, "V1", "V3"]),
                "body": body,
            }
            for sequence_number, (event_time, body) in enumerate(hub_messages)
        ],
        "legs": [_leg(rng, leg_number) for leg_number in range(150)],
        "leg_changes": leg_changes,
        "vehicle_days": vehicle_days,
        "vehicles": VEHICLES,
        "drivers": [
            {"driver_id": f"P{i}", "home_depot_id": depot_id}
            for i, depot_id in enumerate("AAAB")
        ],
        "depots": DEPOTS,
        "routes": ROUTES,
        "weather_hours": weather,
        "mapping_files": make_mapping_file_rows(_generate_lookups(rng)),
    }
