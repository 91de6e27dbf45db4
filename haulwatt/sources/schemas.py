"""Explicit schemas, so no job has to scan its input for schema inference.

A schema maps column names to SQL type names, or to a nested schema for struct columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

Schema = Mapping[str, Union[str, "Schema"]]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    types = (
        data_type if isinstance(data_type, str) else f"struct<{to_ddl(data_type)}>"
        for data_type in schema.values()
    )
    return ", ".join(f"{name} {data_type}" for name, data_type in zip(schema, types))


POD_STRUCT_FIELDS = {
    "perception": {"objects_detected": "int", "closest_object_distance_m": "double"},
    "path_planning": {
        "planned_steering_angle_deg": "double",
        "planned_acceleration_ms2": "double",
    },
    "safety": {
        "system_health": "string",
        "fallback_mode_active": "boolean",
        "emergency_stop_triggered": "boolean",
        "disengagement_count": "int",
        "teleoperation_active": "boolean",
    },
}

POD_FIELDS = {
    "mission_status": "string",
    "remote_monitor_id": "string",
    "safety_confidence_score": "double",
}

TELEMETRY_SCHEMA = {
    "event_id": "string",
    "vehicle_id": "string",
    "vehicle_type": "string",
    "oem": "string",
    "ts": "timestamp",
    "received_at": "timestamp",
    "trigger_type": "string",
    "ingested_by": "string",
    "latitude": "double",
    "longitude": "double",
    "speed_kmh": "double",
    "soc_pct": "double",
    "state_of_health_pct": "double",
    "battery_temp_c": "double",
    "ambient_temp_c": "double",
    "cargo_weight_kg": "int",
    "is_charging": "boolean",
    "charge_power_kw": "double",
    "charge_session_id": "string",
    "cumulative_energy_kwh": "double",
    "cumulative_distance_km": "double",
    "route_id": "string",
    "shipment_id": "string",
    "customer_id": "string",
    "driver_id": "string",
    "alerts": "array<string>",
    **POD_STRUCT_FIELDS,
    **POD_FIELDS,
}

LEG_SCHEMA = {
    "dispatch_id": "string",
    "shipment_id": "string",
    "customer_id": "string",
    "vehicle_id": "string",
    "vehicle_type": "string",
    "route_id": "string",
    "origin_depot_id": "string",
    "dest_depot_id": "string",
    "planned_distance_km": "int",
    "cargo_weight_kg": "int",
    "dispatched_at": "timestamp",
    "promised_arrival_at": "timestamp",
    "actual_arrival_at": "timestamp",
    "delivered_on_time": "boolean",
    "is_deadhead": "boolean",
}

LEG_CHANGE_SCHEMA = {
    "change_seq": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    **LEG_SCHEMA,
}

VEHICLE_DAY_SCHEMA = {
    "vehicle_id": "string",
    "report_date": "date",
    "ingested_by": "string",
    "end_of_day_soc_pct": "double",
    "state_of_health_pct": "double",
    "cumulative_energy_kwh": "double",
    "cumulative_distance_km": "double",
    "charge_sessions_total": "bigint",
    "fast_charge_sessions_total": "bigint",
}

VEHICLE_SCHEMA = {
    "vehicle_id": "string",
    "vehicle_type": "string",
    "oem": "string",
    "model": "string",
    "vin": "string",
    "battery_capacity_kwh": "int",
    "purchase_date": "timestamp",
    "deployment_date": "timestamp",
    "home_depot_id": "string",
    "initial_state_of_health_pct": "double",
    "battery_chemistry": "string",
    "payload_capacity_kg": "int",
    "sensor_suite": "array<string>",
    "max_range_km": "int",
}

DRIVER_SCHEMA = {
    "driver_id": "string",
    "driver_name": "string",
    "home_depot_id": "string",
    "license_class": "string",
    "hire_date": "timestamp",
}

DEPOT_SCHEMA = {
    "depot_id": "string",
    "depot_name": "string",
    "latitude": "double",
    "longitude": "double",
    "region": "string",
    "charger_count": "int",
    "max_charger_power_kw": "int",
}

ROUTE_SCHEMA = {
    "route_id": "string",
    "route_name": "string",
    "origin": "string",
    "dest": "string",
    "distance_km": "int",
    "elevation_gain_m": "int",
}

WEATHER_HOUR_SCHEMA = {
    "region": "string",
    "observed_at": "timestamp",
    "hour_of_day": "int",
    "weather_condition": "string",
    "air_temp_c": "double",
    "wind_speed_ms": "double",
    "precipitation_mm": "double",
    "consumption_factor": "double",
    "ingested_by": "string",
}

ARCHIVE_LINE_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_text": "string",
}
MAPPING_FILE_SCHEMA = {"file_name": "string", "file_text": "string"}
HUB_MESSAGE_SCHEMA = {
    "sequence_number": "bigint",
    "enqueued_at": "timestamp",
    "message_key": "string",
    "body": "string",
}

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "hub_messages": HUB_MESSAGE_SCHEMA,
    "legs": LEG_SCHEMA,
    "leg_changes": LEG_CHANGE_SCHEMA,
    "vehicle_days": VEHICLE_DAY_SCHEMA,
    "vehicles": VEHICLE_SCHEMA,
    "drivers": DRIVER_SCHEMA,
    "depots": DEPOT_SCHEMA,
    "routes": ROUTE_SCHEMA,
    "weather_hours": WEATHER_HOUR_SCHEMA,
    "mapping_files": MAPPING_FILE_SCHEMA,
}

# Columns that jobs expect to be non-null in every stored row, in addition to those required by validation.
NON_NULL_COLUMNS = {
    "telemetry": (
        *("vehicle_type", "oem", "ingested_by", "latitude", "longitude"),
        *("battery_temp_c", "is_charging", "cumulative_energy_kwh"),
    ),
    "legs": (
        *("vehicle_type", "route_id", "origin_depot_id", "dest_depot_id"),
        *("planned_distance_km", "cargo_weight_kg", "is_deadhead"),
    ),
    "vehicle_days": tuple(VEHICLE_DAY_SCHEMA),
}
