"""Conversion between OEM-specific JSON dialects and the canonical telemetry schema.

OEMs use the same units but different field names. An alias table
(:meth:`haulwatt.sources.lookups.Lookups.dialects`) gives each OEM's keys for state of charge, speed and energy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions import json
from haulwatt.functions.clock import format_iso_timestamp, period_start, utc_date
from haulwatt.functions.message import ARCHIVE_FEED, POD, ROLLUP_FEED, sensor_defects
from haulwatt.operators.ledger import SHIPMENT_MESSAGE
from haulwatt.operators.messages import IDENTITY_COLUMNS, message_schema
from haulwatt.operators.rows import (
    SHUFFLE_KEY,
    first_per,
    repartition_by_day,
    union_by_name,
)
from haulwatt.sources.records import (
    REASONS_COLUMN,
    filter_accepted,
    field,
    parse_lines,
    clear_accepted_line_text,
    with_fields,
    with_reasons,
    with_record,
)
from haulwatt.sources.schemas import POD_FIELDS, POD_STRUCT_FIELDS, TELEMETRY_SCHEMA

# A ping has every telemetry column except the receipt timestamp.
PING_SCHEMA = {
    name: data_type
    for name, data_type in TELEMETRY_SCHEMA.items()
    if name != "received_at"
}

# Maps each alias table column to the telemetry column it renames.
_ALIASED_COLUMNS = {
    "soc_key": "soc_pct",
    "speed_key": "speed_kmh",
    "energy_key": "cumulative_energy_kwh",
}

# JSON keys that identify a topic message's type and vehicle.
ROUTING_KEYS = ("message_type", "ingested_by", "truck_id", "pod_id", "vehicle_id")


def message_kind(record: Column) -> Column:
    """Classify a parsed topic message as a shipment change, a rollup, telemetry or a dead letter."""
    return (
        F.when(record["message_type"] == SHIPMENT_MESSAGE, "shipment")
        .when(record["ingested_by"] == ROLLUP_FEED, "rollup")
        .when(
            json.first_non_empty(record["truck_id"], record["pod_id"]).isNotNull(),
            "telemetry",
        )
        .otherwise("dead_letter")
    )


def _parse_alert(element: Column) -> Column:
    """Parse an element of ``alerts``: either a plain code or a legacy object with a code and a severity."""
    is_legacy = element.startswith("{")
    code = F.when(is_legacy, json.members(element)["code"]).otherwise(element)
    return F.struct(
        code.alias("code"),
        F.when(is_legacy, json.members(element)["severity"]).alias("severity"),
    )


def _parse_alert_array() -> Column:
    raw_alerts = F.coalesce(
        json.elements(F.nullif(field("alerts"), F.lit("[]"))),
        F.array().cast("array<string>"),
    )
    return F.transform(raw_alerts, _parse_alert)


def _identity_columns() -> dict[str, Column]:
    return {
        "vehicle_id": json.first_non_empty(field("truck_id"), field("pod_id")),
        "ts": json.try_parse_as(field("timestamp"), "timestamp"),
    }


def parse_alerts(lines: DataFrame) -> DataFrame:
    """Extract ``vehicle_id``, ``ts``, ``code`` and ``severity`` for every alert on a valid ping line."""
    parsed = with_record(
        lines, "line_text", "event_id", "truck_id", "pod_id", "timestamp", "alerts"
    )
    pings = with_fields(
        parsed,
        message_schema(),
        IDENTITY_COLUMNS,
        {**_identity_columns(), "alerts": _parse_alert_array()},
    )
    return (
        filter_accepted(pings)
        .select("vehicle_id", "ts", F.inline("alerts"))
        .filter(F.col("code").isNotNull())
    )


def parse_pings(raw: DataFrame, text_column: str, dialects: DataFrame) -> DataFrame:
    """Parse the JSON in ``text_column`` and add the telemetry columns. Supports batch and streaming input.

    ``reasons`` lists a row's rejection reasons. ``oem_energy_kwh`` is the OEM's own energy meter.
    An OEM missing from the alias table gets ``known_oem`` false and a null state of charge, speed and meter.
    """
    aliases = dialects.select(F.col("oem").alias("_maker"), *_ALIASED_COLUMNS)
    parsed = with_record(raw, text_column).join(
        aliases, field("oem") == F.col("_maker"), "left"
    )
    field_exprs = {
        **_identity_columns(),
        "alerts": _parse_alert_array()["code"],
        "soc_pct": json.try_parse_as(field(F.col("soc_key")), "double"),
        "speed_kmh": json.try_parse_as(field(F.col("speed_key")), "double"),
        "oem_energy_kwh": json.try_parse_as(field(F.col("energy_key")), "double"),
        "known_oem": F.col("_maker").isNotNull(),
    }
    return with_fields(parsed, PING_SCHEMA, IDENTITY_COLUMNS, field_exprs).drop(
        *aliases.columns
    )


def parse_ping_bodies(messages: DataFrame, dialects: DataFrame) -> DataFrame:
    """Apply :func:`parse_pings` to topic message bodies, excluding shipment changes and rollups."""
    is_shipment_or_rollup = message_kind(json.parse_record("body", ROUTING_KEYS)).isin(
        "shipment", "rollup"
    )
    return parse_pings(messages, "body", dialects).filter(
        ~(F.col("event_id").isNull() & is_shipment_or_rollup)
    )


def with_defect_reasons(pings: DataFrame) -> DataFrame:
    """Add sensor defects to the ``reasons`` of successfully parsed pings."""
    return with_reasons(pings, sensor_defects())


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by ``event_id``, keeping the earliest. All rejected lines pass through."""
    keyed = clear_accepted_line_text(lines).withColumn(
        "_rejected_line", F.when(F.size(REASONS_COLUMN) > 0, F.col("line_id"))
    )
    return first_per(keyed, ["event_id", "_rejected_line"], ["line_id"]).drop(
        "_rejected_line"
    )


def parse_pod_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding its identity columns, the pod-specific fields and ``reasons``."""
    identity_schema = {"event_id": "string", "pod_id": "string", "ts": "timestamp"}
    return parse_lines(
        lines,
        {**identity_schema, **POD_STRUCT_FIELDS, **POD_FIELDS},
        list(identity_schema),
        keys={"ts": "timestamp"},
    )


def flatten_pod_records(pods: DataFrame) -> DataFrame:
    """Flatten the nested perception, planning and safety structs into top-level columns."""
    return pods.select(
        "event_id",
        "pod_id",
        "ts",
        *(f"{struct_name}.*" for struct_name in POD_STRUCT_FIELDS),
        *POD_FIELDS,
    )


def parse_incoming_pings(
    lines: DataFrame, hub_messages: DataFrame, dialects: DataFrame
) -> DataFrame:
    """Parse the valid pings in archive lines and hub message bodies into telemetry rows tagged with their source.

    Archive lines get the current time as ``received_at``, so that the next incremental load picks them up.
    """
    file_pings = parse_pings(lines, "line_text", dialects)
    hub_pings = parse_pings(hub_messages, "body", dialects)
    return union_ping_sources(
        filter_accepted(file_pings),
        filter_accepted(hub_pings),
        filed_at=F.current_timestamp(),
    )


def union_ping_sources(
    file_pings: DataFrame, hub_pings: DataFrame, filed_at: Column
) -> DataFrame:
    """Union parsed file and hub pings, as in :func:`parse_incoming_pings`. File pings use ``filed_at`` as ``received_at``."""
    pings_by_source = {
        "file": file_pings.select(
            *PING_SCHEMA, "line_id", filed_at.alias("received_at")
        ),
        "hub": hub_pings.select(
            *PING_SCHEMA, "sequence_number", F.col("enqueued_at").alias("received_at")
        ),
    }
    return union_by_name(
        pings.withColumn("loaded_from", F.lit(source))
        for source, pings in pings_by_source.items()
    )


def merge_telemetry(telemetry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored rows with :func:`parse_incoming_pings` output, deduplicating by ``event_id``.

    The vehicle's own archive takes precedence over the live feed. Ties are broken by source (stored,
    then file, then hub) and then by the earliest duplicate. The result includes ``loaded_from`` and
    ``copy_count``, and is partitioned by UTC day.
    """
    combined = union_by_name(
        [
            telemetry.select(*TELEMETRY_SCHEMA, F.lit("stored").alias("loaded_from")),
            incoming,
        ]
    )
    source_priority = F.array_position(
        F.lit(["stored", "file", "hub"]), F.col("loaded_from")
    )
    dedup_order = [
        ~F.col("ingested_by").eqNullSafe(ARCHIVE_FEED),
        source_priority,
        "line_id",
        "sequence_number",
    ]
    repartitioned = repartition_by_day(
        combined, ["event_id"], utc_date("ts"), "vehicle_id"
    )
    merged = first_per(
        repartitioned, [SHUFFLE_KEY, "event_id"], dedup_order, copy_count=F.count("*")
    )
    return merged.select(*TELEMETRY_SCHEMA, "loaded_from", "copy_count")


def _with_maker_keys(messages: DataFrame, dialects: DataFrame) -> DataFrame:
    """Add the three alias columns, falling back to the canonical column name if an alias is missing or reserved."""
    reserved_keys = [*PING_SCHEMA, "timestamp", "truck_id", "pod_id"]
    resolved_keys = {
        key: F.when(~F.col(key).isin(reserved_keys), F.col(key)).otherwise(column)
        for key, column in _ALIASED_COLUMNS.items()
    }
    return messages.join(
        dialects.select("oem", *_ALIASED_COLUMNS), "oem", "left"
    ).withColumns(resolved_keys)


def to_dialect_lines(telemetry: DataFrame, dialects: DataFrame) -> DataFrame:
    """Serialise each distinct message in its OEM's dialect, returning ``vehicle_type`` and ``line_text``."""
    messages = _with_maker_keys(telemetry.select(*PING_SCHEMA).distinct(), dialects)
    passthrough_columns = [
        name
        for name in PING_SCHEMA
        if name not in ("vehicle_id", "ts", "soc_pct", "speed_kmh")
    ]
    id_key = F.when(F.col("vehicle_type") == POD, "pod_id").otherwise("truck_id")
    readings = F.create_map(
        *(name for alias in _ALIASED_COLUMNS.items() for name in alias)
    )
    json_parts = {
        "sender": F.to_json(F.create_map(id_key, "vehicle_id")),
        "common": json.encode(
            format_iso_timestamp(period_start("ts", 1)).alias("timestamp"),
            *passthrough_columns,
        ),
        "readings": F.to_json(
            F.map_filter(readings, lambda key, _: ~key.isin(passthrough_columns))
        ),
    }
    return messages.withColumns(json_parts).select(
        "vehicle_type", json.merge_objects(*json_parts).alias("line_text")
    )


def describe_dialect_lines(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Parse each exported line and return the dialect keys and values that a consumer would read."""
    parsed = with_record(lines.select("line_text"), "line_text").withColumn(
        "oem", field("oem")
    )
    return _with_maker_keys(parsed, dialects).select(
        field("event_id").alias("event_id"),
        field("vehicle_type").alias("vehicle_type"),
        F.when(field("pod_id").isNotNull(), "pod_id")
        .otherwise("truck_id")
        .alias("id_key"),
        *_ALIASED_COLUMNS,
        field("timestamp").alias("timestamp_text"),
        *(
            field(F.col(key)).try_cast("double").alias(key.replace("_key", "_value"))
            for key in _ALIASED_COLUMNS
        ),
        "line_text",
    )
