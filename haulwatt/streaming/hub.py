"""Route live topic messages by kind and ingest pings into the bronze and silver layers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulwatt.functions import json
from haulwatt.functions.clock import utc_date
from haulwatt.functions.columns import is_true, true_condition_names
from haulwatt.functions.message import operating_state, timeliness_flags
from haulwatt.operators.dialects import (
    PING_SCHEMA,
    ROUTING_KEYS,
    message_kind,
    parse_ping_bodies,
    with_defect_reasons,
)
from haulwatt.operators.ledger import SHIPMENT_MESSAGE
from haulwatt.operators.rows import first_per
from haulwatt.sources.keyed import KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.records import (
    REASONS_COLUMN,
    RECORD_COLUMN,
    filter_accepted,
    field,
    with_fields,
    with_record,
)
from haulwatt.sources.schemas import (
    HUB_MESSAGE_SCHEMA,
    LEG_CHANGE_SCHEMA,
    VEHICLE_SCHEMA,
    to_ddl,
)
from haulwatt.sources.tables import DailyLog, collect_distinct_days
from haulwatt.sources.topic import filter_enqueued_since
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import materialize, resolve_output_folder
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import (
    foreach_batch_with_id,
    stream_committed_files,
    read_committed_files,
    run_available_now,
    build_parquet_writer,
)

_VEHICLE_LOOKUP_SCHEMA = {
    name: VEHICLE_SCHEMA[name] for name in ("home_depot_id", "battery_capacity_kwh")
}
_READING_COLUMNS = (
    "soc_pct",
    "speed_kmh",
    "cumulative_energy_kwh",
    "cumulative_distance_km",
)
_SILVER_SCHEMA = {
    **{
        name: data_type
        for name, data_type in HUB_MESSAGE_SCHEMA.items()
        if name != "body"
    },
    **PING_SCHEMA,
    "oem_energy_kwh": "double",
    "known_oem": "boolean",
    "operating_state": "string",
    **_VEHICLE_LOOKUP_SCHEMA,
}


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``kind``, the ``vehicle_id`` from its body, and whether that ID matches the message key."""
    vehicle_id = json.first_non_empty(
        field("truck_id"), field("pod_id"), field("vehicle_id")
    )
    return with_record(messages, "body", *ROUTING_KEYS).select(
        *messages.columns,
        vehicle_id.alias("vehicle_id"),
        is_true(vehicle_id == F.col("message_key")).alias("key_matches"),
        message_kind(F.col(RECORD_COLUMN)).alias("kind"),
    )


def decode_leg_changes(messages: DataFrame) -> DataFrame:
    """Parse valid shipment messages into ``leg_changes`` rows, keeping their ``sequence_number``."""
    parsed = with_record(messages, "body", "message_type", *LEG_CHANGE_SCHEMA)
    changes = parsed.filter(field("message_type") == SHIPMENT_MESSAGE)
    required = ["dispatch_id", "change_seq", "vehicle_id", "dispatched_at"]
    typed = with_fields(
        changes,
        LEG_CHANGE_SCHEMA,
        required,
        sources={"received_at": F.col("enqueued_at")},
    )
    return filter_accepted(typed).select(*LEG_CHANGE_SCHEMA, "sequence_number")


def routing_writer(messages: DataFrame, folder: Location) -> DataStreamWriter:
    """Build a writer that routes each message to ``routed/kind=...`` with its body unchanged."""
    return build_parquet_writer(classify_messages(messages), folder, "routed", "kind")


def stream_route_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Split the live topic into telemetry, shipment changes, daily rollups and dead letters.

    Reading starts at the enqueue time ``since``, or at the earliest message by default.
    """
    folder = resolve_output_folder(spark, out_dir)
    messages = filter_enqueued_since(Warehouse(spark, data_dir)["hub_messages"], since)
    replay = Replay(messages, "enqueued_at", folder / "replay", rows_per_batch)
    replay.play(partial(routing_writer, folder=folder), max_batches=max_batches)
    routed = read_committed_files(folder, "routed", classify_messages(messages).schema)
    return routed.select(
        "sequence_number", "enqueued_at", "kind", "vehicle_id", "key_matches"
    )


def validate_pings(messages: DataFrame, dialects: DataFrame) -> DataFrame:
    """Parse pings and list any parsing, data quality or timeliness failures in ``reasons``."""
    validated = with_defect_reasons(parse_ping_bodies(messages, dialects))
    return validated.withColumn(
        REASONS_COLUMN,
        F.concat(REASONS_COLUMN, true_condition_names(timeliness_flags("enqueued_at"))),
    )


def enrich_and_classify_pings(
    messages: DataFrame, dialects: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Parse pings, add operating state and vehicle data, and set ``shelf`` to clean, late or quarantine.

    A ping is classified as late only if it passes every other check, so a batch job can still use it. Malformed,
    invalid or future-dated pings are quarantined. Late and quarantined pings keep their body and ``reasons``.
    Timeliness is checked against each message's own enqueue time, so one device's clock skew cannot affect others.
    """
    is_clean = F.size(REASONS_COLUMN) == 0
    status = (
        F.when(is_clean, "clean")
        .when(F.col(REASONS_COLUMN) == F.lit(["late"]), "late")
        .otherwise("quarantine")
    )
    return (
        validate_pings(messages, dialects)
        .withColumns(
            {
                "operating_state": operating_state(),
                "body": F.when(~is_clean, F.col("body")),
            }
        )
        .join(
            vehicles.select("vehicle_id", *_VEHICLE_LOOKUP_SCHEMA), "vehicle_id", "left"
        )
        .withColumn("shelf", status)
    )


def bronze_writer(messages: DataFrame, folder: Location) -> DataStreamWriter:
    """Build a writer that appends every raw message to ``bronze``."""
    return build_parquet_writer(
        messages.withColumn("day", utc_date("enqueued_at")), folder, "bronze", "day"
    )


def screening_writer(
    messages: DataFrame, dialects: DataFrame, vehicles: DataFrame, folder: Location
) -> DataStreamWriter:
    """Build a writer that appends classified pings to ``screened``, partitioned by ``shelf``."""
    return build_parquet_writer(
        enrich_and_classify_pings(messages, dialects, vehicles),
        folder,
        "screened",
        "shelf",
    )


def open_silver_table(folder: Location) -> DailyLog:
    """Return the table of clean pings, partitioned by UTC event date."""
    return DailyLog(folder / "silver", utc_date("ts"), _SILVER_SCHEMA)


def silver_ids(folder: Location) -> KeyedTable:
    """Return the index mapping each ``event_id`` in ``silver`` to its ``batch_number``, backfilling it if missing."""
    index = KeyedTable(folder / "silver_ids", ["event_id"])
    if not index.exists():
        existing_ids = (
            open_silver_table(folder).read_days().select("event_id").distinct()
        )
        index.replace(existing_ids.withColumn("batch_number", F.lit(-1).cast("long")))
    return index


def build_silver_writer(folder: Location) -> DataStreamWriter:
    """Build a writer that deduplicates the clean partition of ``screened`` into ``silver``.

    Event IDs are checked against a full-history index, so duplicates are detected regardless of arrival or event
    time. Each batch indexes its IDs before appending. A batch that finds its own IDs in the index is a retry, and
    appends only the rows missing from the corresponding date partitions of ``silver``.
    """
    silver = open_silver_table(folder)
    index = silver_ids(folder)

    def append_new_pings(batch: DataFrame, batch_id: int) -> None:
        deduplicated = first_per(batch, ["event_id"], ["sequence_number"]).join(
            index.lookup(batch), "event_id", "left"
        )
        is_new = F.col("batch_number").isNull()
        to_append = materialize(
            deduplicated.filter(is_new | (F.col("batch_number") == batch_id))
        )
        if not index.put(
            to_append.filter(is_new).withColumn(
                "batch_number", F.lit(batch_id).cast("long")
            )
        ):
            days = (
                []
                if to_append.isEmpty()
                else collect_distinct_days(batch.select(silver.day))
            )
            to_append = to_append.join(silver.read_days(days), "event_id", "left_anti")
        silver.append(to_append.select(*_SILVER_SCHEMA))

    screened = stream_committed_files(
        folder, "screened", to_ddl({**_SILVER_SCHEMA, "shelf": "string"})
    )
    return foreach_batch_with_id(
        screened.filter(F.col("shelf") == "clean").drop("shelf"),
        folder,
        "silver",
        append_new_pings,
    )


def stream_live_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Ingest the live topic as typed, deduplicated pings, storing late and invalid ones separately."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    lookups = {
        "dialects": warehouse.lookups.dialects(),
        "vehicles": warehouse["vehicles"],
    }
    writers = partial(bronze_writer, folder=folder), partial(
        screening_writer, folder=folder, **lookups
    )
    replay = Replay(
        warehouse["hub_messages"], "enqueued_at", folder / "replay", rows_per_batch
    )
    replay.play(*writers, max_batches=max_batches)
    run_available_now(build_silver_writer(folder))
    columns = (
        "event_id",
        "vehicle_id",
        "oem",
        "ts",
        *_READING_COLUMNS,
        "operating_state",
        *_VEHICLE_LOOKUP_SCHEMA,
    )
    return open_silver_table(folder).read_days().select(*columns)
