"""Per-vehicle streaming state: daily snapshots, running totals, and the archive-to-live handoff."""

from __future__ import annotations

from functools import partial
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulwatt.functions import json
from haulwatt.functions.columns import is_true
from haulwatt.functions.message import ARCHIVE_FEED, DRIVING_COLUMNS, LIVE_FEED
from haulwatt.operators.alerts import low_charge_signal
from haulwatt.operators.history import (
    END_OF_DAY_COLUMNS,
    VEHICLE_DAY_KEY,
    rollup_candidates,
)
from haulwatt.operators.messages import (
    COUNTER_COLUMNS,
    MESSAGE_ORDER,
    last_messages,
    message_schema,
    select_message_columns,
)
from haulwatt.operators.rows import last_per
from haulwatt.operators.timeline import MILESTONE_KM, odometer_tenths
from haulwatt.sources.paths import Location
from haulwatt.sources.records import from_json_lines, to_json_lines
from haulwatt.sources.tables import DailyTable, Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import resolve_output_folder
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch
from haulwatt.streaming.stretches import (
    LiveProgressAggregator,
    RunningStateAggregator,
    StateAggregator,
)
from haulwatt.streaming.tracking import VehicleStateTracker, get_state_field

_ODOMETER_COLUMN = "cumulative_distance_km"


def daily_rollup_writer(telemetry: DataFrame, folder: Location) -> DataStreamWriter:
    """Return a stream writer that upserts end-of-day snapshots into the ``daily_rollup`` table.

    A snapshot is the latest message per vehicle and day, so each micro-batch can be merged with the stored
    row. No watermark is needed, and a message that arrives weeks late still updates its day.
    """
    columns = (
        *VEHICLE_DAY_KEY,
        *MESSAGE_ORDER,
        *END_OF_DAY_COLUMNS,
        F.col("ts").alias("first_ts"),
    )
    candidates_df = rollup_candidates(telemetry).select(*columns)
    rollup_table = DailyTable(folder / "daily_rollup", F.col("report_date"))
    rollup_table.create_if_missing(candidates_df.schema)

    def get_daily_snapshots(df: DataFrame) -> DataFrame:
        return last_per(df, VEHICLE_DAY_KEY, MESSAGE_ORDER, first_ts=F.min("first_ts"))

    return foreach_batch(
        candidates_df,
        folder,
        "daily_rollup",
        lambda batch_df: rollup_table.upsert(batch_df, get_daily_snapshots),
    )


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Compute each vehicle's end-of-day snapshots from the stream, including the current partial day."""
    folder = resolve_output_folder(spark, out_dir)
    reading_columns = (
        "soc_pct",
        "state_of_health_pct",
        "cumulative_energy_kwh",
        _ODOMETER_COLUMN,
    )
    telemetry_df = select_message_columns(
        Warehouse(spark, data_dir)["telemetry"], *reading_columns, "received_at"
    )
    replay = Replay(telemetry_df, "received_at", folder / "replay", rows_per_batch)
    replay.play(partial(daily_rollup_writer, folder=folder), max_batches=max_batches)
    rollup_df = Table(folder / "daily_rollup").read()
    return rollup_df.select(
        *VEHICLE_DAY_KEY, "first_ts", F.col("ts").alias("last_ts"), *END_OF_DAY_COLUMNS
    )


class RunningState(VehicleStateTracker):
    """Tracks distance, energy, counter regressions, the low-charge indicator and distance milestones."""

    name = "vehicle_state"
    log_schema = message_schema(
        *COUNTER_COLUMNS, *DRIVING_COLUMNS, "state_of_health_pct", "soc_pct"
    )

    def tally(self, schema: pa.Schema) -> StateAggregator:
        return RunningStateAggregator(schema, milestone_tenths=10 * MILESTONE_KM)

    def readings(self) -> list[Column | str]:
        derived_columns = low_charge_signal().alias("light"), odometer_tenths().alias(
            "odometer"
        )
        return [*COUNTER_COLUMNS, "state_of_health_pct", *derived_columns]

    def columns(self, totals: dict[str, Column]) -> list[Column]:
        return [
            totals["message_count"].cast("long").alias("message_count"),
            F.timestamp_micros(get_state_field("last.at", "long")).alias("last_ts"),
            totals["distance_km"].alias("distance_km"),
            totals["energy_kwh"].alias("energy_kwh"),
            totals["regression_count"].cast("long").alias("regression_count"),
            is_true(
                F.get(get_state_field("marks.light", "array<string>"), 2) == "true"
            ).alias("low_charge_on"),
            totals["milestone_count"].cast("long").alias("milestone_count"),
        ]


def vehicle_state_writer(telemetry: DataFrame, folder: Location) -> DataStreamWriter:
    """Return a stream writer that maintains the ``vehicle_state`` table."""
    return RunningState(folder).writer(telemetry)


def stream_vehicle_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Track each vehicle's distance, energy, counter regressions, low-charge indicator and milestones on the stream."""
    folder = resolve_output_folder(spark, out_dir)
    telemetry_df = Warehouse(spark, data_dir)["telemetry"].select(
        *RunningState.log_schema, "received_at"
    )
    replay = Replay(telemetry_df, "received_at", folder / "replay", rows_per_batch)
    replay.play(partial(vehicle_state_writer, folder=folder), max_batches=max_batches)
    return RunningState(folder).read()


class LiveProgress(VehicleStateTracker):
    """Tracks each vehicle's message count, latest readings and distance driven since its handoff."""

    name = "live_state"
    log_schema = message_schema("soc_pct", _ODOMETER_COLUMN)

    def tally(self, schema: pa.Schema) -> StateAggregator:
        return LiveProgressAggregator(schema)

    def readings(self) -> list[Column | str]:
        return ["soc_pct", _ODOMETER_COLUMN, F.lit(False).alias("is_handoff")]

    def columns(self, totals: dict[str, Column]) -> list[Column]:
        has_handoff = get_state_field("first.is_handoff", "boolean")
        has_handoff_step = (
            has_handoff
            & (totals["message_count"] > 0)
            & get_state_field(f"first.{_ODOMETER_COLUMN}", "double").isNotNull()
        )
        return [
            has_handoff.alias("has_handoff"),
            totals["message_count"].cast("long").alias("live_count"),
            F.timestamp_micros(get_state_field("last.at", "long")).alias("last_ts"),
            *(
                get_state_field(f"last.{name}", "double").alias(name)
                for name in ("soc_pct", _ODOMETER_COLUMN)
            ),
            F.when(has_handoff_step, totals["handoff_step_km"]).alias(
                "handoff_step_km"
            ),
            totals["live_km"].alias("live_km"),
        ]


def resumed_state_writer(
    live: DataFrame, snapshot: DataFrame, folder: Location
) -> DataStreamWriter:
    """Return a stream writer that maintains the ``live_state`` table, with initial state from ``snapshot``.

    ``snapshot`` holds each vehicle's latest archived message. It is saved on the first run and initializes a vehicle's
    state when its first live message arrives. Live messages at or before a vehicle's handoff are already in the
    archive and are skipped.
    """
    seed_table = Table(folder / "live_state_seeds")
    if not seed_table.exists():
        reading_columns = (
            "event_id",
            "soc_pct",
            _ODOMETER_COLUMN,
            F.lit(True).alias("is_handoff"),
        )
        message = F.struct(F.unix_micros("ts").alias("at"), *reading_columns)
        initial_state = json.encode(
            message.alias("first"), message.alias("last")
        ).alias("start")
        seed_table.publish(
            snapshot.select(
                "vehicle_id", F.struct(*MESSAGE_ORDER).alias("handoff"), initial_state
            )
        )
    handoffs_df = seed_table.read().drop("start")
    initial_state_df = seed_table.read().drop("handoff")
    is_after_handoff = F.col("handoff").isNull() | (
        F.struct(*MESSAGE_ORDER) > F.col("handoff")
    )
    new_messages_df = (
        live.filter(F.col(_ODOMETER_COLUMN).isNotNull())
        .join(handoffs_df, "vehicle_id", "left")
        .filter(is_after_handoff)
    )
    return LiveProgress(folder, initial_state_df).writer(new_messages_df)


def stream_resume_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    handoff_dir: str | None = None,
) -> DataFrame:
    """Initialize live per-vehicle state from the archive's handoff snapshot and recover it after a restart.

    ``handoff_dir`` points to a snapshot such as the ``handoff`` table written by ``rebuild_history``. If omitted, each
    vehicle's latest archived message with an odometer reading is written to ``archive_handoff`` and used instead.
    The stream is stopped after its first micro-batch and restarted from its checkpoint to rehearse the cutover.
    A new snapshot version changes which live messages are included, so the stream is then reprocessed from it.
    """
    folder = resolve_output_folder(spark, out_dir)
    telemetry_df = Warehouse(spark, data_dir)["telemetry"].filter(
        F.col(_ODOMETER_COLUMN).isNotNull()
    )
    handoff_table = Table(
        Location(spark, handoff_dir) if handoff_dir else folder / "archive_handoff"
    )
    if not handoff_dir:
        archive_df = telemetry_df.filter(F.col("ingested_by") == ARCHIVE_FEED)
        snapshot_json_df = to_json_lines(
            last_messages(archive_df, "soc_pct", _ODOMETER_COLUMN)
        )
        if not (
            handoff_table.exists()
            and snapshot_json_df.subtract(handoff_table.read()).isEmpty()
        ):
            handoff_table.publish(snapshot_json_df, file_format="text")
    snapshot_df = from_json_lines(
        handoff_table.read(), message_schema("soc_pct", _ODOMETER_COLUMN)
    )
    live_df = telemetry_df.filter(F.col("ingested_by") == LIVE_FEED).select(
        *LiveProgress.log_schema, "received_at"
    )
    cutover_folder = (
        folder / f"since_handoff_{crc32(str(handoff_table.folders()).encode()):08x}"
    )
    replay = Replay(live_df, "received_at", cutover_folder / "replay", rows_per_batch)
    for max_batches in (1, None):
        replay.play(
            partial(resumed_state_writer, snapshot=snapshot_df, folder=cutover_folder),
            max_batches=max_batches,
        )
    return Table(folder / "live_state").publish(LiveProgress(cutover_folder).read())
