"""The live fleet board: each vehicle's latest position and current leg, bootstrapped from the archive."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulwatt.operators.messages import MESSAGE_ORDER, message_schema
from haulwatt.operators.rows import first_per, last_per, union_by_name
from haulwatt.plans.exports import rebuild_history
from haulwatt.sources.keyed import Changes, KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.records import filter_accepted, from_json_lines
from haulwatt.sources.schemas import LEG_SCHEMA, Schema, to_ddl
from haulwatt.sources.tables import Table, TableGroup
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from haulwatt.streaming.hub import validate_pings, decode_leg_changes
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch

_log = logging.getLogger(__name__)

_POSITION_COLUMNS = ("latitude", "longitude", "soc_pct")
_LEG_DISPLAY_COLUMNS = ("dest_depot_id", "promised_arrival_at", "actual_arrival_at")
_BOARD_LEG_SCHEMA = {
    name: LEG_SCHEMA[name]
    for name in ("dispatched_at", "dispatch_id", "vehicle_id", *_LEG_DISPLAY_COLUMNS)
}


def _read_archived_table(archive: Location, name: str, schema: Schema) -> DataFrame:
    table = Table(archive / name)
    if table.exists():
        return from_json_lines(table.read(), schema)
    _log.warning(
        "the archive in %s has no %s, so the board starts without it",
        archive.path,
        name,
    )
    return archive.spark.read.schema(to_ddl(schema)).parquet()


def _resolve_current_leg() -> Column:
    """Return a leg's latest change, or its archived version if there is no change or it would reopen a closed leg."""
    updated_leg = F.col("change.leg")
    is_stale = (
        F.col("archived.actual_arrival_at").isNotNull()
        & updated_leg["actual_arrival_at"].isNull()
    )
    return F.when(updated_leg.isNull() | is_stale, F.col("archived")).otherwise(
        updated_leg
    )


def _aggregate_by_leg(images: DataFrame) -> DataFrame:
    return images.groupBy("dispatch_id").agg(
        *(F.max(name).alias(name) for name in ("archived", "change"))
    )


def _pings_to_entries(pings: DataFrame) -> DataFrame:
    return pings.select(
        "vehicle_id",
        F.struct(*MESSAGE_ORDER, *_POSITION_COLUMNS).alias("last"),
        F.lit(0).alias("closed"),
    )


def _legs_to_entries(legs: DataFrame) -> DataFrame:
    was_open = (
        F.col("archived").isNotNull() & F.col("archived.actual_arrival_at").isNull()
    )
    has_closed = (
        (was_open & _resolve_current_leg()["actual_arrival_at"].isNotNull())
        .cast("int")
        .alias("closed")
    )
    return legs.select(
        _resolve_current_leg()["vehicle_id"].alias("vehicle_id"),
        _resolve_current_leg().alias("last"),
        has_closed,
    )


def _aggregate_by_vehicle(entries: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name)
        for name in entries.columns
        if name not in ("vehicle_id", "closed")
    )
    return entries.groupBy("vehicle_id").agg(
        *max_exprs, F.sum("closed").alias("closed")
    )


class _LatestPerVehicle:
    """A keyed table of pings or legs, with a per-vehicle summary of the latest row (``last``) and ``closed`` count."""

    def __init__(
        self,
        folder: Location,
        name: str,
        order: Sequence[str],
        entries: Callable[[DataFrame], DataFrame],
    ):
        self.rows = KeyedTable(folder / f"board_{name}", order[-1:])
        self.shown = Table(folder / f"board_last_{name}")
        self._order, self._entries = order, entries

    def replace(self, df: DataFrame) -> None:
        self.rows.replace(materialize(df))
        self.shown.publish(_aggregate_by_vehicle(self._entries(self.rows.read())))

    def follow(self, changes: Changes) -> None:
        """Update the summary incrementally, with a full scan only if a vehicle's latest row is retracted or backdated."""
        retractions = (
            self._entries(changes.before)
            .withColumn("closed", -F.col("closed"))
            .withColumnRenamed("last", "gone")
        )
        entries = [
            self.shown.read().withColumnRenamed("last", "was"),
            retractions,
            self._entries(changes.after),
        ]
        previous_key, retracted_key, new_key = (
            F.struct(*(F.col(column)[name] for name in self._order))
            for column in ("was", "gone", "last")
        )
        is_replaced = F.col("gone").isNotNull() & (retracted_key == previous_key)
        retained_row = F.when(~is_replaced, F.col("was"))
        needs_rescan = is_replaced & (F.col("last").isNull() | (new_key < previous_key))
        columns = (
            "vehicle_id",
            F.greatest(retained_row, "last").alias("last"),
            "closed",
            needs_rescan.alias("is_lost"),
        )
        summary = materialize(
            _aggregate_by_vehicle(union_by_name(entries)).select(*columns)
        )
        if not (vehicles_to_rescan := summary.filter("is_lost")).isEmpty():
            recomputed = _aggregate_by_vehicle(
                self._entries(self.rows.read()).join(
                    vehicles_to_rescan, "vehicle_id", "left_semi"
                )
            )
            summary = union_by_name([summary.filter("NOT is_lost"), recomputed])
        self.shown.publish(summary.drop("is_lost"))


class FleetBoard:
    """Maintains the ``fleet_board`` table and its underlying ping and leg tables.

    A late duplicate with a lower sequence number can retract a row on the board, so one narrow row is stored for
    every ping and leg. Each batch looks up only its own keys and incrementally updates each vehicle's latest ping
    and leg. A rewritten archive replaces the previous one, while data ingested from the topic is preserved.
    """

    def __init__(self, folder: Location, archive: Location, dialects: DataFrame):
        self.table = Table(folder / "fleet_board")
        self._folder = folder
        self._dialects = dialects
        self._handoff = Table(folder / "board_handoff")
        self._pings = _LatestPerVehicle(
            folder, "pings", MESSAGE_ORDER, _pings_to_entries
        )
        self._legs = _LatestPerVehicle(
            folder, "legs", ("dispatched_at", "dispatch_id"), _legs_to_entries
        )
        tables = self._pings.rows, self._pings.shown, self._legs.rows, self._legs.shown
        self._together = TableGroup(folder / "board_tables", *tables)
        archive_tables = (Table(archive / name) for name in ("handoff", "shipments"))
        archive_version = str([table.folders() for table in archive_tables])
        version_table = Table(folder / "board_origin")
        if (
            not version_table.exists()
            or version_table.read().first().edition != archive_version
        ):
            with self._together.change():
                self._start_from(archive)
            self._publish()
            version_table.publish(
                folder.spark.range(1, numPartitions=1).select(
                    F.lit(archive_version).alias("edition")
                )
            )

    def _start_from(self, archive: Location) -> None:
        handoff = self._handoff.publish(
            _read_archived_table(archive, "handoff", message_schema(*_POSITION_COLUMNS))
        )
        self._pings.rows.create_if_missing(
            handoff.withColumn("sequence_number", F.lit(None).cast("long")).schema
        )
        self._pings.shown.create_if_missing(
            _aggregate_by_vehicle(_pings_to_entries(handoff)).schema
        )
        null_change = F.lit(None).cast(
            f"struct<change_seq bigint, preference bigint, leg struct<{to_ddl(_BOARD_LEG_SCHEMA)}>>"
        )
        shipments = _read_archived_table(archive, "shipments", _BOARD_LEG_SCHEMA)
        legs = shipments.select(
            "dispatch_id",
            F.struct(*_BOARD_LEG_SCHEMA).alias("archived"),
            null_change.alias("change"),
        )
        if self._legs.rows.exists():
            legs = _aggregate_by_leg(
                union_by_name(
                    [
                        legs,
                        self._legs.rows.read()
                        .drop("archived")
                        .filter(F.col("change").isNotNull()),
                    ]
                )
            )
        self._legs.replace(legs)

    def _publish(self) -> None:
        sources = {
            "handoff": self._handoff.read(),
            "live": self._pings.shown.read().select("vehicle_id", "last.*"),
        }
        messages = union_by_name(
            df.withColumn("state_from", F.lit(name)) for name, df in sources.items()
        )
        positions = last_per(
            messages, ["vehicle_id"], [*MESSAGE_ORDER, F.col("state_from") == "handoff"]
        )
        board = positions.join(self._legs.shown.read(), "vehicle_id", "full").select(
            "vehicle_id",
            "state_from",
            F.col("ts").alias("last_ts"),
            *_POSITION_COLUMNS,
            *(f"last.{name}" for name in ("dispatch_id", *_LEG_DISPLAY_COLUMNS)),
            F.coalesce("closed", F.lit(0)).alias("closed_since_handoff"),
        )
        self.table.publish(board)

    def apply(self, messages: DataFrame) -> None:
        """Merge a micro-batch of topic messages into the board. This operation is idempotent."""

        def upsert_pings() -> None:
            validated_pings = validate_pings(messages, self._dialects)
            accepted_pings = filter_accepted(validated_pings).select(
                *message_schema(*_POSITION_COLUMNS), "sequence_number"
            )
            deduplicate = partial(
                first_per, keys=["event_id"], order=["sequence_number"]
            )
            self._pings.follow(
                self._pings.rows.upsert(materialize(accepted_pings), deduplicate)
            )

        def upsert_leg_changes() -> None:
            lowest_sequence_priority = F.bitwise_not("sequence_number").alias(
                "preference"
            )
            change = F.struct(
                "change_seq",
                lowest_sequence_priority,
                F.struct(*_BOARD_LEG_SCHEMA).alias("leg"),
            )
            null_archived = (
                F.lit(None)
                .cast(f"struct<{to_ddl(_BOARD_LEG_SCHEMA)}>")
                .alias("archived")
            )
            changes = decode_leg_changes(messages).select(
                "dispatch_id", null_archived, change.alias("change")
            )
            self._legs.follow(
                self._legs.rows.upsert(materialize(changes), _aggregate_by_leg)
            )

        with self._together.change():
            run_concurrently(self._folder.spark, [upsert_pings, upsert_leg_changes])
        self._publish()


def board_writer(
    messages: DataFrame, archive: Location, dialects: DataFrame, folder: Location
) -> DataStreamWriter:
    """Return a writer that maintains ``fleet_board``, bootstrapped from ``rebuild_history`` outputs in ``archive``."""
    return foreach_batch(
        messages, folder, "fleet_board", FleetBoard(folder, archive, dialects).apply
    )


def stream_live_fleet_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Apply the live topic on top of the archive to track each vehicle's position and leg, and close open legs.

    The board is bootstrapped from the handoff and shipments tables in ``archive_dir``. If it is omitted, each run
    writes an archive to ``out_dir/history``. A later run picks up both a newer archive and any new messages.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    archive = Location(spark, archive_dir) if archive_dir else folder / "history"
    board = Table(folder / "fleet_board")
    if not archive_dir:
        rebuild_history(spark, data_dir, archive.path)
    build_writer = partial(
        board_writer,
        archive=archive,
        dialects=warehouse.lookups.dialects(),
        folder=folder,
    )
    replay = Replay(
        warehouse["hub_messages"], "enqueued_at", folder / "replay", rows_per_batch
    )
    replay.play(build_writer, max_batches=max_batches)
    return board.read()
