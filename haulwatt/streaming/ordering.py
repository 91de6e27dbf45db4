"""Deduplicate messages and restore per-key send order, regardless of delivery order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from haulwatt.functions.clock import utc_midnight
from haulwatt.operators import archive
from haulwatt.operators.rows import broadcast_if_small, first_per, union_by_name
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import to_ddl
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import materialize, resolve_output_folder
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch

_PARTS_PER_MERGE = 8

_POSITION_KEY = ["message_key", "key_position"]
_RECORD_KEY = ["message_key", "kind", "record_id"]
_MESSAGE_SCHEMA = {
    "message_key": "string",
    "key_position": "bigint",
    "kind": "string",
    "record_id": "string",
    "event_at": "timestamp",
    "arrived_at": "timestamp",
    "body": "string",
}
_RELEASED_SCHEMA = {
    **_MESSAGE_SCHEMA,
    "previous_record_id": "string",
    "released_at": "timestamp",
    "was_held": "boolean",
}


def _get_pending_messages(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Keep cursor rows and unreleased messages, adding each key's last released position as ``reached``."""
    cursor_positions = cursors.select(
        "message_key", F.col("key_position").alias("reached")
    )
    joined = messages.join(
        broadcast_if_small(cursor_positions), "message_key", "left"
    ).fillna({"reached": 0})
    return joined.filter(
        F.col("is_cursor") | (F.col("key_position") > F.col("reached"))
    )


class Resequencer:
    """Buffers each message until all earlier positions for its key have arrived.

    A single state table holds the buffered messages and one cursor row per key marking the last released position.
    """

    def __init__(self, folder: Location):
        self.released = Table(folder / "released_messages")
        self.waiting = Table(folder / "waiting_keys")
        self._state = Table(folder / "resequencer_state")
        self.released.create_if_missing(StructType.fromDDL(to_ddl(_RELEASED_SCHEMA)))
        self._state.create_if_missing(
            StructType.fromDDL(to_ddl({**_MESSAGE_SCHEMA, "is_cursor": "boolean"}))
        )
        self.waiting.create_if_missing(self._gaps(self._state.read()).schema)

    @staticmethod
    def _gaps(state: DataFrame) -> DataFrame:
        cursor_position = F.coalesce(
            F.max(F.when(F.col("is_cursor"), F.col("key_position"))), F.lit(0)
        )
        buffered_count = F.count_if(~F.col("is_cursor")).alias("held_count")
        return (
            state.groupBy("message_key")
            .agg((cursor_position + 1).alias("missing_position"), buffered_count)
            .filter("held_count > 0")
        )

    def _compact(self, version: int) -> None:
        """Run tiered compaction (every 8 batches, every 64, and so on) to limit the number of output parts."""
        span = 1
        while version % (span * _PARTS_PER_MERGE) == 0:
            span *= _PARTS_PER_MERGE
        if (
            len(
                parts := [
                    name
                    for name in self.released.parts()
                    if version - span <= int(name) < version
                ]
            )
            > 1
        ):
            self.released.merge_parts(parts, _POSITION_KEY)

    def apply(self, batch: DataFrame) -> None:
        """Apply a micro-batch. Its output part is named after the input state version, so a retry overwrites it."""
        state = self._state.read()
        version = self._state.version()
        self._compact(version)
        cursors = state.filter("is_cursor")
        incoming = batch.dropna(subset=_POSITION_KEY).select(
            *_MESSAGE_SCHEMA, F.lit(False).alias("is_cursor")
        )
        combined = union_by_name([state, incoming])
        with_running_stats = Series(
            ["message_key"], ["key_position"]
        ).firsts_with_earlier(
            _get_pending_messages(combined, cursors),
            "arrived_at",
            arrived_before=MergeableAggregate(
                F.sum, (~F.col("is_cursor")).cast("long")
            ),
            latest_before=MergeableAggregate(F.max, F.col("arrived_at")),
            previous=MergeableAggregate(F.max, F.struct("key_position", "record_id")),
        )
        is_contiguous = (
            F.col("key_position")
            <= F.col("reached") + F.coalesce("arrived_before", F.lit(0)) + 1
        )
        released_at = F.greatest("arrived_at", "latest_before")
        release_columns = {
            "previous_record_id": F.col("previous.record_id"),
            "released_at": released_at,
            "was_held": released_at > F.col("arrived_at"),
        }
        to_release = (
            with_running_stats.filter(is_contiguous & ~F.col("is_cursor"))
            .withColumns(release_columns)
            .select(*_RELEASED_SCHEMA)
        )
        released = self.released.publish_part(to_release, name=f"{version:010d}")

        cursor_candidates = union_by_name(
            [cursors, released.withColumn("arrived_at", F.col("released_at"))]
        )
        cursor_aggs = (
            F.max("key_position"),
            F.max_by("record_id", "key_position"),
            F.max("arrived_at"),
            F.lit(True),
        )
        new_cursors = (
            cursor_candidates.groupBy("message_key")
            .agg(*cursor_aggs)
            .toDF(*_POSITION_KEY, "record_id", "arrived_at", "is_cursor")
        )
        new_cursors = materialize(new_cursors)
        buffered = first_per(
            _get_pending_messages(combined.filter("NOT is_cursor"), new_cursors),
            _POSITION_KEY,
            ["arrived_at"],
        ).select(*state.columns)
        state = self._state.publish(union_by_name([buffered, new_cursors]))
        self.waiting.publish(self._gaps(state))


def resequencing_writer(messages: DataFrame, folder: Location) -> DataStreamWriter:
    """Build a writer that appends to ``released_messages`` in per-key order and reports gaps in ``waiting_keys``."""
    return foreach_batch(
        messages, folder, "released_messages", Resequencer(folder).apply
    )


def _publish_new_records(warehouse: Warehouse, topic: Table) -> DataFrame:
    """Append unpublished records to the topic, continuing each key's sequence, and return the full topic.

    Arrival times and duplicate deliveries mirror what the warehouse received.
    """
    sources = {
        "telemetry": ("telemetry", F.col("received_at")),
        "rollup": ("vehicle_days", utc_midnight("report_date")),
        "shipment": ("leg_changes", F.col("received_at")),
    }
    deliveries = union_by_name(
        archive.encode_rows(warehouse[table_name], kind, arrived_at.alias("arrived_at"))
        for kind, (table_name, arrived_at) in sources.items()
    )
    topic.create_if_missing(StructType.fromDDL(to_ddl(_MESSAGE_SCHEMA)))
    published = topic.read()
    last_positions = published.groupBy("message_key").agg(
        F.max("key_position").alias("sent")
    )
    if topic.parts():
        unpublished_keys = materialize(
            deliveries.select(*_RECORD_KEY).join(published, _RECORD_KEY, "left_anti")
        )
        deliveries = deliveries.join(
            broadcast_if_small(unpublished_keys), _RECORD_KEY, "left_semi"
        )
    position = F.coalesce("sent", F.lit(0)) + F.col("sequence_number")
    numbered = archive.with_sequence_number(deliveries).join(
        broadcast_if_small(last_positions), "message_key", "left"
    )
    messages = (
        numbered.dropna(subset=_RECORD_KEY)
        .withColumn("key_position", position)
        .select(*_MESSAGE_SCHEMA)
    )
    topic.publish_part(messages, name=f"{topic.version():010d}")
    return topic.read()


def stream_restore_key_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Consume the published topic and emit each vehicle's messages exactly once, in send order.

    Records added to the source tables after a run are sequenced after that run's records, regardless of timestamp.
    """
    folder = resolve_output_folder(spark, out_dir)
    messages = _publish_new_records(
        Warehouse(spark, data_dir), Table(folder / "numbered_topic")
    )
    replay = Replay(messages, "arrived_at", folder / "replay", rows_per_batch)
    replay.play(partial(resequencing_writer, folder=folder), max_batches=max_batches)
    return Table(folder / "released_messages").read().drop("body")
