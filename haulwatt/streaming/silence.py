"""Streaming detection of signal loss: an active vehicle has stopped reporting.

A *contact* is a session, measured in hub receipt time, in which a vehicle reports without a long gap. Contacts from
different batches are merged as intervals, regardless of order or duplicates. Late-arriving messages therefore still
count: they can extend an ended contact or merge two contacts, which corrects the corresponding alerts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulwatt.functions.clock import MINUTE, period_index
from haulwatt.functions.message import STATE_COLUMNS, operating_state
from haulwatt.operators.messages import MESSAGE_ORDER, select_message_columns
from haulwatt.operators.rows import scalar_aggregate, union_by_name
from haulwatt.sources.keyed import KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import Table, TableGroup
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import materialize, resolve_output_folder
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch

SILENCE_MINUTES = 10

_LAST_KNOWN_COLUMNS = ("latitude", "longitude", "soc_pct")


def _open_ended_contacts(folder: Location) -> KeyedTable:
    return KeyedTable(folder / "ended_contacts", ["vehicle_id", "first_minute"])


def _aggregate_contacts_by_minute(telemetry: DataFrame) -> DataFrame:
    """Return one contact per vehicle and receipt minute. Message bursts are pre-aggregated before the shuffle.

    Event time is capped at receipt time so that a future-dated message does not mask later ones.
    """
    sent_by = F.least("ts", "received_at").alias("sent_by")
    message = F.struct(
        sent_by,
        *MESSAGE_ORDER,
        operating_state().alias("operating_state"),
        *_LAST_KNOWN_COLUMNS,
    )
    return (
        telemetry.groupBy(
            "vehicle_id", period_index("received_at", MINUTE).alias("first_minute")
        )
        .agg(
            F.max("received_at").alias("last_heard_at"), F.max(message).alias("newest")
        )
        .withColumn("last_minute", F.col("first_minute"))
    )


def _joined(contacts: DataFrame, silence_minutes: int) -> DataFrame:
    """Merge contacts at most ``silence_minutes`` apart. The window is bounded at two rows per vehicle and minute."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        "first_minute", "last_minute"
    )
    previous_end = F.max("last_minute").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_aggs = (
        F.max(name).alias(name) for name in ("last_heard_at", "newest", "last_minute")
    )
    return (
        contacts.withColumn(
            "follows_silence", F.col("first_minute") - previous_end > silence_minutes
        )
        .withColumn("contact", F.count_if("follows_silence").over(vehicle_window))
        .groupBy("vehicle_id", "contact")
        .agg(F.min("first_minute").alias("first_minute"), *latest_aggs)
        .drop("contact")
    )


def signal_loss_writer(
    telemetry: DataFrame, folder: Location, silence_minutes: int = SILENCE_MINUTES
) -> DataStreamWriter:
    """Build the writer for :func:`signal_losses`. A contact ends after ``silence_minutes`` full minutes of inactivity.

    Time advances with the latest receipt across all vehicles. An alert therefore needs no further message from its own
    vehicle, but none is raised during a full feed outage. Ended contacts are read only for vehicles with late data.
    """
    ongoing = Table(folder / "ongoing_contacts")
    ended = _open_ended_contacts(folder)
    table_group = TableGroup(folder / "contact_tables", ongoing, ended)
    for table in (ongoing, ended):
        table.create_if_missing(_aggregate_contacts_by_minute(telemetry).schema)

    def process_batch(batch: DataFrame) -> None:
        with table_group.change():
            incoming, existing, reopened = (
                materialize(_aggregate_contacts_by_minute(batch)),
                [ongoing.read()],
                None,
            )
            late_contacts = incoming.filter(
                F.col("first_minute")
                < scalar_aggregate(existing[0], F.max("last_minute"))
            )
            if (
                earliest := late_contacts.agg(F.min("first_minute")).first()[0]
            ) is not None:
                reopened = materialize(
                    ended.lookup(
                        late_contacts,
                        F.col("last_minute") >= earliest - silence_minutes,
                    )
                )
                existing.append(reopened)
            contacts = materialize(
                _joined(union_by_name([*existing, incoming]), silence_minutes)
            )
            latest_minute = contacts.agg(F.max("last_minute")).first()[0]
            has_ended = F.col("last_minute") + silence_minutes < F.lit(latest_minute)
            ended.put(contacts.filter(has_ended), removed=reopened)
            ongoing.publish(contacts.filter(~has_ended))

    return foreach_batch(telemetry, folder, "signal_losses", process_batch)


def signal_losses(folder: Location) -> DataFrame:
    """Return one alert per contact that ended while driving or charging, with the last known position and charge."""
    contacts = (
        _open_ended_contacts(folder)
        .read()
        .select("vehicle_id", "last_heard_at", "newest.*")
        .drop("sent_by")
    )
    return contacts.filter(F.col("operating_state").isin("en_route", "charging"))


def stream_signal_loss(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    silence_minutes: int = SILENCE_MINUTES,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Emit an alert with the last known position and charge when an active vehicle stops reporting."""
    folder = resolve_output_folder(spark, out_dir)
    telemetry = select_message_columns(
        Warehouse(spark, data_dir)["telemetry"],
        *STATE_COLUMNS,
        *_LAST_KNOWN_COLUMNS,
        "received_at",
    )
    replay = Replay(telemetry, "received_at", folder / "replay", rows_per_batch)
    replay.play(
        partial(signal_loss_writer, folder=folder, silence_minutes=silence_minutes),
        max_batches=max_batches,
    )
    return signal_losses(folder)
