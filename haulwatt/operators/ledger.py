"""Leg ledger maintenance: apply and generate change feeds, and analyse consecutive legs.

Legs are keyed by ``dispatch_id``. ``shipment_id`` cannot be the key because it is null for empty legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, seconds_between, utc_date
from haulwatt.functions.columns import is_true
from haulwatt.operators.rows import last_per
from haulwatt.operators.series import Series
from haulwatt.sources.schemas import LEG_SCHEMA

SHIPMENT_MESSAGE = "shipment"

REST_HOURS = 6.0


def latest_changes(changes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the change with the highest ``change_seq`` per leg, tolerating duplicate and out-of-order changes."""
    return last_per(changes, ["dispatch_id"], ["change_seq"], **aggregates)


def merge_changes(legs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each leg's latest change into the ledger, adding ``change_seq`` and ``outcome``.

    A replayed dispatch must not reopen a completed leg, so it is skipped and marked ``stale``.
    """
    row_image = F.struct(*(name for name in LEG_SCHEMA if name != "dispatch_id"))
    stored = legs.select("dispatch_id", row_image.alias("stored"))
    incoming = latest_changes(
        changes.select("dispatch_id", "change_seq", row_image.alias("changed"))
    )
    is_stale = (
        F.col("stored.actual_arrival_at").isNotNull()
        & F.col("changed.actual_arrival_at").isNull()
    )
    outcome = (
        F.when(F.col("changed").isNull(), "untouched")
        .when(F.col("stored").isNull(), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    is_applied = outcome.isin("inserted", "updated")
    return (
        stored.join(incoming, "dispatch_id", "full")
        .withColumn(
            "current", F.when(is_applied, F.col("changed")).otherwise(F.col("stored"))
        )
        .select(
            "dispatch_id",
            "current.*",
            F.when(is_applied, F.col("change_seq")).alias("change_seq"),
            outcome.alias("outcome"),
        )
    )


def to_change_feed(legs: DataFrame) -> DataFrame:
    """Convert the ledger to a change feed: a dispatch event per leg, plus an arrival event for completed legs."""
    event_times = F.create_map(
        F.lit("DISPATCHED"), "dispatched_at", F.lit("ARRIVED"), "actual_arrival_at"
    )
    is_arrival = F.col("change_type") == "ARRIVED"
    return (
        legs.select(
            "*", F.posexplode(event_times).alias("step", "change_type", "changed_at")
        )
        .filter(F.col("changed_at").isNotNull())
        .withColumns(
            {
                name: F.when(is_arrival, F.col(name))
                for name in ("actual_arrival_at", "delivered_on_time")
            }
        )
        .select(
            "dispatch_id",
            "change_type",
            (F.col("step") + 1).cast("long").alias("change_seq"),
            "changed_at",
            F.lit(SHIPMENT_MESSAGE).alias("message_type"),
            *(name for name in LEG_SCHEMA if name != "dispatch_id"),
        )
    )


def with_ledger_position(legs: DataFrame) -> DataFrame:
    """Add ``ledger_position``, a global 1-based row number in dispatch order.

    Legs are numbered within each day and then offset. Only the daily counts, one row per day, go through
    a single-partition window and are broadcast.
    """
    with_day = legs.withColumn("day", utc_date("dispatched_at"))
    day_offset = F.sum("count").over(Window.orderBy("day")) - F.col("count")
    offsets = (
        with_day.groupBy("day").count().select("day", day_offset.alias("before_day"))
    )
    return (
        Series(["day"], ["dispatched_at", "dispatch_id"])
        .numbered(with_day, "within_day")
        .join(F.broadcast(offsets), "day")
        .select(
            *legs.columns,
            (F.col("before_day") + F.col("within_day")).alias("ledger_position"),
        )
    )


def _with_previous_leg(legs: DataFrame) -> DataFrame:
    return Series(["vehicle_id"], ["dispatched_at", "dispatch_id"]).with_previous(
        legs, "dest_depot_id", "actual_arrival_at"
    )


def find_continuity_breaks(legs: DataFrame) -> DataFrame:
    """Find legs inconsistent with the vehicle's previous leg, which indicates missing or incorrect changes."""
    previous_arrival = F.col("previous.actual_arrival_at")
    flags = {
        "previous_left_open": previous_arrival.isNull(),
        "overlaps_previous": is_true(previous_arrival > F.col("dispatched_at")),
        "starts_elsewhere": F.col("origin_depot_id") != F.col("previous.dest_depot_id"),
    }
    previous_id = F.col("previous.dispatch_id").alias("previous_dispatch_id")
    return (
        _with_previous_leg(legs)
        .withColumns(flags)
        .filter(F.col("previous").isNotNull() & F.greatest(*flags))
        .select("dispatch_id", "vehicle_id", "dispatched_at", previous_id, *flags)
    )


def turnarounds(legs: DataFrame, rest_hours: float = REST_HOURS) -> DataFrame:
    """Compute dwell time between legs and the share of empty departures per depot and vehicle type.

    Standing time includes all stops. Stops of at least ``rest_hours`` count as rests, and shorter ones as turnarounds.
    """
    dwell_seconds = seconds_between("previous.actual_arrival_at", "dispatched_at")
    is_rest = dwell_seconds >= rest_hours * HOUR
    return (
        _with_previous_leg(legs)
        .filter(
            (F.col("origin_depot_id") == F.col("previous.dest_depot_id"))
            & (dwell_seconds >= 0)
        )
        .groupBy(F.col("origin_depot_id").alias("depot_id"), "vehicle_type")
        .agg(
            F.count("*").alias("stop_count"),
            F.sum(dwell_seconds).alias("standing_seconds"),
            F.avg(dwell_seconds).alias("mean_standing_seconds"),
            F.count_if(is_rest).alias("rest_count"),
            F.avg(F.when(~is_rest, dwell_seconds)).alias("mean_turnaround_seconds"),
            F.min(F.when(~is_rest, dwell_seconds)).alias("shortest_turnaround_seconds"),
            F.avg(F.col("is_deadhead").cast("int")).alias("left_empty_share"),
        )
    )
