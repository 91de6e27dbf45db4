"""Arrival inference for legs with a missing arrival message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, add_seconds
from haulwatt.functions.geo import great_circle_km
from haulwatt.operators.deliveries import nominal_hours
from haulwatt.operators.depots import DEPOT_RADIUS_KM
from haulwatt.operators.messages import distinct_messages
from haulwatt.operators.rows import union_by_name
from haulwatt.operators.series import Series
from haulwatt.sources.workspace import materialize


def _first_destination_pings(
    legs: DataFrame, telemetry: DataFrame, depots: DataFrame
) -> DataFrame:
    """Return ``seen_at``, the time of each open leg's first off-route ping at its destination, up to the next dispatch."""
    destinations = depots.select(
        F.col("depot_id").alias("dest_depot_id"),
        F.struct("latitude", "longitude").alias("dest"),
    )
    open_leg_dest = F.when(F.col("actual_arrival_at").isNull(), F.col("dest")).alias(
        "dest"
    )
    leg = F.struct("dispatched_at", "dispatch_id", open_leg_dest)
    dispatches = legs.join(destinations, "dest_depot_id", "left").select(
        "vehicle_id",
        F.col("dispatched_at").alias("ts"),
        "dispatch_id",
        leg.alias("leg"),
    )
    # Legacy messages never have a route_id, so a null only means off-route when trigger_type is set.
    off_route = telemetry.filter(
        F.col("trigger_type").isNotNull() & F.col("route_id").isNull()
    )
    # Messages have a null dispatch_id, so one with the same timestamp as a dispatch sorts first, into the previous leg.
    timeline = Series(["vehicle_id"], ["ts", "dispatch_id", "event_id"])
    with_leg = timeline.carry_forward(
        union_by_name(
            [distinct_messages(off_route, "latitude", "longitude"), dispatches]
        ),
        "leg",
    )
    is_at_dest = (
        great_circle_km(
            "latitude", "longitude", "leg.dest.latitude", "leg.dest.longitude"
        )
        <= DEPOT_RADIUS_KM
    )
    return (
        with_leg.filter(is_at_dest)
        .groupBy(F.col("leg.dispatch_id").alias("dispatch_id"))
        .agg(F.min("ts").alias("seen_at"))
    )


def infer_arrivals(
    legs: DataFrame, telemetry: DataFrame, depots: DataFrame
) -> DataFrame:
    """Estimate the arrival time of each leg that lacks one, and record the ``evidence`` used.

    A message from the destination is preferred, and is the only evidence reliable enough to set on-time status.
    Otherwise, a later dispatch implies that the leg ended, at the earlier of that dispatch and its nominal arrival.
    """
    legs = materialize(legs)
    with_next_leg = Series(["vehicle_id"], ["dispatched_at", "dispatch_id"]).with_next(
        legs
    )
    seen_at = F.col("seen_at")
    next_dispatch_at = F.col("next.dispatched_at")
    eta = add_seconds("dispatched_at", F.round(nominal_hours() * HOUR))
    evidence = (
        F.when(seen_at.isNotNull(), "telemetry")
        .when(next_dispatch_at.isNotNull(), "next_dispatch")
        .otherwise("none")
    )
    return (
        with_next_leg.filter(F.col("actual_arrival_at").isNull())
        .join(_first_destination_pings(legs, telemetry, depots), "dispatch_id", "left")
        .select(
            "dispatch_id",
            "vehicle_id",
            "dispatched_at",
            next_dispatch_at.alias("next_dispatched_at"),
            evidence.alias("evidence"),
            F.coalesce(
                seen_at,
                F.when(next_dispatch_at.isNotNull(), F.least(next_dispatch_at, eta)),
            ).alias("inferred_arrival_at"),
            (seen_at <= F.col("promised_arrival_at")).alias("inferred_on_time"),
        )
    )
