"""Track load progress from odometer readings and estimate arrival times at the nominal speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, add_seconds
from haulwatt.functions.columns import is_finite, is_true
from haulwatt.operators.deliveries import nominal_kmh
from haulwatt.operators.messages import MESSAGE_ORDER
from haulwatt.operators.rows import union_by_name
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.sources.schemas import LEG_SCHEMA, TELEMETRY_SCHEMA
from haulwatt.sources.workspace import materialize

_ODOMETER = "cumulative_distance_km"

# Pings have no dispatch_id, so they are matched to loads on these columns and the timestamp.
LOAD_JOIN_KEYS = ["vehicle_id", "shipment_id", "route_id"]

# A load's progress depends on these columns and must be recomputed if any of them changes.
_PLAN_COLUMNS = (
    "origin_depot_id",
    "dest_depot_id",
    "planned_distance_km",
    "promised_arrival_at",
)
DISPATCH_COLUMNS = ["dispatch_id", *LOAD_JOIN_KEYS, *_PLAN_COLUMNS, "dispatched_at"]

_READING_SCHEMA = {
    name: TELEMETRY_SCHEMA[name] for name in (*MESSAGE_ORDER, "ingested_by", _ODOMETER)
}

PING_SCHEMA = {
    name: TELEMETRY_SCHEMA[name] for name in (*LOAD_JOIN_KEYS, *_READING_SCHEMA)
}
LOAD_SCHEMA = {
    name: LEG_SCHEMA[name]
    for name in (*DISPATCH_COLUMNS, "customer_id", "actual_arrival_at")
}
PROGRESS_SCHEMA = {
    "ping_count": "bigint",
    "warning_count": "bigint",
    "first_warned_at": "timestamp",
    "driven_km": "double",
    "last": _READING_SCHEMA,
}

_BY_LOAD = Series(["dispatch_id"], MESSAGE_ORDER)


def is_load() -> Column:
    """Return whether a leg has a shipment and a promised arrival time."""
    return F.col("shipment_id").isNotNull() & F.col("promised_arrival_at").isNotNull()


def is_usable() -> Column:
    """Return whether a ping has the shipment, route and finite odometer reading needed to track a load."""
    return (
        F.col("shipment_id").isNotNull()
        & F.col("route_id").isNotNull()
        & is_finite(_ODOMETER)
    )


def estimated_arrival(timestamp_column: str = "ts") -> Column:
    """Estimate a load's arrival time from the distance remaining after ``driven_km``, to the nearest second."""
    remaining_km = F.greatest(
        F.col("planned_distance_km") - F.col("driven_km"), F.lit(0.0)
    )
    return add_seconds(timestamp_column, F.round(remaining_km / nominal_kmh() * HOUR))


def match_pings_to_loads(loads: DataFrame, pings: DataFrame) -> DataFrame:
    """Return each load's readings from dispatch (inclusive) to arrival (exclusive), keyed by ``dispatch_id``."""
    is_in_transit = (F.col("ts") >= F.col("dispatched_at")) & ~is_true(
        F.col("ts") >= F.col("actual_arrival_at")
    )
    return (
        loads.join(pings, LOAD_JOIN_KEYS)
        .filter(is_in_transit)
        .select("dispatch_id", *_READING_SCHEMA)
    )


def update_progress(loads: DataFrame, pings: DataFrame) -> DataFrame:
    """Incrementally update each load's ``PROGRESS_SCHEMA`` columns, which are initially null.

    ``pings`` must come from :func:`match_pings_to_loads` and must not precede the load's ``last`` reading.
    Distance is the sum of positive odometer deltas within a feed. A ping counts as a warning if its
    estimated arrival is later than the promised arrival.
    """
    last_readings = loads.filter(F.col("last").isNotNull()).selectExpr(
        "dispatch_id", "last.*", "driven_km AS carried_km"
    )
    deduplicated = (
        union_by_name([last_readings, pings])
        .groupBy("dispatch_id", *_READING_SCHEMA)
        .agg(F.max("carried_km").alias("carried_km"))
    )
    same_feed = F.col("ingested_by") == F.col("previous.ingested_by")
    delta_km = F.greatest(
        F.when(same_feed, F.col(_ODOMETER) - F.col(f"previous.{_ODOMETER}")), F.lit(0.0)
    )
    paired = _BY_LOAD.with_previous(materialize(deduplicated), "ingested_by", _ODOMETER)
    deltas = materialize(
        paired.withColumn("km", F.coalesce("carried_km", delta_km)).drop("previous")
    )

    is_eta_late = estimated_arrival() > F.col("promised_arrival_at")
    updates = (
        _BY_LOAD.with_earlier(deltas, km_before=MergeableAggregate(F.sum, F.col("km")))
        .filter(F.col("carried_km").isNull())
        .withColumn("driven_km", F.coalesce("km_before", F.lit(0.0)) + F.col("km"))
        .join(loads.select("dispatch_id", *_PLAN_COLUMNS), "dispatch_id")
        .groupBy("dispatch_id")
        .agg(
            F.count("*").alias("new_pings"),
            F.count_if(is_eta_late).alias("new_warnings"),
            F.min(F.when(is_eta_late, F.col("ts"))).alias("warned_at"),
            F.max(
                F.struct(F.struct(*_READING_SCHEMA).alias("ping"), "driven_km")
            ).alias("newest"),
        )
    )
    count_columns = ["ping_count", "warning_count", "new_pings", "new_warnings"]
    joined = loads.join(updates, "dispatch_id", "left").fillna(0, count_columns)
    return joined.select(
        *LOAD_SCHEMA,
        (F.col("ping_count") + F.col("new_pings")).alias("ping_count"),
        (F.col("warning_count") + F.col("new_warnings")).alias("warning_count"),
        F.least("first_warned_at", "warned_at").alias("first_warned_at"),
        F.coalesce("newest.driven_km", "driven_km").alias("driven_km"),
        F.coalesce("newest.ping", "last").alias("last"),
    )
