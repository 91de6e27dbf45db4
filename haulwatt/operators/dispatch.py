"""Dispatch planning: current vehicle readiness, routes within range and driver suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import utc_hour
from haulwatt.functions.energy import (
    CHARGE_FLOOR_SOC_PCT,
    CHARGE_TARGET_SOC_PCT,
    PLANNING_KWH_PER_KM,
    usable_kwh,
)
from haulwatt.functions.message import DRIVING_COLUMNS, TRUCK
from haulwatt.operators.depots import with_nearest_depot
from haulwatt.operators.messages import last_messages
from haulwatt.operators.network import route_edges
from haulwatt.operators.rows import scalar_aggregate
from haulwatt.operators.series import Series

# The first and the last UTC hour in which vehicles are dispatched.
SHIFT_HOURS = (5, 20)


def current_states(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join each vehicle to its latest message, if any, and add ``usable_kwh``. Nulls are not forward-filled."""
    latest_messages = last_messages(
        telemetry,
        *DRIVING_COLUMNS,
        "soc_pct",
        "state_of_health_pct",
        "latitude",
        "longitude",
    )
    battery_capacities = vehicles.select("vehicle_id", "battery_capacity_kwh")
    return battery_capacities.join(latest_messages, "vehicle_id", "left").withColumn(
        "usable_kwh", usable_kwh()
    )


def readiness(states: DataFrame) -> DataFrame:
    """Return each vehicle's remaining range and dispatch readiness status."""
    status = (
        F.when(F.col("is_charging"), "charging")
        .when(F.col("route_id").isNotNull(), "en_route")
        .when(F.col("soc_pct").isNull(), "no_data")
        .when(F.col("soc_pct") < CHARGE_FLOOR_SOC_PCT, "must_charge")
        .when(utc_hour("ts").between(*SHIFT_HOURS), "available")
        .otherwise("off_shift")
    )
    range_km = (F.col("usable_kwh") / PLANNING_KWH_PER_KM).alias("range_km")
    return states.select(
        "vehicle_id", "ts", "soc_pct", "usable_kwh", range_km, status.alias("readiness")
    )


def _parked_at_depots(states: DataFrame, depots: DataFrame) -> DataFrame:
    parked = states.filter(F.col("route_id").isNull() & F.col("usable_kwh").isNotNull())
    return with_nearest_depot(parked, depots).select(
        "vehicle_id", "depot_id", "soc_pct", "usable_kwh"
    )


def routes_in_range(
    states: DataFrame, depots: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the routes that each parked vehicle can complete from its depot on its current charge."""
    edges = route_edges(routes).withColumn(
        "needed_kwh", F.col("distance_km") * PLANNING_KWH_PER_KM
    )
    return (
        _parked_at_depots(states, depots)
        .join(edges, "depot_id")
        .filter(F.col("needed_kwh") <= F.col("usable_kwh"))
        .select("vehicle_id", *edges.columns, "usable_kwh")
    )


def find_stranded(states: DataFrame, depots: DataFrame, routes: DataFrame) -> DataFrame:
    """Find parked vehicles with too little charge to complete the shortest route from their depot."""
    shortest_routes = (
        route_edges(routes)
        .groupBy("depot_id")
        .agg(F.min("distance_km").alias("shortest_route_km"))
    )
    parked = _parked_at_depots(states, depots)
    return (
        parked.join(shortest_routes, "depot_id")
        .filter(F.col("shortest_route_km") * PLANNING_KWH_PER_KM > F.col("usable_kwh"))
        .select(
            *parked.columns,
            "shortest_route_km",
            (F.col("soc_pct") < CHARGE_TARGET_SOC_PCT).alias("needs_charge"),
        )
    )


def suggest_drivers(legs: DataFrame, drivers: DataFrame) -> DataFrame:
    """Suggest a driver for each truck leg from its origin depot's pool, or from all drivers if that pool is empty.

    Drivers are numbered within each pool (``seat``) and each leg hashes to one number. This distributes
    legs evenly, keeps the choice deterministic, and avoids collecting a pool into a single row.
    """
    memberships = F.explode(
        F.create_map(F.lit("depot"), "home_depot_id", F.lit("all"), F.lit(""))
    )
    pool_keys = ["pool_kind", "pool_depot"]
    numbered_drivers = Series(pool_keys, ["driver_id"]).numbered(
        drivers.select("driver_id", memberships.alias(*pool_keys)), "seat"
    )
    depot_driver_counts = drivers.groupBy(
        F.col("home_depot_id").alias("origin_depot_id")
    ).agg(F.count("*").alias("at_depot"))
    pool_kind = (
        F.when(F.col("vehicle_type") != TRUCK, "none")
        .when(F.col("at_depot") > 0, "depot")
        .otherwise("all")
    )
    pool_size = (
        F.when(pool_kind == "depot", F.col("at_depot"))
        .when(pool_kind == "all", scalar_aggregate(drivers, F.count("*")))
        .otherwise(0)
    )
    pool_depot = F.when(pool_kind == "depot", F.col("origin_depot_id")).otherwise("")
    dispatch_hash = F.xxhash64("dispatch_id")
    # Legs without a pool join on their raw hash, which matches no driver and spreads them across tasks to avoid skew.
    driver_number = F.when(
        F.col("pool_size") > 0, F.pmod(dispatch_hash, F.col("pool_size")) + 1
    ).otherwise(dispatch_hash)
    return (
        legs.join(depot_driver_counts, "origin_depot_id", "left")
        .withColumns(
            {"pool_kind": pool_kind, "pool_depot": pool_depot, "pool_size": pool_size}
        )
        .withColumn("seat", driver_number)
        .join(
            numbered_drivers.withColumnRenamed("driver_id", "suggested_driver_id"),
            [*pool_keys, "seat"],
            "left",
        )
        .select(
            "dispatch_id",
            "origin_depot_id",
            "pool_kind",
            "pool_size",
            "suggested_driver_id",
        )
    )
