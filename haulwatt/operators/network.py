"""Graph operations on the route network: edges, shortest paths and fleet drift forecasts.

Both iterative algorithms first aggregate the fleet data down to the size of the network, then run
one join per hop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.columns import is_true, total
from haulwatt.functions.energy import (
    CHARGE_TARGET_SOC_PCT,
    PLANNING_KWH_PER_KM,
    effective_capacity_kwh,
)
from haulwatt.functions.geo import great_circle_km
from haulwatt.operators.history import latest_snapshots
from haulwatt.operators.rows import (
    broadcast_if_small,
    first_per,
    last_per,
    scalar_aggregate,
    union_by_name,
)
from haulwatt.sources.workspace import materialize

# Maps each drift forecast column to its horizon, in legs.
DRIFT_HORIZONS = {"after_1_leg": 1, "after_5_legs": 5, "after_20_legs": 20}

_STEPS_PER_CHECKPOINT = 5

_SEARCH_KEY = ["home_depot_id", "reach_km"]
_PATH_KEY = [*_SEARCH_KEY, "from_depot_id"]


def route_edges(routes: DataFrame) -> DataFrame:
    """Expand routes into forward and reverse edges from ``depot_id`` to ``to_depot_id``. A self-loop yields one edge."""
    directions = F.create_map(
        F.lit("forward"),
        F.array("origin", "dest"),
        F.lit("reverse"),
        F.array("dest", "origin"),
    )
    return (
        routes.select("*", F.explode(directions).alias("direction", "ends"))
        .filter((F.col("direction") == "forward") | (F.col("origin") != F.col("dest")))
        .select(
            "route_id",
            "direction",
            F.col("ends")[0].alias("depot_id"),
            F.col("ends")[1].alias("to_depot_id"),
            "distance_km",
        )
    )


def audit_distances(routes: DataFrame, depots: DataFrame, legs: DataFrame) -> DataFrame:
    """Compare each route's listed distance with its great-circle lower bound, and count its legs."""

    def depot_coordinates(endpoint: str) -> DataFrame:
        return depots.select(
            F.col("depot_id").alias(endpoint),
            F.struct("latitude", "longitude").alias(f"{endpoint}_at"),
        )

    straight_km = great_circle_km(
        "origin_at.latitude",
        "origin_at.longitude",
        "dest_at.latitude",
        "dest_at.longitude",
    )
    return (
        routes.join(depot_coordinates("origin"), "origin", "left")
        .join(depot_coordinates("dest"), "dest", "left")
        .join(legs.groupBy("route_id").count(), "route_id", "left")
        .select(
            "route_id",
            "distance_km",
            straight_km.alias("straight_km"),
            F.try_divide(F.col("distance_km"), straight_km).alias("detour_ratio"),
            is_true(F.col("distance_km") < straight_km).alias("too_short"),
            F.coalesce("count", F.lit(0)).alias("leg_count"),
        )
    )


def _last_destinations(legs: DataFrame, *keys: str) -> DataFrame:
    order = ["dispatched_at", "dispatch_id"]
    return last_per(legs.select(*keys, *order, "dest_depot_id"), keys, order).drop(
        *order
    )


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the paths improved in the last iteration by one edge, and keep the shortest path to each depot."""
    is_traversable = (F.col("from_depot_id") == F.col("depot_id")) & (
        F.col("distance_km") <= F.col("reach_km")
    )
    current_path = F.struct(
        "from_depot_id", "home_km", "leg_count", F.lit(False).alias("is_new")
    )
    extended_path = F.struct(
        F.col("to_depot_id").alias("from_depot_id"),
        (F.col("home_km") + F.col("distance_km")).alias("home_km"),
        (F.col("leg_count") + 1).alias("leg_count"),
        F.lit(True).alias("is_new"),
    )
    candidates = paths.join(edges, is_traversable & F.col("is_new"), "left").select(
        *_SEARCH_KEY, F.inline(F.array(current_path, extended_path))
    )
    return first_per(
        candidates.filter(F.col("home_km").isNotNull()),
        _PATH_KEY,
        ["home_km", "leg_count", "is_new"],
    )


def _run_bellman_ford(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford from all home depots in parallel until no path improves."""
    edges = broadcast_if_small(materialize(edges))
    initial_columns = {
        "from_depot_id": F.col("home_depot_id"),
        "home_km": F.lit(0).cast("long"),
        "leg_count": F.lit(0),
    }
    paths = sources.withColumns({**initial_columns, "is_new": F.lit(True)})
    while not paths.filter("is_new").isEmpty():
        for _ in range(_STEPS_PER_CHECKPOINT):
            paths = _relax_edges(paths, edges)
        paths = materialize(paths)
    return paths


def shortest_paths_home(
    vehicles: DataFrame, legs: DataFrame, vehicle_days: DataFrame, routes: DataFrame
) -> DataFrame:
    """Find each vehicle's shortest path from its last destination to its home depot, recharging at every stop.

    Route distances are whole kilometres, so vehicles with the same home depot and range (rounded down)
    share one search.
    """
    edges = (
        route_edges(routes)
        .filter(F.col("distance_km") > 0)
        .select("depot_id", "to_depot_id", "distance_km")
    )
    range_km = (
        effective_capacity_kwh("health_pct")
        * (CHARGE_TARGET_SOC_PCT / 100)
        / PLANNING_KWH_PER_KM
    )
    fleet = materialize(
        vehicles.join(_last_destinations(legs, "vehicle_id"), "vehicle_id", "left")
        .join(
            latest_snapshots(vehicle_days, "state_of_health_pct"), "vehicle_id", "left"
        )
        .withColumn(
            "health_pct",
            F.coalesce("state_of_health_pct", "initial_state_of_health_pct"),
        )
        .select(
            "vehicle_id",
            F.coalesce("dest_depot_id", "home_depot_id").alias("from_depot_id"),
            "home_depot_id",
            range_km.alias("range_km"),
            F.least(
                F.floor(range_km), scalar_aggregate(edges, F.max("distance_km"))
            ).alias("reach_km"),
        )
    )
    return fleet.join(
        _run_bellman_ford(fleet.select(*_SEARCH_KEY).distinct(), edges),
        _PATH_KEY,
        "left",
    ).select(
        "vehicle_id",
        "from_depot_id",
        "home_depot_id",
        "range_km",
        F.col("home_km").isNotNull().alias("is_reachable"),
        "home_km",
        "leg_count",
    )


def _propagate_distribution(
    initial: DataFrame, transitions: DataFrame, steps: set[int]
) -> DataFrame:
    """Compute the ``expected`` vehicle count per depot initially and after each number of ``legs`` in ``steps``."""
    distribution = initial
    distributions = [initial.withColumn("legs", F.lit(0))]
    for step in range(1, max(steps) + 1):
        distribution = (
            distribution.join(transitions, ["vehicle_type", "depot_id"])
            .groupBy("vehicle_type", F.col("to_depot_id").alias("depot_id"))
            .agg(F.sum(F.col("expected") * F.col("share")).alias("expected"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            distribution = materialize(distribution)
        if step in steps:
            distributions.append(distribution.withColumn("legs", F.lit(step)))
    return union_by_name(distributions)


def project_drift(
    legs: DataFrame, horizons: Mapping[str, int] = DRIFT_HORIZONS
) -> DataFrame:
    """Forecast the vehicle count per depot at each horizon, using a Markov chain per vehicle type.

    Transition probabilities are historical leg frequencies. Depots with no departures are absorbing states.
    """
    state_key = ["vehicle_type", "depot_id"]
    trips = legs.select("vehicle_type", "origin_depot_id", "dest_depot_id").toDF(
        *state_key, "to_depot_id"
    )
    trip_counts = trips.groupBy(*trips.columns).agg(F.count("*").alias("legs"))
    departures = trip_counts.groupBy(*state_key).agg(F.sum("legs").alias("departures"))
    outbound = trip_counts.join(departures, state_key).withColumn(
        "share", F.col("legs") / F.col("departures")
    )
    absorbing = (
        trip_counts.select(
            "vehicle_type",
            F.col("to_depot_id").alias("depot_id"),
            "to_depot_id",
            F.lit(1.0).alias("share"),
        )
        .distinct()
        .join(departures, state_key, "left_anti")
    )
    last_stops = _last_destinations(legs, "vehicle_type", "vehicle_id")
    current_counts = last_stops.groupBy("vehicle_type", "dest_depot_id").agg(
        F.count("*").cast("double")
    )
    transitions = materialize(
        union_by_name([outbound.select(*absorbing.columns), absorbing])
    )
    distributions = _propagate_distribution(
        materialize(current_counts.toDF(*state_key, "expected")),
        broadcast_if_small(transitions),
        set(horizons.values()),
    )
    return (
        union_by_name([distributions, transitions.select(*state_key)])
        .groupBy(*state_key)
        .agg(
            total("expected", F.col("legs") == 0).cast("long").alias("vehicles_now"),
            *(
                total("expected", F.col("legs") == steps).alias(name)
                for name, steps in horizons.items()
            ),
        )
    )
