"""Nearest-depot lookup for parked vehicles. Messages include a position but no depot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.columns import evaluate_once
from haulwatt.functions.geo import cartesian_km, great_circle_km, km_to_rounded_metres
from haulwatt.functions.message import is_driving
from haulwatt.operators.messages import IDENTITY_COLUMNS, distinct_messages

DEPOT_RADIUS_KM = 1.0

_GRID_CELL_COLUMNS = ["_cell_x", "_cell_y", "_cell_z"]


def with_nearest_depot(
    df: DataFrame, depots: DataFrame, radius_km: float = DEPOT_RADIUS_KM
) -> DataFrame:
    """Add ``depot_id``, ``price_zone`` and ``depot_km`` of the nearest depot within ``radius_km``, or nulls.

    Depots are indexed on a 3D grid, under every cell that their radius reaches. The spatial join is
    then a single equi-join that compares each row only with nearby depots. Ties go to the lowest id.
    """

    def cell_index(km: Column) -> Column:
        return F.floor(km / (2 * radius_km))

    def distance_km_to(depot: Column) -> Column:
        return great_circle_km(
            "latitude", "longitude", depot["latitude"], depot["longitude"]
        )

    coordinates = dict(zip(_GRID_CELL_COLUMNS, cartesian_km("latitude", "longitude")))
    depot_cells = depots
    for axis, km in coordinates.items():
        depot_cells = depot_cells.withColumn(
            axis,
            F.explode(
                F.sequence(cell_index(km - radius_km), cell_index(km + radius_km))
            ),
        )
    candidates = F.collect_list(F.struct("depot_id", "region", "latitude", "longitude"))
    depot_distances = F.transform(
        "_nearby",
        lambda depot: F.struct(distance_km_to(depot).alias("km"), depot.alias("depot")),
    )
    nearest = F.when(
        F.size("_nearby") > 1, F.array_min(depot_distances)["depot"]
    ).otherwise(F.get("_nearby", 0))
    depot_columns = {
        "depot_id": F.col("_nearest.depot_id"),
        "price_zone": F.col("_nearest.region"),
        "depot_km": F.col("_km"),
    }
    return (
        df.withColumns({axis: cell_index(km) for axis, km in coordinates.items()})
        .join(
            depot_cells.groupBy(*_GRID_CELL_COLUMNS).agg(candidates.alias("_nearby")),
            _GRID_CELL_COLUMNS,
            "left",
        )
        .withColumn("_nearest", evaluate_once(nearest))
        .withColumn("_km", evaluate_once(distance_km_to(F.col("_nearest"))))
        .select(
            *df.columns,
            *(
                F.when(F.col("_km") <= radius_km, value).alias(name)
                for name, value in depot_columns.items()
            ),
        )
    )


def locate_parked(
    telemetry: DataFrame, depots: DataFrame, radius_km: float = DEPOT_RADIUS_KM
) -> DataFrame:
    """Return the depot and price zone of every message sent while parked or charging."""
    parked = distinct_messages(telemetry.filter(~is_driving()), "latitude", "longitude")
    return with_nearest_depot(parked, depots, radius_km).select(
        *IDENTITY_COLUMNS,
        "depot_id",
        "price_zone",
        km_to_rounded_metres(F.col("depot_km")).alias("distance_m"),
    )
