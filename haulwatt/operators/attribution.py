"""Attribution of telemetry to ledger legs by vehicle and time, since messages have no ``dispatch_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.columns import clamp, is_true
from haulwatt.functions.energy import CHARGE_EFFICIENCY
from haulwatt.functions.geo import great_circle_km, km_to_rounded_metres
from haulwatt.functions.message import is_driving
from haulwatt.operators.charging import CHARGE_READINGS, draws_power, mean_intensity
from haulwatt.operators.messages import (
    COUNTER_COLUMNS,
    MESSAGE_ORDER,
    RAW_BY_VEHICLE,
    distinct_messages,
    select_message_columns,
    interval_metrics,
)
from haulwatt.operators.rows import scalar_aggregate, union_by_name
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.sources.workspace import materialize

NO_CUSTOMER = "(none)"


def _leg(*columns: str) -> Column:
    return F.struct(
        "dispatched_at", "dispatch_id", "actual_arrival_at", *columns
    ).alias("_leg")


def _active_leg() -> Column:
    return F.when(
        ~is_true(F.col("_leg.actual_arrival_at") <= F.col("ts")), F.col("_leg")
    )


def with_current_leg(
    messages: DataFrame, legs: DataFrame, *leg_columns: str
) -> DataFrame:
    """Add the active leg's ``dispatch_id`` and ``leg_columns`` to deduplicated messages, or nulls if there is none.

    The active leg is the vehicle's latest dispatch as of the message, unless it has arrived, so an open leg
    ends at the next dispatch. This as-of join unions dispatches with messages and forward-fills them, which
    avoids joining each message to every leg of its vehicle.
    """
    dispatches = legs.select(
        "vehicle_id",
        F.col("dispatched_at").alias("ts"),
        "dispatch_id",
        _leg(*leg_columns),
    )
    # A dispatch has a null event_id, so it sorts before messages with the same timestamp.
    timeline = Series(["vehicle_id"], [*MESSAGE_ORDER, "dispatch_id"])
    forward_filled = timeline.carry_forward(
        union_by_name([messages, dispatches]), "_leg"
    )
    return forward_filled.filter(F.col("event_id").isNotNull()).select(
        *messages.columns,
        *(_active_leg()[name].alias(name) for name in ("dispatch_id", *leg_columns)),
    )


def _leg_intervals(telemetry: DataFrame, legs: DataFrame, *columns: str) -> DataFrame:
    """Return valid intervals with ``dispatch_id`` assigned as in :func:`with_current_leg`, using a single sort."""
    null_event_id = F.lit(None).cast("string").alias("event_id")
    dispatches = legs.select(
        "vehicle_id", F.col("dispatched_at").alias("ts"), null_event_id, _leg()
    )
    messages = select_message_columns(telemetry, *COUNTER_COLUMNS, *columns)
    intervals = RAW_BY_VEHICLE.with_next_and_latest(
        messages, dispatches, "_leg", *COUNTER_COLUMNS
    )
    return intervals.withColumns(
        {**interval_metrics(), "dispatch_id": _active_leg()["dispatch_id"]}
    ).filter("is_valid")


def _with_leg_consumption(legs: DataFrame, intervals: DataFrame) -> DataFrame:
    sum_columns = {
        "interval_count": "intervals",
        "measured_km": "km",
        "measured_kwh": "kwh",
    }
    consumption = intervals.groupBy("dispatch_id").agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    return (
        legs.join(consumption, "dispatch_id", "left")
        .fillna({"interval_count": 0})
        .withColumn("kwh_per_km", F.try_divide("measured_kwh", "measured_km"))
    )


def measure_leg_consumption(telemetry: DataFrame, legs: DataFrame) -> DataFrame:
    """Add each leg's distance and energy, summed over the valid intervals that start during it."""
    return _with_leg_consumption(
        legs, _leg_intervals(telemetry, legs).withColumn("intervals", F.lit(1))
    )


def measure_legs_and_charging(
    telemetry: DataFrame, legs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`measure_leg_consumption` result and the valid intervals that draw power, in one telemetry pass."""
    charge = F.struct(
        "vehicle_id",
        *MESSAGE_ORDER,
        F.struct("next.ts").alias("next"),
        *CHARGE_READINGS,
    )
    totals = materialize(
        _leg_intervals(telemetry, legs, *CHARGE_READINGS)
        .groupBy("dispatch_id", F.when(draws_power(), charge).alias("charge"))
        .agg(
            F.count("*").alias("intervals"),
            F.sum("km").alias("km"),
            F.sum("kwh").alias("kwh"),
        )
    )
    return _with_leg_consumption(legs, totals), totals.filter(
        F.col("charge").isNotNull()
    ).select("charge.*")


def progress_along_legs(
    telemetry: DataFrame, legs: DataFrame, depots: DataFrame
) -> DataFrame:
    """Compute each driving message's leg progress and its distance from the position interpolated between the depots."""

    def select_depot_coords(role: str) -> DataFrame:
        return depots.select(
            F.col("depot_id").alias(f"{role}_depot_id"),
            F.struct("latitude", "longitude").alias(role),
        )

    def interpolate(axis: str) -> Column:
        return F.col(f"origin.{axis}") + (
            F.col(f"dest.{axis}") - F.col(f"origin.{axis}")
        ) * F.col("progress")

    driving = telemetry.filter(
        is_driving() & F.col("cumulative_distance_km").isNotNull()
    )
    messages = distinct_messages(
        driving, "cumulative_distance_km", "latitude", "longitude"
    )
    with_leg = with_current_leg(
        messages, legs, "origin_depot_id", "dest_depot_id", "planned_distance_km"
    )
    with_start_odometer = Series(["dispatch_id"], MESSAGE_ORDER).with_earlier(
        materialize(with_leg.filter(F.col("dispatch_id").isNotNull())),
        start=MergeableAggregate(
            F.min, F.struct(*MESSAGE_ORDER, "cumulative_distance_km")
        ),
    )
    travelled_km = F.coalesce(
        F.col("cumulative_distance_km") - F.col("start.cumulative_distance_km"),
        F.lit(0.0),
    )
    planned_km = F.when(F.col("planned_distance_km") > 0, F.col("planned_distance_km"))
    deviation_km = great_circle_km(
        "latitude", "longitude", interpolate("latitude"), interpolate("longitude")
    )
    return (
        with_start_odometer.withColumn(
            "progress", clamp(travelled_km / planned_km, 0.0, 1.0)
        )
        .join(select_depot_coords("origin"), "origin_depot_id", "left")
        .join(select_depot_coords("dest"), "dest_depot_id", "left")
        .select(
            "event_id",
            "dispatch_id",
            "vehicle_id",
            "ts",
            travelled_km.alias("km_done"),
            "progress",
            interpolate("latitude").alias("expected_latitude"),
            interpolate("longitude").alias("expected_longitude"),
            km_to_rounded_metres(deviation_km).alias("off_line_m"),
        )
    )


def customer_emissions(
    measured_legs: DataFrame,
    hourly_charging: DataFrame,
    vehicles: DataFrame,
    depots: DataFrame,
    carbon_entries: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Compare the charging emissions of each customer's legs with a diesel baseline for the same freight.

    A vehicle's carbon intensity is the grid's mean intensity while it charged. If that is unknown, it
    falls back to the home zone's average, then to the average across all zones.
    """
    leg_totals = (
        measured_legs.filter(F.col("interval_count") > 0)
        .groupBy(
            F.coalesce("customer_id", F.lit(NO_CUSTOMER)).alias("customer_id"),
            "vehicle_id",
        )
        .agg(
            F.count("*").alias("legs"),
            F.sum("measured_kwh").alias("kwh"),
            F.sum(F.col("cargo_weight_kg") / 1000 * F.col("measured_km")).alias(
                "tonne_km"
            ),
        )
    )
    charging_intensity = hourly_charging.groupBy("vehicle_id").agg(
        mean_intensity().alias("as_charged")
    )
    zone_intensity = carbon_entries.groupBy(F.col("price_zone").alias("region")).agg(
        F.avg("gco2_per_kwh").alias("at_home")
    )
    home_intensity = vehicles.join(
        depots.join(zone_intensity, "region"),
        F.col("home_depot_id") == F.col("depot_id"),
    )
    totals = (
        leg_totals.join(charging_intensity, "vehicle_id", "left")
        .join(home_intensity.select("vehicle_id", "at_home"), "vehicle_id", "left")
        .withColumn(
            "intensity",
            F.coalesce(
                "as_charged",
                "at_home",
                scalar_aggregate(carbon_entries, F.avg("gco2_per_kwh")),
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("legs").alias("leg_count"),
            F.sum("kwh").alias("energy_kwh"),
            F.sum("tonne_km").alias("tonne_km"),
            F.sum(F.col("kwh") / CHARGE_EFFICIENCY * F.col("intensity") / 1000).alias(
                "electric_co2_kg"
            ),
        )
    )
    diesel_co2_kg = F.col("tonne_km") * F.col("diesel_baseline_gco2_per_tonkm") / 1000
    return totals.join(customers, "customer_id", "left").select(
        *totals.columns,
        diesel_co2_kg.alias("diesel_co2_kg"),
        (diesel_co2_kg - F.col("electric_co2_kg")).alias("avoided_co2_kg"),
    )
