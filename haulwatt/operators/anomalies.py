"""Telemetry anomaly detection: messages that indicate a vehicle or sensor fault."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, seconds_between
from haulwatt.functions.columns import clamp, is_true, map_lookup, true_condition_names
from haulwatt.functions.energy import (
    CHARGE_EFFICIENCY,
    effective_capacity_kwh,
    grid_kwh,
    charge_taper_factor,
)
from haulwatt.functions.geo import great_circle_km
from haulwatt.functions.message import (
    DRIVING_COLUMNS,
    PING_SECONDS,
    is_driving,
    is_null_island,
    sensor_defects,
)
from haulwatt.operators.messages import (
    BY_VEHICLE,
    COUNTER_COLUMNS,
    IDENTITY_COLUMNS,
    distinct_messages,
    valid_intervals,
)
from haulwatt.sources.records import REASONS_COLUMN

MAX_PLAUSIBLE_KMH = 130.0
SOC_TOLERANCE_PCT = 2.0
TEMPERATURE_TOLERANCE_C = 3.0
GAP_FACTOR = 2

# Battery thermal model: heating rates while charging and driving, the limit that cooling imposes on each,
# and convergence to the resting temperature.
CHARGING_HEAT_C_PER_HOUR = 1.4
CHARGING_CEILING_C = 48.0
DRIVING_HEAT_C_PER_KWH = 0.02
DRIVING_CEILING_C = 52.0
RESTING_TEMPERATURE_C = 12.0
RESTING_COOLING_RATE_PER_HOUR = 0.3


def split_by_defects(telemetry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct messages into valid and quarantined rows, adding sensor defect flags and ``reasons`` to the latter."""
    defects = sensor_defects()
    is_defective = F.greatest(*defects.values())
    quarantined = (
        telemetry.filter(is_defective)
        .distinct()
        .withColumns({**defects, REASONS_COLUMN: true_condition_names(defects)})
    )
    return telemetry.filter(~is_defective).distinct(), quarantined


def regression_flags() -> dict[str, Column]:
    """Return monotonicity checks against the ``previous`` message: true if a counter decreased or health increased."""
    return {
        "energy_fell": is_true(
            F.col("cumulative_energy_kwh") < F.col("previous.cumulative_energy_kwh")
        ),
        "distance_fell": is_true(
            F.col("cumulative_distance_km") < F.col("previous.cumulative_distance_km")
        ),
        "health_rose": is_true(
            F.col("state_of_health_pct") > F.col("previous.state_of_health_pct")
        ),
    }


def find_regressions(telemetry: DataFrame) -> DataFrame:
    """Return messages where a cumulative counter decreases or battery health increases."""
    readings = (*COUNTER_COLUMNS, "state_of_health_pct")
    flags = regression_flags()
    return (
        BY_VEHICLE.with_previous(distinct_messages(telemetry, *readings), *readings)
        .withColumns(flags)
        .filter(F.greatest(*flags))
        .select(
            *IDENTITY_COLUMNS,
            F.col("previous.event_id").alias("previous_event_id"),
            *flags,
            (F.col("ingested_by") != F.col("previous.ingested_by")).alias(
                "feed_changed"
            ),
        )
    )


def find_position_jumps(
    telemetry: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Return messages whose distance from the previous message implies a speed above ``max_kmh``."""
    position = ("latitude", "longitude")
    previous_position = ("previous.latitude", "previous.longitude")
    seconds = seconds_between("previous.ts", "ts")
    km = great_circle_km(*previous_position, *position)
    return (
        BY_VEHICLE.with_previous(distinct_messages(telemetry, *position), *position)
        .select(
            *IDENTITY_COLUMNS,
            F.col("previous.event_id").alias("previous_event_id"),
            seconds.alias("seconds"),
            km.alias("jump_km"),
            F.try_divide(km * HOUR, seconds).alias("implied_kmh"),
            (is_null_island(*position) | is_null_island(*previous_position)).alias(
                "touches_zero"
            ),
        )
        .filter(F.col("implied_kmh") > max_kmh)
    )


def find_reporting_gaps(telemetry: DataFrame, factor: int = GAP_FACTOR) -> DataFrame:
    """Return gaps between messages longer than ``factor`` times the reporting interval for the vehicle type."""
    return (
        BY_VEHICLE.with_next(
            distinct_messages(telemetry, "vehicle_type", *DRIVING_COLUMNS)
        )
        .select(
            "vehicle_id",
            F.col("ts").alias("gap_start"),
            F.col("next.ts").alias("gap_end"),
            seconds_between("ts", "next.ts").alias("gap_seconds"),
            map_lookup("vehicle_type", PING_SECONDS).alias("interval_seconds"),
            (F.col("route_id").isNull() & ~F.col("is_charging")).alias("was_parked"),
        )
        .filter(F.col("gap_seconds") > factor * F.col("interval_seconds"))
    )


def find_soc_jumps(
    telemetry: DataFrame, vehicles: DataFrame, tolerance_pct: float = SOC_TOLERANCE_PCT
) -> DataFrame:
    """Return messages whose state of charge deviates beyond the tolerance from what consumption and charging predict."""
    intervals = valid_intervals(
        telemetry,
        "is_charging",
        "charge_power_kw",
        "state_of_health_pct",
        ahead=["soc_pct"],
    )
    charged_kwh = F.coalesce(
        F.when(F.col("is_charging"), CHARGE_EFFICIENCY * grid_kwh(F.col("hours"))),
        F.lit(0.0),
    )
    expected_soc = F.col("soc_pct") + F.try_divide(
        100 * (charged_kwh - F.col("kwh")), effective_capacity_kwh()
    )
    return (
        intervals.join(
            vehicles.select("vehicle_id", "battery_capacity_kwh"), "vehicle_id"
        )
        .filter(effective_capacity_kwh() > 0)
        .select(
            "next.event_id",
            "vehicle_id",
            "next.ts",
            F.col("soc_pct").alias("previous_soc_pct"),
            "next.soc_pct",
            clamp(expected_soc, 0.0, 100.0).alias("expected_soc_pct"),
        )
        .filter(F.abs(F.col("soc_pct") - F.col("expected_soc_pct")) > tolerance_pct)
    )


def find_thermal_residuals(
    telemetry: DataFrame, tolerance_c: float = TEMPERATURE_TOLERANCE_C
) -> DataFrame:
    """Return messages whose battery temperature deviates beyond the tolerance from the thermal model's one-step forecast."""
    start_temp = F.col("battery_temp_c")
    hours = F.col("hours")
    activity = (
        F.when(F.col("is_charging"), "charging")
        .when(is_driving(), "driving")
        .otherwise("resting")
    )
    expected_by_activity = {
        "charging": F.least(
            F.lit(CHARGING_CEILING_C),
            start_temp + CHARGING_HEAT_C_PER_HOUR * hours * charge_taper_factor(),
        ),
        "driving": F.least(
            F.lit(DRIVING_CEILING_C), start_temp + DRIVING_HEAT_C_PER_KWH * F.col("kwh")
        ),
        "resting": start_temp
        + (RESTING_TEMPERATURE_C - start_temp)
        * F.least(hours, F.lit(1.0))
        * RESTING_COOLING_RATE_PER_HOUR,
    }
    return (
        valid_intervals(
            telemetry, *DRIVING_COLUMNS, "soc_pct", ahead=["battery_temp_c"]
        )
        .select(
            "next.event_id",
            "vehicle_id",
            "next.ts",
            activity.alias("activity"),
            "next.battery_temp_c",
            map_lookup(activity, expected_by_activity).alias("expected_temp_c"),
        )
        .filter(F.abs(F.col("battery_temp_c") - F.col("expected_temp_c")) > tolerance_c)
    )
