"""Battery state of health (SoH): current status, degradation modelling and end-of-life forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import DAY, exact_seconds_between, utc_midnight
from haulwatt.functions.columns import clamp_min
from haulwatt.functions.message import DRIVING_COLUMNS, POD, is_driving
from haulwatt.operators.history import (
    VEHICLE_DAY_KEY,
    vehicle_date_window,
    distinct_snapshots,
    full_cycles,
    latest_snapshots,
    daily_delta,
)
from haulwatt.operators.messages import valid_intervals
from haulwatt.operators.rows import scalar_aggregate
from haulwatt.operators.vehicles import in_service_at, with_battery_specs

END_OF_LIFE_SOH_PCT = 80.0

# A longer interval may include unobserved charging, and a smaller drop in state of charge is mostly rounding error.
MEASURING_INTERVAL_SECONDS = 300
MEASURABLE_DROP_PCT = 20

# Degradation model: SoH points lost over the rated cycle life, the fast-charging multiplier,
# and the lower bound on modelled SoH.
FADE_OVER_RATED_CYCLES_PCT = 20
FAST_CHARGE_WEAR = 1.6
LOWEST_MODEL_SOH_PCT = 60.0

# Calendar ageing parameters as (SoH points lost per day, minimum SoH).
TRUCK_AGEING = (0.005, 85.0)
POD_AGEING = (0.003, 92.0)

_WEAR_READINGS = (
    "state_of_health_pct",
    "cumulative_energy_kwh",
    "fast_charge_sessions_total",
)


def asset_health(
    vehicles: DataFrame, vehicle_days: DataFrame, specs: DataFrame
) -> DataFrame:
    """Return the latest SoH, cycle count, fast-charge share and age-expected SoH for each vehicle in ``vehicles``."""
    latest = latest_snapshots(vehicle_days, *_WEAR_READINGS, "charge_sessions_total")
    days_in_service = clamp_min(
        F.floor(exact_seconds_between(in_service_at(), "as_of") / DAY), 0
    ).cast("int")

    def predict_soh(points_per_day: float, min_soh: float) -> Column:
        return clamp_min(100 - points_per_day * days_in_service, min_soh)

    expected_soh = F.when(
        F.col("vehicle_type") == POD, predict_soh(*POD_AGEING)
    ).otherwise(predict_soh(*TRUCK_AGEING))
    return (
        with_battery_specs(vehicles, specs)
        .join(latest, "vehicle_id", "left")
        .withColumn(
            "as_of", scalar_aggregate(vehicle_days, utc_midnight(F.max("report_date")))
        )
        .select(
            "vehicle_id",
            "oem",
            F.col("report_date").alias("last_report_date"),
            "state_of_health_pct",
            full_cycles().alias("cycle_count"),
            F.try_divide(full_cycles(), F.col("cycle_life")).alias("cycle_life_used"),
            F.try_divide("fast_charge_sessions_total", "charge_sessions_total").alias(
                "fast_session_share"
            ),
            (F.col("state_of_health_pct") <= END_OF_LIFE_SOH_PCT).alias(
                "is_end_of_life"
            ),
            days_in_service.alias("days_in_service"),
            expected_soh.alias("age_expected_soh_pct"),
        )
    )


def estimate_degradation(
    vehicle_days: DataFrame, vehicles: DataFrame, specs: DataFrame
) -> DataFrame:
    """Model SoH from cycling, fast charging and calendar ageing, and return it alongside the reported SoH."""
    usage = distinct_snapshots(vehicle_days, *_WEAR_READINGS)
    batteries = with_battery_specs(
        vehicles.filter(F.col("battery_capacity_kwh") > 0), specs
    )
    days = daily_delta(F.unix_date("report_date"))
    cycles = clamp_min(daily_delta("cumulative_energy_kwh"), 0) / F.col(
        "battery_capacity_kwh"
    )
    fast_charge_factor = F.when(
        daily_delta("fast_charge_sessions_total") > 0, FAST_CHARGE_WEAR
    ).otherwise(1.0)
    cycle_fade = (
        F.try_divide(cycles * FADE_OVER_RATED_CYCLES_PCT, F.col("cycle_life"))
        * fast_charge_factor
    )
    model_soh = F.col("initial_state_of_health_pct") - F.sum("fade_pct").over(
        vehicle_date_window()
    )
    return (
        usage.join(batteries, "vehicle_id")
        .withColumn(
            "fade_pct",
            F.when(days.isNull(), 0.0).otherwise(
                cycle_fade + F.col("degradation_rate") * days
            ),
        )
        .select(
            *VEHICLE_DAY_KEY,
            "fade_pct",
            clamp_min(model_soh, LOWEST_MODEL_SOH_PCT).alias("model_soh_pct"),
            F.col("state_of_health_pct").alias("reported_soh_pct"),
        )
    )


def fit_trend(
    vehicle_days: DataFrame, end_of_life_pct: float = END_OF_LIFE_SOH_PCT
) -> DataFrame:
    """Fit a least-squares SoH trend for each battery and extrapolate the days until end of life."""
    soh = F.col("state_of_health_pct")
    day = F.unix_date("report_date")
    # Force a zero slope for a constant series, so rounding error cannot produce a spurious end-of-life estimate.
    is_constant = (F.count("*") > 1) & (F.min(soh) == F.max(soh))
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(soh, day))
    fitted = F.avg(soh) + slope * (F.max(day) - F.avg(day))
    return (
        distinct_snapshots(vehicle_days, "state_of_health_pct")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("day_count"),
            F.max("report_date").alias("last_report_date"),
            F.max_by(soh, day).alias("last_soh_pct"),
            slope.alias("slope_per_day"),
            fitted.alias("fitted_soh_pct"),
            F.when(slope < 0, clamp_min((end_of_life_pct - fitted) / slope, 0.0)).alias(
                "days_to_end_of_life"
            ),
        )
    )


def measure_capacity(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Estimate each battery's capacity from driving energy per state-of-charge point, alongside its reported SoH."""
    start_soc = F.col("soc_pct")
    end_soc = F.col("next.soc_pct")
    is_unsaturated = (
        (start_soc > 0) & (start_soc < 100) & (end_soc > 0) & (end_soc < 100)
    )
    driving_totals = (
        valid_intervals(
            telemetry, *DRIVING_COLUMNS, "state_of_health_pct", ahead=["soc_pct"]
        )
        .filter(
            is_driving()
            & (F.col("seconds") <= MEASURING_INTERVAL_SECONDS)
            & is_unsaturated
        )
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("interval_count"),
            F.sum("kwh").alias("energy_kwh"),
            F.round(F.sum(start_soc - end_soc), 3).alias("soc_drop_pct"),
            F.avg("state_of_health_pct").alias("reported_soh_pct"),
        )
    )
    sum_columns = ["interval_count", "energy_kwh", "soc_drop_pct"]
    nameplate_kwh = F.col("battery_capacity_kwh")
    capacity = F.when(
        F.col("soc_drop_pct") >= MEASURABLE_DROP_PCT,
        100 * F.col("energy_kwh") / F.col("soc_drop_pct"),
    )
    soh = F.when(nameplate_kwh > 0, 100 * capacity / nameplate_kwh)
    measured_columns = capacity.alias("measured_capacity_kwh"), soh.alias(
        "measured_soh_pct"
    )
    fleet = vehicles.join(driving_totals, "vehicle_id", "left").fillna(0, sum_columns)
    return fleet.select(
        "vehicle_id", "oem", *sum_columns, *measured_columns, "reported_soh_pct"
    )
