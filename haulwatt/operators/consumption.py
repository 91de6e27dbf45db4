"""Energy consumption per kilometre: measured, expected, fitted, and by weather condition.

Every rate is a ratio of sums, never a mean of ratios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, period_index, utc_date
from haulwatt.functions.columns import total
from haulwatt.functions.energy import EMPTY_KWH_PER_KM, FULL_LOAD_PENALTY, payload_kg
from haulwatt.functions.message import DRIVING_COLUMNS, is_driving
from haulwatt.operators.messages import (
    COUNTER_COLUMNS,
    select_message_columns,
    valid_intervals,
    with_intervals,
)
from haulwatt.operators.rows import scalar_aggregate, union_by_name
from haulwatt.operators.weather import RouteWeather
from haulwatt.sources.workspace import materialize

# Distance and load are treated as collinear once their squared correlation reaches this value.
_COLLINEARITY_THRESHOLD = 0.999999


def _efficiency_aggregates(vehicle_count: Column) -> list[Column]:
    return [
        vehicle_count.alias("vehicle_count"),
        F.sum("km").alias("distance_km"),
        F.sum("kwh").alias("energy_kwh"),
        F.try_divide(F.sum("kwh"), F.sum("km")).alias("kwh_per_km"),
    ]


def _consumption_per_vehicle(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("vehicle_id", "oem").agg(
        F.sum("km").alias("km"), F.sum("kwh").alias("kwh")
    )


def efficiency_by_grain(telemetry: DataFrame) -> DataFrame:
    """Compute kWh per km at the vehicle, OEM and fleet grains."""
    member_by_grain = F.create_map(
        F.lit("vehicle"),
        "vehicle_id",
        F.lit("oem"),
        "oem",
        F.lit("fleet"),
        F.lit("all"),
    )
    return (
        _consumption_per_vehicle(valid_intervals(telemetry, "oem"))
        .select("*", F.explode(member_by_grain).alias("grain", "member"))
        .groupBy("grain", "member")
        .agg(*_efficiency_aggregates(F.count_distinct("vehicle_id")))
    )


def efficiency_by_maker(pings: DataFrame) -> DataFrame:
    """Compute kWh per km by OEM from deduplicated parsed pings, preferring the OEM's own energy meter."""
    metered = pings.withColumn(
        "cumulative_energy_kwh", F.coalesce("oem_energy_kwh", "cumulative_energy_kwh")
    )
    intervals = (
        with_intervals(select_message_columns(metered, *COUNTER_COLUMNS, "oem"))
        .filter("is_valid")
        .fillna({"oem": "unknown"})
    )
    return (
        _consumption_per_vehicle(intervals)
        .groupBy("oem")
        .agg(*_efficiency_aggregates(F.count("*")))
    )


def _aggregate_driving_intervals(
    telemetry: DataFrame, vehicles: DataFrame, weather: RouteWeather, **group_by: Column
) -> DataFrame:
    """Aggregate valid driving intervals by vehicle and the ``group_by`` columns.

    In addition to ``km`` and ``kwh``, the result has ``weather_km``, the weather-weighted distance,
    and ``loaded_km``, which is also weighted by the fraction of payload capacity used.
    """
    intervals = valid_intervals(
        telemetry.withColumns(group_by), *DRIVING_COLUMNS, "cargo_weight_kg", *group_by
    )
    weather_km = F.col("km") * F.coalesce("consumption_factor", F.lit(1.0))
    return (
        weather.attach(intervals.filter(is_driving()), "ts")
        .groupBy("vehicle_id", *group_by)
        .agg(
            F.sum("km").alias("km"),
            F.sum("kwh").alias("kwh"),
            F.sum(weather_km).alias("weather_km"),
            total(weather_km * F.col("cargo_weight_kg")).alias("kg_km"),
        )
        .join(
            vehicles.select("vehicle_id", "payload_capacity_kg"), "vehicle_id", "left"
        )
        .withColumn("loaded_km", F.col("kg_km") / F.greatest(payload_kg(), F.lit(1)))
    )


def compare_to_expected(
    telemetry: DataFrame, vehicles: DataFrame, weather: RouteWeather
) -> DataFrame:
    """Compare metered energy per vehicle and day with the energy expected from distance, load and weather."""
    expected_kwh = EMPTY_KWH_PER_KM * (
        F.col("weather_km") + FULL_LOAD_PENALTY * F.col("loaded_km")
    )
    return _aggregate_driving_intervals(
        telemetry, vehicles, weather, report_date=utc_date("ts")
    ).select(
        "vehicle_id",
        "report_date",
        F.col("km").alias("distance_km"),
        F.col("kwh").alias("metered_kwh"),
        expected_kwh.alias("expected_kwh"),
        F.try_divide(F.col("kwh"), expected_kwh).alias("metered_to_expected"),
    )


def fit_consumption_rates(
    telemetry: DataFrame, vehicles: DataFrame, weather: RouteWeather
) -> DataFrame:
    """Fit each OEM's empty rate ``a`` and extra full-load rate ``b`` by least squares on ``y = a*u + b*v``.

    Each observation is one vehicle-hour, which smooths out counter rounding: ``y`` is its energy,
    ``u`` its weather-weighted distance and ``v`` that distance times load. The normal equations
    need five sums per OEM, so the fit is a single aggregation.
    """
    hourly_totals = _aggregate_driving_intervals(
        telemetry, vehicles, weather, oem=F.col("oem"), hour=period_index("ts", HOUR)
    )
    observations = hourly_totals.withColumnsRenamed(
        {"kwh": "y", "weather_km": "u", "loaded_km": "v"}
    )
    uu, uv, vv, uy, vy = (
        F.sum(F.col(left) * F.col(right))
        for left, right in ("uu", "uv", "vv", "uy", "vy")
    )
    determinant = F.when(uv * uv < _COLLINEARITY_THRESHOLD * uu * vv, uu * vv - uv * uv)
    empty_rate = (uy * vv - vy * uv) / determinant
    load_rate = (vy * uu - uy * uv) / determinant
    return observations.groupBy("oem").agg(
        F.count("*").alias("observation_count"),
        empty_rate.alias("empty_kwh_per_km"),
        load_rate.alias("full_load_extra_kwh_per_km"),
        F.try_divide(load_rate, empty_rate).alias("load_penalty"),
    )


def summarise_by_weather(
    telemetry: DataFrame, legs: DataFrame, weather: RouteWeather
) -> DataFrame:
    """Summarise consumption, speed and lateness by weather condition, with ratios to the clear-weather baseline."""
    driving_intervals = valid_intervals(telemetry, *DRIVING_COLUMNS).filter(
        is_driving()
    )
    settled_legs = legs.filter(
        F.col("delivered_on_time").isNotNull()
    ).withColumnRenamed("dispatched_at", "ts")
    measurements = driving_intervals.select("route_id", "ts", "km", "kwh", "seconds")
    observations = union_by_name(
        [measurements, settled_legs.select("route_id", "ts", "delivered_on_time")]
    )
    condition_metrics = materialize(
        weather.attach(observations, "ts")
        .fillna({"weather_condition": "unknown"})
        .groupBy("weather_condition")
        .agg(
            total("km").alias("distance_km"),
            F.try_divide(F.sum("kwh"), F.sum("km")).alias("kwh_per_km"),
            F.try_divide(F.sum("km"), F.sum("seconds") / HOUR).alias("mean_speed_kmh"),
            F.count("delivered_on_time").alias("settled_count"),
            F.avg((~F.col("delivered_on_time")).cast("int")).alias("late_share"),
        )
    )
    ratios = {
        "consumption_vs_clear": "kwh_per_km",
        "speed_vs_clear": "mean_speed_kmh",
        "late_vs_clear": "late_share",
    }
    clear_baseline = scalar_aggregate(
        condition_metrics.filter(F.col("weather_condition") == "clear"),
        F.max(F.struct(*ratios.values())),
    )
    return (
        condition_metrics.withColumn("clear", clear_baseline)
        .withColumns(
            {
                name: F.try_divide(measure, f"clear.{measure}")
                for name, measure in ratios.items()
            }
        )
        .drop("clear")
    )
