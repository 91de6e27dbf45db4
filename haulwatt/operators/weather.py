"""Hourly regional weather and weather enrichment for messages and legs."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import (
    HOUR,
    period_index,
    period_start,
    utc_date,
    utc_hour,
)
from haulwatt.functions.columns import map_lookup
from haulwatt.functions.message import DRIVING_COLUMNS, is_driving
from haulwatt.operators.messages import IDENTITY_COLUMNS, distinct_messages
from haulwatt.operators.rows import scalar_aggregate
from haulwatt.sources.warehouse import Warehouse

# Road condition by weather condition. Unlisted conditions default to dry.
ROAD_CONDITIONS = {"snow": "snow_covered", "rain": "wet"}

_WEATHER_COLUMNS = ("weather_condition", "air_temp_c", "consumption_factor")


class RouteWeather(NamedTuple):
    """Lookup tables for route weather. A route uses its listed origin's region, regardless of travel direction."""

    routes: DataFrame
    depots: DataFrame
    weather_hours: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> RouteWeather:
        """Load the lookup tables from a warehouse."""
        return cls(*(warehouse[name] for name in cls._fields))

    def attach(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add the region and weather readings for each row's ``route_id`` and timestamp, or nulls if unmatched."""
        return self.at_depot(self.with_origin(df), F.col("origin"), timestamp_col)

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Add the listed ``origin`` of each row's route."""
        return df.join(self.routes.select("route_id", "origin"), "route_id", "left")

    def at_depot(
        self, df: DataFrame, depot_id: Column, timestamp_col: str
    ) -> DataFrame:
        """Add the depot's ``region`` and its weather for the timestamp's hour, with no fallback to other hours."""
        depot_regions = self.depots.select(F.col("depot_id").alias("_depot"), "region")
        hourly_weather = self.weather_hours.select(
            "region", "observed_at", *_WEATHER_COLUMNS
        ).distinct()
        return (
            df.withColumns(
                {"_depot": depot_id, "observed_at": period_start(timestamp_col, HOUR)}
            )
            .join(depot_regions, "_depot", "left")
            .join(hourly_weather, ["region", "observed_at"], "left")
            .select(*df.columns, "region", *_WEATHER_COLUMNS)
        )


def with_rolling_resistance(df: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add the ``rolling_resistance`` factor for each row's ``weather_condition``, defaulting to 1 if missing."""
    resistance_lookup = conditions.select("weather_condition", "rolling_resistance")
    joined_df = df.join(resistance_lookup, "weather_condition", "left").fillna(
        {"rolling_resistance": 1.0}
    )
    return joined_df.select(*df.columns, "rolling_resistance")


def message_weather(
    telemetry: DataFrame, vehicles: DataFrame, weather: RouteWeather
) -> DataFrame:
    """Look up each message's weather, using the route origin while driving and the home depot otherwise."""
    messages = weather.with_origin(distinct_messages(telemetry, *DRIVING_COLUMNS))
    joined_df = messages.join(
        vehicles.select("vehicle_id", "home_depot_id"), "vehicle_id", "left"
    )
    depot_id = F.when(is_driving(), F.col("origin")).otherwise(F.col("home_depot_id"))
    return weather.at_depot(joined_df, depot_id, "ts").select(
        *IDENTITY_COLUMNS, "region", *_WEATHER_COLUMNS
    )


def normal_temperature_c(timestamp_col: str) -> Column:
    """Model the normal temperature: a mean of 8 degrees, a seasonal low on 15 January and a daily high at 15:00 UTC."""
    seasonal_cycle = F.cos(
        2 * math.pi * (F.dayofyear(utc_date(timestamp_col)) - 15) / 365
    )
    daily_cycle = F.sin(2 * math.pi * (utc_hour(timestamp_col) - 9) / 24)
    return 8 - 9 * seasonal_cycle + 4 * daily_cycle


def enrich_hours(weather_hours: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add road condition, rolling resistance, normal temperature and temperature anomaly."""
    normal_temp = normal_temperature_c("observed_at")
    road_condition = F.coalesce(
        map_lookup("weather_condition", ROAD_CONDITIONS), F.lit("dry")
    )
    return with_rolling_resistance(
        weather_hours.withColumn("road_condition", road_condition), conditions
    ).withColumns(
        {
            "normal_temp_c": normal_temp,
            "temp_anomaly_c": F.col("air_temp_c") - normal_temp,
        }
    )


def find_missing_hours(
    depots: DataFrame, weather_hours: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return each depot region's missing weather hours within the time range of ``legs``, with dispatch counts."""
    dispatch_hour = period_index("dispatched_at", HOUR)
    hour_spine = scalar_aggregate(
        legs, F.sequence(F.min(dispatch_hour), F.max(dispatch_hour))
    )
    join_keys = ["region", "hour_start"]
    expected_hours = (
        depots.select("region").distinct().withColumn("hour", F.explode(hour_spine))
    )
    dispatch_counts = (
        legs.join(depots, F.col("origin_depot_id") == F.col("depot_id"))
        .groupBy("region", period_start("dispatched_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("leg_count"))
    )
    return (
        expected_hours.select(
            "region", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
        )
        .join(
            weather_hours.withColumnRenamed("observed_at", "hour_start"),
            join_keys,
            "left_anti",
        )
        .join(dispatch_counts, join_keys, "left")
        .fillna({"leg_count": 0})
    )
