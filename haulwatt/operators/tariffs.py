"""Local-time tariff bands and daily electricity statements per depot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import (
    hours_in_local_day,
    local_hour_start,
    utc_date,
    utc_hour,
    to_local_timestamp,
)
from haulwatt.functions.columns import total

# First and last hour (inclusive) of the weekday peak tariff.
PEAK_HOURS = (8, 19)

TARIFF_KEY = ["price_zone", "hour_of_day", "day_type"]


def tariff_band(
    df: DataFrame, time_zone: Column | str = "UTC", instant: str = "hour_start"
) -> DataFrame:
    """Add ``hour_of_day``, ``day_type`` and ``tariff_band`` for the timestamp column ``instant`` in ``time_zone``."""
    local_ts = to_local_timestamp(instant, time_zone)
    is_weekend = F.weekday(utc_date(local_ts)) >= 5
    hour = utc_hour(local_ts)
    band = (
        F.when(is_weekend, "weekend")
        .when(hour.between(*PEAK_HOURS), "peak")
        .otherwise("off_peak")
    )
    day_type = F.when(is_weekend, "weekend").otherwise("weekday")
    return df.withColumns(
        {"hour_of_day": hour, "day_type": day_type, "tariff_band": band}
    )


def power_statement(
    quarter_hours: DataFrame, tariffs: DataFrame, time_zones: Sequence[str] = ("UTC",)
) -> DataFrame:
    """Aggregate energy, local and UTC-based cost, and maximum hourly energy per time zone, depot and local date.

    ``quarter_hours`` holds ``grid_kwh`` per ``depot_id`` and ``price_zone`` in 15-minute buckets starting at
    ``period_start``. These align with hour boundaries in every time zone, so charging only needs to be split once.
    An hour repeated by a daylight saving transition counts as two hours with the same tariff.
    """
    time_zone = F.col("time_zone")
    energy = F.col("grid_kwh")
    price = F.col("price_sek_per_kwh")
    utc_priced_df = tariff_band(quarter_hours, instant="period_start").join(
        tariffs, TARIFF_KEY, "left"
    )
    agg_exprs = F.sum(energy).alias("grid_kwh"), total(energy * price).alias("utc_cost")
    hourly_df = (
        utc_priced_df.withColumn(
            "time_zone",
            F.explode(F.lit(list(dict.fromkeys(time_zones))).cast("array<string>")),
        )
        .groupBy(
            time_zone,
            "depot_id",
            "price_zone",
            local_hour_start("period_start", time_zone).alias("hour_start"),
        )
        .agg(*agg_exprs, F.min("period_start").alias("at"))
    )
    return (
        tariff_band(hourly_df, time_zone, "at")
        .join(tariffs, TARIFF_KEY, "left")
        .withColumn("local_date", utc_date(to_local_timestamp("at", time_zone)))
        .groupBy(
            time_zone,
            "depot_id",
            "local_date",
            hours_in_local_day("local_date", time_zone).alias("day_hours"),
        )
        .agg(
            F.sum(energy).alias("grid_kwh"),
            total(energy, F.col("tariff_band") == "peak").alias("peak_kwh"),
            total(energy, price.isNull()).alias("unpriced_kwh"),
            total(energy * price).alias("cost_sek"),
            F.sum("utc_cost").alias("utc_cost_sek"),
            F.max(energy).alias("max_hour_kwh"),
        )
    )
