"""Charging session detection, cost and emissions, charger occupancy and charger selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    local_hour_start,
    seconds_between,
    utc_date,
    to_local_timestamp,
)
from haulwatt.functions.columns import total
from haulwatt.functions.energy import CHARGE_EFFICIENCY, grid_kwh, is_fast
from haulwatt.operators.depots import with_nearest_depot
from haulwatt.operators.messages import (
    COUNTER_COLUMNS,
    MESSAGE_ORDER,
    RAW_BY_VEHICLE,
    prepare_for_pairing,
    interval_metrics,
    valid_intervals,
)
from haulwatt.operators.rows import (
    broadcast_if_small,
    first_per,
    scalar_aggregate,
    split_by_period,
)
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.operators.tariffs import TARIFF_KEY, tariff_band
from haulwatt.sources.workspace import materialize

# Columns that :func:`hourly_charging_from_intervals` reads from the first message of each interval.
CHARGE_READINGS = ("is_charging", "charge_power_kw", "soc_pct", "latitude", "longitude")


def find_sessions(telemetry: DataFrame, *start_columns: str) -> DataFrame:
    """Sessionise telemetry into one row per run of consecutive messages with the same ``charge_session_id``.

    ``start_columns`` are taken from the first message. IDs reset with each new feed, so an ID that reappears later
    starts a new session.
    """
    metrics = interval_metrics()
    is_open = F.col("next").isNull()
    session_end = F.struct(
        *MESSAGE_ORDER,
        F.coalesce("next.ts", "ts").alias("ended_at"),
        is_open.alias("is_open"),
        F.when(is_open, F.col("soc_pct"))
        .otherwise(F.col("next.soc_pct"))
        .alias("end_soc_pct"),
    )
    reading_columns = (
        "charge_session_id",
        "soc_pct",
        "charge_power_kw",
        *start_columns,
    )
    sessions = RAW_BY_VEHICLE.runs(
        prepare_for_pairing(telemetry, *COUNTER_COLUMNS, *reading_columns),
        ahead=[*COUNTER_COLUMNS, "charge_session_id", "soc_pct"],
        member=F.col("charge_session_id").isNotNull(),
        continues=F.col("next.charge_session_id") == F.col("charge_session_id"),
        start=MergeableAggregate(F.min, F.struct(*MESSAGE_ORDER, *reading_columns)),
        end=MergeableAggregate(F.max, session_end),
        grid_kwh=MergeableAggregate(
            F.sum,
            F.coalesce(
                F.when(metrics["is_valid"], grid_kwh(metrics["hours"])), F.lit(0.0)
            ),
        ),
    )
    return sessions.select(
        F.col("start.event_id").alias("start_event_id"),
        "vehicle_id",
        "start.charge_session_id",
        F.col("start.ts").alias("started_at"),
        "end.ended_at",
        "end.is_open",
        F.col("start.soc_pct").alias("start_soc_pct"),
        "end.end_soc_pct",
        "start.charge_power_kw",
        is_fast("start.charge_power_kw").alias("is_fast"),
        "grid_kwh",
        (CHARGE_EFFICIENCY * F.col("grid_kwh")).alias("pack_kwh"),
        *(f"start.{name}" for name in start_columns),
    )


def depot_sessions(telemetry: DataFrame, depots: DataFrame) -> DataFrame:
    """Return the sessions of positive duration that started at a depot, with its ``depot_id`` and ``price_zone``."""
    sessions = find_sessions(telemetry, "latitude", "longitude").filter(
        F.col("ended_at") > F.col("started_at")
    )
    return with_nearest_depot(sessions, depots).filter(F.col("depot_id").isNotNull())


def fast_share(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the fast-charging share of sessions and of energy, per OEM and battery chemistry."""
    group_columns = ["oem", "battery_chemistry"]
    session_count = total("sessions")
    fast_session_count = total("sessions", F.col("is_fast"))
    total_kwh = total("kwh")
    fast_kwh = total("kwh", F.col("is_fast"))
    return (
        sessions.groupBy("vehicle_id", "is_fast")
        .agg(F.count("*").alias("sessions"), F.sum("grid_kwh").alias("kwh"))
        .join(vehicles.select("vehicle_id", *group_columns), "vehicle_id", "left")
        .fillna("unknown", group_columns)
        .groupBy(*group_columns)
        .agg(
            session_count.alias("session_count"),
            fast_session_count.alias("fast_session_count"),
            (fast_session_count / session_count).alias("fast_session_share"),
            total_kwh.alias("grid_kwh"),
            fast_kwh.alias("fast_grid_kwh"),
            F.try_divide(fast_kwh, total_kwh).alias("fast_energy_share"),
        )
    )


def hour_of_day_profile(carbon_entries: DataFrame) -> DataFrame:
    """Average carbon intensity per zone and hour of day, from entries keyed by ``hour_of_day`` or ``datetime_hour``."""
    intensity = "carbon_intensity_gco2_per_kwh"
    hour = F.coalesce(
        "hour_of_day", F.substring("datetime_hour", 12, 2).try_cast("int")
    )
    return (
        carbon_entries.select("price_zone", hour.alias("hour_of_day"), intensity)
        .dropna()
        .groupBy("price_zone", "hour_of_day")
        .agg(F.avg(intensity).alias(intensity), F.count("*").alias("entry_count"))
    )


def with_grid_rates(
    df: DataFrame,
    tariffs: DataFrame,
    carbon_profile: DataFrame,
    time_zone: str = "UTC",
    timestamp_column: str = "hour_start",
) -> DataFrame:
    """Add day type, tariff band, price and carbon intensity by ``price_zone`` and local time in ``time_zone``."""
    with_prices = tariff_band(df, time_zone, timestamp_column).join(
        tariffs, TARIFF_KEY, "left"
    )
    return with_prices.join(carbon_profile, ["price_zone", "hour_of_day"], "left")


def draws_power() -> Column:
    """Return a predicate for intervals that draw energy from the grid."""
    return (
        F.col("is_charging") & (F.col("seconds") > 0) & (F.col("charge_power_kw") > 0)
    )


def _charging_intervals(telemetry: DataFrame) -> DataFrame:
    return valid_intervals(telemetry, *CHARGE_READINGS).filter(draws_power())


def _located_periods(
    intervals: DataFrame, depots: DataFrame, bucket_seconds: int
) -> DataFrame:
    with_depot = with_nearest_depot(intervals, depots).fillna(
        "unknown", ["depot_id", "price_zone"]
    )
    return split_by_period(with_depot, "ts", "next.ts", bucket_seconds).withColumn(
        "kwh", grid_kwh(F.col("period_seconds") / HOUR)
    )


def depot_energy_by_quarter_hour(telemetry: DataFrame, depots: DataFrame) -> DataFrame:
    """Sum grid energy per depot and 15-minute period. Charging outside any depot is grouped under ``unknown``."""
    quarter_hours = _located_periods(
        _charging_intervals(telemetry), depots, QUARTER_HOUR
    )
    return quarter_hours.groupBy("depot_id", "price_zone", "period_start").agg(
        F.sum("kwh").alias("grid_kwh")
    )


def hourly_charging(
    telemetry: DataFrame,
    depots: DataFrame,
    tariffs: DataFrame,
    carbon_profile: DataFrame,
    time_zone: str = "UTC",
) -> DataFrame:
    """Return grid energy per vehicle, local hour in ``time_zone`` and price zone, with price and carbon intensity."""
    return hourly_charging_from_intervals(
        _charging_intervals(telemetry), depots, tariffs, carbon_profile, time_zone
    )


def hourly_charging_from_intervals(
    intervals: DataFrame,
    depots: DataFrame,
    tariffs: DataFrame,
    carbon_profile: DataFrame,
    time_zone: str = "UTC",
) -> DataFrame:
    """Compute :func:`hourly_charging` from valid intervals that draw power.

    Non-UTC time zones use 15-minute buckets, because every local hour starts on a UTC quarter-hour boundary.
    """
    hourly_energy = (
        _located_periods(
            intervals, depots, HOUR if time_zone == "UTC" else QUARTER_HOUR
        )
        .groupBy(
            "vehicle_id",
            local_hour_start("period_start", time_zone).alias("hour_start"),
            "price_zone",
        )
        .agg(F.sum("kwh").alias("grid_kwh"), F.min("period_start").alias("at"))
    )
    return with_grid_rates(
        hourly_energy, tariffs, carbon_profile, time_zone, "at"
    ).select(
        "vehicle_id",
        "hour_start",
        "price_zone",
        "day_type",
        "tariff_band",
        "grid_kwh",
        "price_sek_per_kwh",
        "gco2_per_kwh",
    )


def mean_intensity() -> Column:
    """Aggregate hourly charging rows to their energy-weighted mean carbon intensity, ignoring null intensities."""
    kwh_with_intensity = total("grid_kwh", F.col("gco2_per_kwh").isNotNull())
    return F.try_divide(
        F.sum(F.col("grid_kwh") * F.col("gco2_per_kwh")), kwh_with_intensity
    )


def cost_and_emissions(hourly_energy: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Aggregate hourly charging per day and price zone. Energy with no tariff is reported as unpriced, not as free."""
    energy = F.col("grid_kwh")
    price = F.col("price_sek_per_kwh")
    return hourly_energy.groupBy(
        utc_date(to_local_timestamp("hour_start", time_zone)).alias("charge_date"),
        "price_zone",
    ).agg(
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.sum(energy).alias("grid_kwh"),
        F.try_divide(
            total(energy, F.col("tariff_band") == "peak"), F.sum(energy)
        ).alias("peak_share"),
        total(energy * price).alias("cost_sek"),
        total(energy, price.isNull()).alias("unpriced_kwh"),
        total(energy * F.col("gco2_per_kwh") / 1000).alias("co2_kg"),
        mean_intensity().alias("mean_gco2_per_kwh"),
    )


def occupancy(sessions: DataFrame, depots: DataFrame) -> DataFrame:
    """Compare the number of concurrent :func:`depot_sessions` at each depot with its charger count.

    Uses a sweep line to avoid a self-join: session starts (+1) and ends (-1) are netted per timestamp
    and accumulated as a running total.
    """
    plug_events = F.explode(
        F.create_map(F.lit(1), "started_at", F.lit(-1), "ended_at")
    ).alias("change", "at")
    deltas = materialize(
        sessions.select("depot_id", plug_events)
        .groupBy("depot_id", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    intervals = Series(["depot_id"], ["at"]).with_earlier(
        deltas,
        in_use=MergeableAggregate(F.sum, F.col("change")),
        since=MergeableAggregate(F.max, F.col("at")),
    )
    charger_counts = depots.select("depot_id", "charger_count")
    seconds = seconds_between("since", "at")
    in_use_after = F.coalesce("in_use", F.lit(0)) + F.col("change")
    usage_stats = (
        intervals.join(charger_counts, "depot_id")
        .groupBy("depot_id")
        .agg(
            F.sum("started").alias("session_count"),
            total(F.col("in_use") * seconds).alias("occupied_seconds"),
            F.max(in_use_after).alias("peak_sessions"),
            F.min_by("at", F.struct(-in_use_after, "at")).alias("first_peak_at"),
            total(seconds, F.col("in_use") > F.col("charger_count")).alias(
                "over_capacity_seconds"
            ),
        )
    )
    return charger_counts.join(usage_stats, "depot_id", "left").fillna(0)


def choose_chargers(
    pack_limits: DataFrame, depots: DataFrame, charger_types: DataFrame
) -> DataFrame:
    """Select the highest-power charger within each vehicle and depot's limits, falling back to the lowest-power one.

    The result is the cross join of vehicles and depots. The depots table is broadcast only if it is small.
    """
    unique_chargers = first_per(
        charger_types.dropna(subset="power_kw"), ["power_kw"], ["charger_name"]
    )
    catalogue = scalar_aggregate(
        unique_chargers,
        F.sort_array(F.collect_list(F.struct("power_kw", "charger_name"))),
    )
    best_charger = F.array_max(
        F.filter("catalogue", lambda charger: charger["power_kw"] <= F.col("limit_kw"))
    )
    return (
        pack_limits.crossJoin(
            broadcast_if_small(depots.select("depot_id", "max_charger_power_kw"))
        )
        .withColumns(
            {
                "limit_kw": F.least("max_charger_power_kw", "pack_limit_kw"),
                "catalogue": catalogue,
            }
        )
        .withColumn("strongest", best_charger)
        .withColumn("charger", F.coalesce("strongest", F.get("catalogue", 0)))
        .select(
            "vehicle_id",
            "depot_id",
            "limit_kw",
            "charger.charger_name",
            "charger.power_kw",
            is_fast("charger.power_kw").alias("is_fast"),
            F.col("strongest").isNull().alias("is_fallback"),
        )
    )
