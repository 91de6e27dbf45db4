"""Safety metrics for drivers and driverless pods, normalized by distance driven."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import DAY, HOUR, utc_date
from haulwatt.functions.columns import total
from haulwatt.functions.message import DRIVING_COLUMNS, POD, is_driving
from haulwatt.operators.alerts import ALERT_CLASSES, explode_alert_codes
from haulwatt.operators.messages import intervals, valid_intervals
from haulwatt.operators.rows import split_by_period
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.sources.workspace import materialize

DAILY_DRIVING_LIMIT_HOURS = 9.0


def driver_scores(telemetry: DataFrame, drivers: DataFrame) -> DataFrame:
    """Count harsh braking, harsh acceleration and speeding events per driver, with their combined rate per 100 km."""
    codes = ALERT_CLASSES["behaviour"]
    with_active_driver = telemetry.withColumn(
        "driver_id", F.when(is_driving(), F.col("driver_id"))
    )
    distances = (
        intervals(with_active_driver, "driver_id")
        .filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(total("km", F.col("is_valid")).alias("distance_km"))
    )
    event_counts = (
        explode_alert_codes(with_active_driver, "driver_id", codes=codes)
        .distinct()
        .groupBy("driver_id")
        .agg(*(F.count_if(F.col("code") == code).alias(code) for code in codes))
    )
    rate = F.try_divide(100 * sum(F.col(code) for code in codes), F.col("distance_km"))
    return (
        distances.join(event_counts, "driver_id", "left")
        .fillna(0, list(codes))
        .join(drivers.select("driver_id", "home_depot_id"), "driver_id", "left")
        .select(
            "driver_id",
            "home_depot_id",
            *codes,
            "distance_km",
            rate.alias("events_per_100km"),
        )
    )


def driving_days(
    telemetry: DataFrame, limit_hours: float = DAILY_DRIVING_LIMIT_HOURS
) -> DataFrame:
    """Compute driving time and distance per driver and UTC day across all vehicles, flagging days over the limit.

    Time when multiple vehicles report the same driver is counted once. The excess is reported as
    ``overlap_seconds`` and indicates an incorrect or shared login. Distance is summed over all those vehicles.
    """
    driving = valid_intervals(telemetry, *DRIVING_COLUMNS, "driver_id").filter(
        is_driving() & (F.col("seconds") > 0)
    )
    daily_intervals = split_by_period(
        driving.filter(F.col("driver_id").isNotNull()), "ts", "next.ts", DAY
    ).select(
        "driver_id",
        utc_date("period_start").alias("report_date"),
        F.unix_seconds(F.greatest("ts", "period_start")).alias("start"),
        "event_id",
        "vehicle_id",
        "period_seconds",
        (F.col("km") * F.col("period_seconds") / F.col("seconds")).alias("km"),
    )
    end = F.col("start") + F.col("period_seconds")
    driving_seconds = F.sum(
        F.greatest(end - F.greatest("start", "covered_until"), F.lit(0))
    )
    return (
        Series(["driver_id", "report_date"], ["start", "event_id"])
        .with_earlier(
            materialize(daily_intervals), covered_until=MergeableAggregate(F.max, end)
        )
        .groupBy("driver_id", "report_date")
        .agg(
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            driving_seconds.alias("driving_seconds"),
            (F.sum("period_seconds") - driving_seconds).alias("overlap_seconds"),
            F.sum("km").alias("distance_km"),
            (driving_seconds > limit_hours * HOUR).alias("over_limit"),
        )
    )


def pod_safety_days(telemetry: DataFrame) -> DataFrame:
    """Each pod's daily safety record. ``disengagement_count`` is per message, not a counter, so it is summed."""

    def share_where(condition: Column | str) -> Column:
        return F.count_if(condition) / F.count("*")

    # Filter to pods after pairing: an interval ends at the vehicle's next message, regardless of its vehicle_type.
    return (
        intervals(
            telemetry, "vehicle_type", "safety", "perception", "safety_confidence_score"
        )
        .filter(F.col("vehicle_type") == POD)
        .groupBy("vehicle_id", utc_date("ts").alias("report_date"))
        .agg(
            F.count("*").alias("message_count"),
            share_where(F.col("safety.system_health") == "degraded").alias(
                "degraded_share"
            ),
            share_where("safety.fallback_mode_active").alias("fallback_share"),
            share_where("safety.teleoperation_active").alias("teleoperation_share"),
            F.count_if("safety.emergency_stop_triggered").alias("emergency_stops"),
            total("safety.disengagement_count").alias("disengagements"),
            F.min("perception.closest_object_distance_m").alias("closest_object_m"),
            F.avg("safety_confidence_score").alias("mean_confidence"),
            total("km", F.col("is_valid")).alias("distance_km"),
        )
        .withColumn(
            "disengagements_per_1000km",
            F.try_divide(1000 * F.col("disengagements"), F.col("distance_km")),
        )
    )
