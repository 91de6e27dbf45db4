"""Alert, fault and safety reports for vehicles, drivers and autonomous pods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatt.operators import alerts, dialects, safety
from haulwatt.sources.warehouse import PING_FILES, Warehouse


def normalize_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize current and legacy alert formats into one classified, deduplicated table."""
    warehouse = Warehouse(spark, data_dir)
    return alerts.classify_alerts(
        warehouse["telemetry"], dialects.parse_alerts(warehouse.lines(*PING_FILES))
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate low-charge and cold-battery alerts from telemetry readings."""
    return alerts.raise_threshold_alerts(Warehouse(spark, data_dir)["telemetry"])


def fault_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: int = alerts.EPISODE_GAP_SECONDS
) -> DataFrame:
    """Group repeated reports of an active fault into a single episode."""
    reports = alerts.explode_alert_codes(Warehouse(spark, data_dir)["telemetry"])
    return alerts.number_episodes(alerts.find_episodes(reports, gap_seconds))


def fault_summary(
    spark: SparkSession, data_dir: str, gap_seconds: int = alerts.EPISODE_GAP_SECONDS
) -> DataFrame:
    """Aggregate episode count, raw report count and active duration per OEM and fault code."""
    warehouse = Warehouse(spark, data_dir)
    episodes = alerts.find_episodes(
        alerts.explode_alert_codes(warehouse["telemetry"]), gap_seconds
    )
    return alerts.summarise_episodes(episodes, warehouse["vehicles"])


def low_charge_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each vehicle's low-charge warning turns on and off, using hysteresis to prevent flapping."""
    return alerts.find_low_charge_transitions(Warehouse(spark, data_dir)["telemetry"])


def driver_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drivers by harsh braking, harsh acceleration and speeding per 100 km."""
    warehouse = Warehouse(spark, data_dir)
    return safety.driver_scores(warehouse["telemetry"], warehouse["drivers"])


def driver_hours(
    spark: SparkSession,
    data_dir: str,
    limit_hours: float = safety.DAILY_DRIVING_LIMIT_HOURS,
) -> DataFrame:
    """Sum each driver's daily driving time across all vehicles and flag days that exceed the limit."""
    return safety.driving_days(Warehouse(spark, data_dir)["telemetry"], limit_hours)


def pod_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily safety metrics for each autonomous pod, including disengagements per 1,000 km."""
    return safety.pod_safety_days(Warehouse(spark, data_dir)["telemetry"])
