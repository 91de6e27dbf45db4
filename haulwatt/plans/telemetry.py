"""Views derived from telemetry: states, intervals, trips, events and extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulwatt.functions.message import TRUCK
from haulwatt.operators import depots, timeline, weather
from haulwatt.operators.weather import RouteWeather
from haulwatt.sources.warehouse import Warehouse


def operating_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message as charging, en route or idle, and clear stale values for parked vehicles."""
    return timeline.label_states(Warehouse(spark, data_dir)["telemetry"])


def ping_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each vehicle's irregularly spaced messages into intervals with duration, distance and energy."""
    return timeline.describe_intervals(Warehouse(spark, data_dir)["telemetry"])


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct trips from telemetry alone, without relying on ignition events."""
    return timeline.find_trips(Warehouse(spark, data_dir)["telemetry"])


def latest_vehicle_state(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    hours_back: Sequence[int] = (0, 24),
) -> DataFrame:
    """Snapshot each vehicle's last known state, by default as of the latest message and 24 hours earlier."""
    return timeline.snapshots_as_of(
        Warehouse(spark, data_dir)["telemetry"], hours_back, as_of
    )


def locate_depot(
    spark: SparkSession, data_dir: str, radius_km: float = depots.DEPOT_RADIUS_KM
) -> DataFrame:
    """Match each parked or charging message to a depot and price zone by its position."""
    warehouse = Warehouse(spark, data_dir)
    return depots.locate_parked(warehouse["telemetry"], warehouse["depots"], radius_km)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with hourly regional weather."""
    warehouse = Warehouse(spark, data_dir)
    return weather.message_weather(
        warehouse["telemetry"], warehouse["vehicles"], RouteWeather.of(warehouse)
    )


def derive_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer ignition, driver and charging events from a feed that has only timer pings."""
    return timeline.infer_triggers(Warehouse(spark, data_dir)["telemetry"])


def distance_milestones(
    spark: SparkSession, data_dir: str, every_km: int = timeline.MILESTONE_KM
) -> DataFrame:
    """Find the messages at which a vehicle passes a distance milestone, spaced ``every_km`` apart (default 50 km)."""
    return timeline.find_milestones(Warehouse(spark, data_dir)["telemetry"], every_km)


def downsample_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample timer pings to each vehicle family's reporting interval, keeping all event messages."""
    columns = (
        "event_id",
        "vehicle_id",
        "vehicle_type",
        "ts",
        "trigger_type",
        "soc_pct",
        "cumulative_distance_km",
    )
    return timeline.downsample(Warehouse(spark, data_dir)["telemetry"].select(*columns))


def select_fleet(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[str] = (TRUCK,),
    days: int = 1,
) -> DataFrame:
    """Extract the last ``days`` days of messages for the given vehicle families."""
    warehouse = Warehouse(spark, data_dir)
    telemetry = warehouse.recent_telemetry(days, families).select(
        "event_id",
        "vehicle_id",
        "vehicle_type",
        "oem",
        "ts",
        "trigger_type",
        "latitude",
        "longitude",
        "soc_pct",
        "cumulative_energy_kwh",
        "cumulative_distance_km",
    )
    return timeline.recent_messages(
        telemetry, families, days, clock=warehouse.recent_telemetry(0)
    )


def utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily driving, charging and idle time per vehicle."""
    return timeline.daily_time_by_state(Warehouse(spark, data_dir)["telemetry"])


def active_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of vehicles, drivers and shipments on the road per hour, per day and overall."""
    return timeline.active_counts(Warehouse(spark, data_dir)["telemetry"])
