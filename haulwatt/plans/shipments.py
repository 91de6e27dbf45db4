"""Shipment leg analytics: on-time performance, SLAs and per-leg telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatt.operators import arrivals, attribution, deliveries, forecasts, ledger
from haulwatt.operators.weather import RouteWeather
from haulwatt.plans.reporting import report
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import resolve_output_folder


def settle_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each leg's delivery status (open or closed, on time or late) and delay from its timestamps."""
    return deliveries.with_delivery_status(Warehouse(spark, data_dir)["legs"])


def expected_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each leg's transit time from distance and weather at dispatch, and flag legs at risk of being late."""
    warehouse = Warehouse(spark, data_dir)
    conditions = warehouse.lookups.keyed("weather_conditions")
    return deliveries.estimate_transit(
        warehouse["legs"], RouteWeather.of(warehouse), conditions
    )


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's monthly on-time rate with its SLA target and include its tier's penalty rate."""
    warehouse = Warehouse(spark, data_dir)
    tiers = warehouse.lookups.keyed("sla_tiers")
    return deliveries.service_levels(
        warehouse["legs"], warehouse.lookups.customers(), tiers
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of delivery delay per route, to help set realistic delivery times."""
    return deliveries.delay_quantiles(Warehouse(spark, data_dir)["legs"])


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty running, on-time delivery and fill rate per route and direction, to identify underused lanes."""
    warehouse = Warehouse(spark, data_dir)
    lane_keys = ("route_id", "origin_depot_id", "dest_depot_id")
    return deliveries.aggregate_operations(
        warehouse["legs"], warehouse["vehicles"], *lane_keys
    )


def depot_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dwell time between consecutive legs at each depot, and how often vehicles depart empty."""
    return ledger.turnarounds(Warehouse(spark, data_dir)["legs"])


def leg_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute metered distance and energy to the ledger's legs by vehicle and time."""
    warehouse = Warehouse(spark, data_dir)
    return attribution.measure_leg_consumption(
        warehouse["telemetry"], warehouse["legs"]
    ).select(
        "dispatch_id",
        "vehicle_id",
        "customer_id",
        "planned_distance_km",
        "interval_count",
        "measured_km",
        "measured_kwh",
        "kwh_per_km",
    )


def route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driving message's progress along its leg and its deviation from the straight-line route."""
    warehouse = Warehouse(spark, data_dir)
    return attribution.progress_along_legs(
        warehouse["telemetry"], warehouse["legs"], warehouse["depots"]
    )


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_days: int = 14,
) -> DataFrame:
    """Train a late-delivery model on completed shipments and score recent shipments as of dispatch time.

    Writes predictions to ``late_delivery_scores``, and ranking and calibration metrics to ``late_delivery_report``.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    scores = forecasts.predict_lateness(
        warehouse["legs"], RouteWeather.of(warehouse), holdout_days
    )
    published = Table(folder / "late_delivery_scores").publish(scores)
    report(
        folder,
        "late_delivery_report",
        forecasts.evaluate_lateness_predictions(published),
    )
    return published


def close_silent_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer arrivals for legs with a missing arrival message so that they do not stay open indefinitely."""
    warehouse = Warehouse(spark, data_dir)
    legs = ledger.latest_changes(warehouse["leg_changes"])
    return arrivals.infer_arrivals(legs, warehouse["telemetry"], warehouse["depots"])
