"""Batch jobs for daily vehicle history and battery health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatt.operators import battery, forecasts, history
from haulwatt.plans.reporting import report
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import resolve_output_folder


def enrich_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily snapshots with vehicle, battery chemistry and home depot attributes, applying standard defaults."""
    warehouse = Warehouse(spark, data_dir)
    specs = warehouse.lookups.keyed("battery_specs")
    return history.enrich_snapshots(
        warehouse["vehicle_days"], warehouse["vehicles"], warehouse["depots"], specs
    )


def daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative snapshots into daily deltas: distance, energy, charge sessions and battery health loss."""
    return history.increments(Warehouse(spark, data_dir)["vehicle_days"])


def battery_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate battery health from cycling, fast charging and age, for comparison with reported health."""
    warehouse = Warehouse(spark, data_dir)
    specs = warehouse.lookups.keyed("battery_specs")
    return battery.estimate_degradation(
        warehouse["vehicle_days"], warehouse["vehicles"], specs
    )


def health_trend(
    spark: SparkSession,
    data_dir: str,
    end_of_life_pct: float = battery.END_OF_LIFE_SOH_PCT,
) -> DataFrame:
    """Fit each battery's degradation rate and project the days until end of life."""
    return battery.fit_trend(
        Warehouse(spark, data_dir)["vehicle_days"], end_of_life_pct
    )


def forecast_battery_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon_days: int = 30,
) -> DataFrame:
    """Train a degradation model on fleet history and forecast each vehicle's battery health over its last ``horizon_days``.

    Writes ``health_forecast`` and ``health_forecast_report``, which compares its error with a last-known-value baseline.
    """
    warehouse = Warehouse(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    forecast_df = forecasts.forecast_health(
        warehouse["vehicle_days"], warehouse["vehicles"], horizon_days
    )
    published_df = Table(output_path / "health_forecast").publish(forecast_df)
    report(
        output_path,
        "health_forecast_report",
        forecasts.health_forecast_error(published_df),
    )
    return published_df


def measure_pack_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure actual battery capacity from energy used per percentage point of charge, to validate reported health."""
    warehouse = Warehouse(spark, data_dir)
    return battery.measure_capacity(warehouse["telemetry"], warehouse["vehicles"])
