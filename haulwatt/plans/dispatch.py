"""Dispatch planning jobs: vehicle range, reachable routes, driver eligibility and fleet distribution forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatt.operators import dispatch, network
from haulwatt.sources.warehouse import Warehouse


def _load_current_states(warehouse: Warehouse) -> DataFrame:
    return dispatch.current_states(warehouse["telemetry"], warehouse["vehicles"])


def dispatch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's remaining range and whether it can be dispatched now."""
    return dispatch.readiness(_load_current_states(Warehouse(spark, data_dir)))


def reachable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes that each parked vehicle can complete on its current charge."""
    warehouse = Warehouse(spark, data_dir)
    return dispatch.routes_in_range(
        _load_current_states(warehouse), warehouse["depots"], warehouse["routes"]
    )


def stranded_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parked vehicles whose depot has routes, but none within their range."""
    warehouse = Warehouse(spark, data_dir)
    return dispatch.find_stranded(
        _load_current_states(warehouse), warehouse["depots"], warehouse["routes"]
    )


def eligible_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each leg's eligible drivers and suggest one, falling back to all drivers if its depot has none."""
    warehouse = Warehouse(spark, data_dir)
    return dispatch.suggest_drivers(warehouse["legs"], warehouse["drivers"])


def way_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's shortest path to its home depot, using only legs within its range."""
    warehouse = Warehouse(spark, data_dir)
    return network.shortest_paths_home(
        *(warehouse[name] for name in ("vehicles", "legs", "vehicle_days", "routes"))
    )


def fleet_drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the fleet's distribution across depots from observed dispatch patterns, for capacity planning."""
    return network.project_drift(Warehouse(spark, data_dir)["legs"])
