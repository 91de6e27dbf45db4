"""Data quality checks: telemetry anomalies, feed completeness and referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulwatt.functions.message import sensor_defects
from haulwatt.operators import anomalies, feeds, ledger, network, weather
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import PING_FILES, Warehouse
from haulwatt.sources.workspace import run_concurrently, resolve_output_folder

# Maps each table's foreign key columns to the lookup keys they reference.
FOREIGN_KEYS = {
    "telemetry": {
        key: key
        for key in ("vehicle_id", "route_id", "customer_id", "driver_id", "oem")
    },
    "legs": {key: key for key in ("vehicle_id", "route_id", "customer_id")},
    "vehicle_days": {"vehicle_id": "vehicle_id"},
    "vehicles": {"oem": "oem", "home_depot_id": "depot_id"},
    "routes": {"origin": "depot_id", "dest": "depot_id"},
    "weather_hours": {"weather_condition": "weather_condition"},
}


def flag_defects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split telemetry into ``clean_telemetry`` and ``defect_quarantine`` based on known sensor defects.

    Returns the quarantined rows.
    """
    folder = resolve_output_folder(spark, out_dir)
    clean_df, defective_df = anomalies.split_by_defects(
        Warehouse(spark, data_dir)["telemetry"]
    )
    outputs = {"clean_telemetry": clean_df, "defect_quarantine": defective_df}
    _, quarantine_df = run_concurrently(
        spark,
        (partial(Table(folder / name).publish, df) for name, df in outputs.items()),
    )
    return quarantine_df.select(
        "event_id", "vehicle_id", "oem", "ts", *sensor_defects()
    )


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages where a cumulative counter decreases or battery state of health increases."""
    return anomalies.find_regressions(Warehouse(spark, data_dir)["telemetry"])


def soc_jumps(
    spark: SparkSession,
    data_dir: str,
    tolerance_pct: float = anomalies.SOC_TOLERANCE_PCT,
) -> DataFrame:
    """Find changes in state of charge that metered consumption and charging do not explain."""
    warehouse = Warehouse(spark, data_dir)
    return anomalies.find_soc_jumps(
        warehouse["telemetry"], warehouse["vehicles"], tolerance_pct
    )


def position_jumps(
    spark: SparkSession, data_dir: str, max_kmh: float = anomalies.MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Find consecutive positions that imply an impossible speed."""
    return anomalies.find_position_jumps(
        Warehouse(spark, data_dir)["telemetry"], max_kmh
    )


def thermal_residuals(
    spark: SparkSession,
    data_dir: str,
    tolerance_c: float = anomalies.TEMPERATURE_TOLERANCE_C,
) -> DataFrame:
    """Find battery temperatures that deviate from the expected value while charging, driving or idle."""
    return anomalies.find_thermal_residuals(
        Warehouse(spark, data_dir)["telemetry"], tolerance_c
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, factor: int = anomalies.GAP_FACTOR
) -> DataFrame:
    """List each vehicle's telemetry gaps longer than ``factor`` times the reporting interval for its type."""
    return anomalies.find_reporting_gaps(
        Warehouse(spark, data_dir)["telemetry"], factor
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and expected timer ping counts per vehicle and day, including vehicles with no pings."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.completeness(warehouse["telemetry"], warehouse["vehicles"])


def feed_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that timestamps and counters are continuous across each vehicle's rollup, archive and live feed."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.continuity(warehouse["vehicle_days"], warehouse["telemetry"])


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message latency and clock skew relative to the hub, per OEM, feed and day."""
    return feeds.latency(Warehouse(spark, data_dir)["telemetry"])


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, encoded size, time span and rate of every raw feed."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.profile(warehouse.lines(), warehouse["hub_messages"])


def reconcile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vehicle send logs with hub messages, marking events as delivered, lost, duplicated or unexpected."""
    warehouse = Warehouse(spark, data_dir)
    sent_df = feeds.with_event_id(warehouse.lines(*PING_FILES), "line_text")
    return feeds.reconcile(sent_df, feeds.with_event_id(warehouse.bodies(), "body"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in fact and dimension tables that have no match in the referenced lookup."""
    warehouse = Warehouse(spark, data_dir)
    lookups = {
        "vehicle_id": warehouse["vehicles"],
        "route_id": warehouse["routes"],
        "driver_id": warehouse["drivers"],
        "depot_id": warehouse["depots"],
        "customer_id": warehouse.lookups.customers(),
        "oem": warehouse.lookups.dialects(),
        "weather_condition": warehouse.lookups.keyed("weather_conditions"),
    }
    return feeds.find_orphans(
        {name: warehouse[name] for name in FOREIGN_KEYS}, FOREIGN_KEYS, lookups
    )


def ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs that start while the vehicle's previous leg is open or in progress, or not at its destination."""
    return ledger.find_continuity_breaks(Warehouse(spark, data_dir)["legs"])


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours missing from the weather feed per region, with the number of dispatches each affects."""
    warehouse = Warehouse(spark, data_dir)
    return weather.find_missing_hours(
        warehouse["depots"], warehouse["weather_hours"], warehouse["legs"]
    )


def audit_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's listed distance with the straight-line distance between its depots, and count its legs."""
    warehouse = Warehouse(spark, data_dir)
    return network.audit_distances(
        warehouse["routes"], warehouse["depots"], warehouse["legs"]
    )
