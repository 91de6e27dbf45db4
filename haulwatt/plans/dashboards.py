"""Gold tables for the dashboards. Each run overwrites its gold table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulwatt.functions.clock import utc_date
from haulwatt.operators import (
    attribution,
    battery,
    charging,
    consumption,
    deliveries,
    dialects,
)
from haulwatt.sources.drop import packed_lines, read_lines
from haulwatt.sources.records import screened
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import PING_FILES, Warehouse, open_ping_table
from haulwatt.sources.workspace import resolve_output_folder


def raw_to_maker_efficiency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
    ping_files: Sequence[str] = PING_FILES,
) -> DataFrame:
    """Compute kWh per km by manufacturer from raw dialect files, through the bronze, silver and gold layers.

    Loads the batch into ``bronze_pings`` (raw lines), ``silver_pings`` (typed, deduplicated and free of sensor
    defects) and ``silver_quarantine`` (rejected rows with reasons). ``maker_efficiency`` covers all batches to date.
    """
    warehouse = Warehouse(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    raw_lines = (
        read_lines(warehouse, drop_dir, *ping_files)
        if drop_dir
        else packed_lines(warehouse, *ping_files)
    )
    bronze_df = Table(output_path / "bronze_pings").publish_part(raw_lines)
    deduped_df = dialects.deduplicate_lines(
        dialects.parse_pings(bronze_df, "line_text", warehouse.lookups.dialects())
    )
    silver_table = open_ping_table(output_path / "silver_pings")
    with screened(
        dialects.with_defect_reasons(deduped_df),
        Table(output_path / "silver_quarantine"),
    ) as valid_df:
        silver_table.insert_new(valid_df, ["event_id"])
    return Table(output_path / "maker_efficiency").publish(
        consumption.efficiency_by_maker(silver_table.read())
    )


def asset_health(warehouse: Warehouse) -> DataFrame:
    """Build the DataFrame published by :func:`asset_health_dashboard`."""
    specs = warehouse.lookups.keyed("battery_specs")
    return battery.asset_health(warehouse["vehicles"], warehouse["vehicle_days"], specs)


def operations(warehouse: Warehouse) -> DataFrame:
    """Build the DataFrame published by :func:`ops_dashboard`."""
    group_cols = (
        utc_date("dispatched_at").alias("dispatch_date"),
        "origin_depot_id",
        "vehicle_type",
    )
    return deliveries.aggregate_operations(
        warehouse["legs"], warehouse["vehicles"], *group_cols
    )


def sustainability(warehouse: Warehouse) -> DataFrame:
    """Build the DataFrame published by :func:`sustainability_dashboard`."""
    depots = warehouse["depots"]
    lookups = warehouse.lookups
    legs, charging_intervals = attribution.measure_legs_and_charging(
        warehouse["telemetry"], warehouse["legs"]
    )
    hourly_charging = charging.hourly_charging_from_intervals(
        charging_intervals, depots, lookups.tariffs(), lookups.carbon_profile()
    )
    dimensions = (
        warehouse["vehicles"],
        depots,
        lookups.carbon_entries(),
        lookups.customers(),
    )
    return attribution.customer_emissions(legs, hourly_charging, *dimensions)


def asset_health_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``asset_health``: each battery's health, cycles, share of rated life used and fast charging share."""
    return Table(resolve_output_folder(spark, out_dir) / "asset_health").publish(
        asset_health(Warehouse(spark, data_dir))
    )


def ops_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``operations``: empty running, on-time delivery and fill rate per day, depot and vehicle type."""
    return Table(resolve_output_folder(spark, out_dir) / "operations").publish(
        operations(Warehouse(spark, data_dir))
    )


def sustainability_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``sustainability``: charging emissions attributed to each customer's freight, against a diesel baseline."""
    return Table(resolve_output_folder(spark, out_dir) / "sustainability").publish(
        sustainability(Warehouse(spark, data_dir))
    )
