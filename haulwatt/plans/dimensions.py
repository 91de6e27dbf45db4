"""Jobs that build dimension tables from JSON lookup files.

Jobs that accept ``drop_dir`` read their input from it, defaulting to the files bundled in the warehouse.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.operators import charging, vehicles
from haulwatt.operators.rows import union_by_name
from haulwatt.plans.reporting import report
from haulwatt.sources.drop import read_lookups
from haulwatt.sources.lookups import (
    CARBON_FILE,
    DATED_CARBON_SCHEMA,
    DATED_CARBON_FILE,
    DIALECT_FILE,
    KEYED_LOOKUPS,
    LEGACY_DIALECT_FILE,
)
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import run_concurrently, resolve_output_folder


def load_keyed_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Write one typed table per name-keyed JSON lookup and return all lookup attributes."""
    folder = resolve_output_folder(spark, out_dir)
    file_names = (lookup.file_name for lookup in KEYED_LOOKUPS.values())
    lookups = read_lookups(Warehouse(spark, data_dir), drop_dir, *file_names)
    run_concurrently(
        spark,
        (
            partial(Table(folder / name).publish, lookups.keyed(name))
            for name in KEYED_LOOKUPS
        ),
    )
    return lookups.keyed_attributes()


def load_dialects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Load the OEM field alias mappings (wrapped and legacy formats) into the ``dialects`` table."""
    file_names = (DIALECT_FILE, LEGACY_DIALECT_FILE)
    lookups = read_lookups(Warehouse(spark, data_dir), drop_dir, *file_names)
    return Table(resolve_output_folder(spark, out_dir) / "dialects").publish(
        lookups.dialects(*file_names)
    )


def rekey_grid_carbon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Convert each grid carbon file to a date-independent hour-of-day profile under ``carbon_profiles/``."""
    file_names = (DATED_CARBON_FILE, CARBON_FILE)
    folder = resolve_output_folder(spark, out_dir) / "carbon_profiles"
    lookups = read_lookups(Warehouse(spark, data_dir), drop_dir, *file_names)

    def publish_profile(name: str) -> DataFrame:
        profile_df = charging.hour_of_day_profile(
            lookups.entries(DATED_CARBON_SCHEMA, name)
        )
        return (
            Table(folder / name.removesuffix(".json"))
            .publish(profile_df)
            .select(F.lit(name).alias("file_name"), "*")
        )

    return union_by_name(
        run_concurrently(spark, (partial(publish_profile, name) for name in file_names))
    )


def unify_vehicles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Insert newly delivered trucks and pods into the vehicle dimension and write ``vehicles``."""
    warehouse = Warehouse(spark, data_dir)
    delivered_df = vehicles.parse_delivered_vehicles(
        read_lookups(warehouse, drop_dir, *vehicles.DELIVERY_FILES)
    )
    table = Table(resolve_output_folder(spark, out_dir) / "vehicles")
    return table.publish(
        vehicles.insert_new_vehicles(warehouse["vehicles"], delivered_df)
    ).select(
        "vehicle_id",
        "vehicle_type",
        "oem",
        "model",
        "battery_capacity_kwh",
        vehicles.in_service_at().alias("in_service_at"),
        "home_depot_id",
        "initial_state_of_health_pct",
        "battery_chemistry",
        "payload_capacity_kg",
        "is_new",
    )


def topup_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing battery chemistry and payload capacity, and write ``vehicles`` and ``topup_report``."""
    folder = resolve_output_folder(spark, out_dir)
    backfill_flags = ("chemistry_added", "payload_added")
    backfilled_df = Table(folder / "vehicles").publish(
        vehicles.backfill(Warehouse(spark, data_dir)["vehicles"])
    )
    report(
        folder,
        "topup_report",
        backfilled_df.agg(*(F.count_if(flag).alias(flag) for flag in backfill_flags)),
    )
    vehicle_columns = (
        "vehicle_id",
        "oem",
        "battery_capacity_kwh",
        "battery_chemistry",
        "payload_capacity_kg",
    )
    return backfilled_df.select(*vehicle_columns, *backfill_flags)
