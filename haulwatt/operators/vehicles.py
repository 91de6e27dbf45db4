"""The vehicle dimension: new deliveries, attribute backfills and battery specifications."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions import json
from haulwatt.functions.columns import map_lookup
from haulwatt.functions.message import POD, TRUCK
from haulwatt.operators.rows import last_per
from haulwatt.sources.lookups import (
    VEHICLE_DELIVERY_SCHEMA,
    POD_FILE,
    TRUCK_FILE,
    Lookups,
)
from haulwatt.sources.schemas import VEHICLE_SCHEMA

DEFAULT_CHEMISTRY = "NMC"

# Battery chemistries by manufacturer. Listing a chemistry twice doubles its sampling weight.
MAKER_CHEMISTRIES = {
    "Haldrix": ("NCA", "NCA", "NMC"),
    "Ombrel": ("LFP",),
    "Quenvik": ("NMC", "NMC", "LFP"),
    "Zorvath": ("NMC", "NMC", "LFP"),
    "Podrion": ("LFP", "NMC"),
}

# Payload capacity in kg by pack size in kWh: a heavier pack leaves less for cargo.
PAYLOAD_BY_PACK_SIZE = {
    250: 27_500,
    300: 27_000,
    320: 26_800,
    350: 26_500,
    400: 26_000,
    450: 25_500,
    500: 25_000,
    600: 24_000,
    750: 22_500,
}

# Vehicle type by delivery file, in read order.
DELIVERY_FILES = {TRUCK_FILE: TRUCK, POD_FILE: POD}


def in_service_at() -> Column:
    """Return the in-service date: the purchase date for trucks, or the deployment date for pods."""
    return F.coalesce("purchase_date", "deployment_date")


def parse_delivered_vehicles(lookups: Lookups) -> DataFrame:
    """Parse the truck and pod delivery files into vehicle rows, keeping the last entry per ID."""
    entries = lookups.entries(VEHICLE_DELIVERY_SCHEMA, *DELIVERY_FILES)
    keyed_df = entries.withColumns(
        {
            "vehicle_id": json.first_non_empty(F.col("truck_id"), F.col("pod_id")),
            "vehicle_type": map_lookup("file_name", DELIVERY_FILES),
        }
    ).filter(F.col("vehicle_id").isNotNull())
    read_order = [
        F.array_position(F.lit(list(DELIVERY_FILES)), F.col("file_name")),
        "position",
    ]
    return last_per(keyed_df, ["vehicle_id"], read_order).select(*VEHICLE_SCHEMA)


def insert_new_vehicles(
    vehicles: DataFrame, delivered_vehicles: DataFrame
) -> DataFrame:
    """Return the existing vehicles unchanged, plus delivered vehicles with new IDs, flagged ``is_new``."""
    new_vehicles = delivered_vehicles.join(vehicles, "vehicle_id", "left_anti")
    return vehicles.withColumn("is_new", F.lit(False)).unionByName(
        new_vehicles.withColumn("is_new", F.lit(True))
    )


def backfill(
    vehicles: DataFrame,
    chemistries: Mapping[str, Sequence[str]] = MAKER_CHEMISTRIES,
    payloads: Mapping[int, int] = PAYLOAD_BY_PACK_SIZE,
) -> DataFrame:
    """Impute missing chemistry and payload, flagging them with ``chemistry_added`` and ``payload_added``.

    Payload comes from the nearest pack size, with ties going to the smaller pack. Chemistry is sampled
    from the manufacturer's list by hashing the vehicle ID, so it is deterministic across runs.
    """
    candidate_chemistries = map_lookup(
        "oem",
        {oem: list(oem_chemistries) for oem, oem_chemistries in chemistries.items()},
    )
    sampled_chemistry = F.get(
        candidate_chemistries,
        F.pmod(F.xxhash64("vehicle_id"), F.array_size(candidate_chemistries)).cast(
            "int"
        ),
    )
    size_distances = (
        F.struct(F.abs(F.col("battery_capacity_kwh") - size), F.lit(size).alias("size"))
        for size in payloads
    )
    nearest_size = F.array_min(F.array(*size_distances))["size"]
    return vehicles.withColumns(
        {
            "battery_chemistry": F.coalesce(
                "battery_chemistry", sampled_chemistry, F.lit(DEFAULT_CHEMISTRY)
            ),
            "payload_capacity_kg": F.coalesce(
                "payload_capacity_kg", map_lookup(nearest_size, payloads)
            ),
            "chemistry_added": F.col("battery_chemistry").isNull(),
            "payload_added": F.col("payload_capacity_kg").isNull(),
        }
    )


def with_battery_specs(df: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``spec_chemistry`` and its specs, using the default for a null or unmatched ``battery_chemistry``."""
    known_chemistries = specs.select(
        "battery_chemistry", F.col("battery_chemistry").alias("spec_chemistry")
    )
    return (
        df.join(known_chemistries, "battery_chemistry", "left")
        .fillna({"spec_chemistry": DEFAULT_CHEMISTRY})
        .join(
            specs.withColumnRenamed("battery_chemistry", "spec_chemistry"),
            "spec_chemistry",
            "left",
        )
    )


def pack_limits(vehicles: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each ``vehicle_id`` with ``pack_limit_kw``, its battery pack's maximum charging power."""
    limit_kw = F.col("battery_capacity_kwh") * F.col("max_charge_rate_c")
    return with_battery_specs(vehicles, specs).select(
        "vehicle_id", limit_kw.alias("pack_limit_kw")
    )
