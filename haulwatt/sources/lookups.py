"""Parse JSON lookup files into typed tables.

Lookups are data-driven: adding an OEM, chemistry, charger, weather condition or tier requires no code change.
A missing or malformed file yields an empty table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.functions import json
from haulwatt.sources.records import (
    RECORD_COLUMN,
    field,
    cast_record_fields,
    with_record,
)
from haulwatt.sources.schemas import VEHICLE_SCHEMA, Schema


class KeyedLookup(NamedTuple):
    """Definition of a lookup file structured as ``{root: {name: {attribute: value}}}``."""

    file_name: str
    root: str
    name_column: str
    attributes: Schema


KEYED_LOOKUPS = {
    "battery_specs": KeyedLookup(
        "battery_specs.json",
        "battery_chemistries",
        "battery_chemistry",
        {
            "degradation_rate": "double",
            "cycle_life": "int",
            "max_charge_rate_c": "double",
        },
    ),
    "charger_types": KeyedLookup(
        "charger_types.json",
        "charger_types",
        "charger_name",
        {"power_kw": "int", "connector": "string", "typical_duration_hours": "double"},
    ),
    "vehicle_types": KeyedLookup(
        "vehicle_types.json",
        "vehicle_types",
        "vehicle_type",
        {
            "data_sources": "array<string>",
            "ping_interval_seconds": "int",
            "has_driver": "boolean",
        },
    ),
    "weather_conditions": KeyedLookup(
        "weather_mapping.json",
        "weather_conditions",
        "weather_condition",
        {
            "consumption_factor": "double",
            "regen_efficiency": "double",
            "rolling_resistance": "double",
        },
    ),
    "sla_tiers": KeyedLookup(
        "sla_tiers.json",
        "sla_tiers",
        "sla_tier",
        {"otif_target": "double", "penalty_rate": "double"},
    ),
}

MANIFEST_FILE = "manifest.json"
DIALECT_FILE = "oem_config.json"
LEGACY_DIALECT_FILE = "oem_config_legacy.json"
CUSTOMER_FILE = "customers.json"
TARIFF_FILE = "tariffs.json"
CARBON_FILE = "grid_carbon_intensity.json"
DATED_CARBON_FILE = "grid_carbon_dated.json"
TRUCK_FILE = "trucks.json"
POD_FILE = "autonomous_pods.json"

CUSTOMER_SCHEMA = {
    "customer_id": "string",
    "customer_name": "string",
    "industry": "string",
    "contract_start_date": "date",
    "sla_otif_target_pct": "double",
    "sustainability_reporting_required": "boolean",
    "diesel_baseline_gco2_per_tonkm": "double",
}
TARIFF_SCHEMA = {
    "price_zone": "string",
    "hour_of_day": "int",
    "day_type": "string",
    "price_sek_per_kwh": "decimal(10,4)",
}
CARBON_SCHEMA = {
    "price_zone": "string",
    "hour_of_day": "int",
    "carbon_intensity_gco2_per_kwh": "double",
}
DATED_CARBON_SCHEMA = {**CARBON_SCHEMA, "datetime_hour": "string"}
VEHICLE_DELIVERY_SCHEMA = {**VEHICLE_SCHEMA, "truck_id": "string", "pod_id": "string"}

# Schemas of the files that contain a JSON array of objects.
_SCHEMAS_BY_FILE = {
    CUSTOMER_FILE: CUSTOMER_SCHEMA,
    TARIFF_FILE: TARIFF_SCHEMA,
    CARBON_FILE: CARBON_SCHEMA,
    DATED_CARBON_FILE: DATED_CARBON_SCHEMA,
    TRUCK_FILE: VEHICLE_DELIVERY_SCHEMA,
    POD_FILE: VEHICLE_DELIVERY_SCHEMA,
}


class Lookups:
    """Typed views over JSON documents, provided as rows of ``file_name`` and ``file_text``."""

    def __init__(self, documents: DataFrame):
        self.documents = documents

    def _files(self, *names: str) -> DataFrame:
        return self.documents.filter(F.col("file_name").isin(*names))

    def entries(self, schema: Schema, *names: str) -> DataFrame:
        """Explode JSON array files into one row per object, with its ``file_name`` and array ``position``."""
        elements = F.posexplode(json.parse_list("file_text")).alias(
            "position", "element"
        )
        parsed = with_record(
            self._files(*names).select("file_name", elements), "element"
        )
        typed = parsed.filter(F.col(RECORD_COLUMN).isNotNull()).withColumns(
            cast_record_fields(F.col(RECORD_COLUMN), schema)
        )
        return typed.select("file_name", "position", *schema)

    def typed(self, name: str) -> DataFrame:
        """Parse a file with its registered schema. For unknown files, return each object as a ``fields`` map."""
        lookup_names_by_file = {
            lookup.file_name: lookup_name
            for lookup_name, lookup in KEYED_LOOKUPS.items()
        }
        if name in lookup_names_by_file:
            return self.keyed(lookup_names_by_file[name])
        if name in (DIALECT_FILE, LEGACY_DIALECT_FILE):
            return self.dialects(name)
        if name in _SCHEMAS_BY_FILE:
            return self.entries(_SCHEMAS_BY_FILE[name], name)
        objects = F.posexplode(
            F.coalesce(json.parse_list("file_text"), F.array("file_text"))
        ).alias("position", "text")
        return (
            self._files(name)
            .select(objects)
            .select("position", json.parse_record("text").alias("fields"))
        )

    def _last_entries(self, name: str, schema: Schema, *key_columns: str) -> DataFrame:
        last_values = (
            F.max_by(column, "position").alias(column)
            for column in schema
            if column not in key_columns
        )
        return self.entries(schema, name).groupBy(*key_columns).agg(*last_values)

    def customers(self) -> DataFrame:
        """Return customers deduplicated by ID, keeping the last entry."""
        return self._last_entries(CUSTOMER_FILE, CUSTOMER_SCHEMA, "customer_id")

    def tariffs(self) -> DataFrame:
        """Return tariffs deduplicated by price zone, hour of day and day type, keeping the last entry."""
        return self._last_entries(
            TARIFF_FILE, TARIFF_SCHEMA, "price_zone", "hour_of_day", "day_type"
        )

    def carbon_entries(self) -> DataFrame:
        """Return all entries of the grid carbon profile, including duplicates."""
        return self.entries(CARBON_SCHEMA, CARBON_FILE).withColumnRenamed(
            "carbon_intensity_gco2_per_kwh", "gco2_per_kwh"
        )

    def carbon_profile(self) -> DataFrame:
        """Return ``gco2_per_kwh`` deduplicated by price zone and hour of day, keeping the last entry."""
        profile = self._last_entries(
            CARBON_FILE, CARBON_SCHEMA, "price_zone", "hour_of_day"
        )
        return profile.withColumnRenamed(
            "carbon_intensity_gco2_per_kwh", "gco2_per_kwh"
        )

    def _keyed_entries(self, *names: str) -> DataFrame:
        roots = F.explode(json.parse_record("file_text")).alias("root_key", "root")
        entries = F.explode(json.members("root")).alias("entry_name", "entry")
        return (
            self._files(*names)
            .select("file_name", roots)
            .select("file_name", "root_key", entries)
        )

    def keyed(self, name: str) -> DataFrame:
        """Return the named lookup from :data:`KEYED_LOOKUPS`, with one row per entry."""
        lookup = KEYED_LOOKUPS[name]
        entries = with_record(
            self._keyed_entries(lookup.file_name).filter(
                F.col("root_key") == lookup.root
            ),
            "entry",
        )
        typed = entries.withColumns(
            cast_record_fields(F.col(RECORD_COLUMN), lookup.attributes)
        )
        return typed.select(
            F.col("entry_name").alias(lookup.name_column), *lookup.attributes
        )

    def keyed_attributes(self) -> DataFrame:
        """Flatten all keyed lookups into one numeric or text value per attribute, including undeclared attributes."""
        entries = self._keyed_entries(
            *(lookup.file_name for lookup in KEYED_LOOKUPS.values())
        )
        attributes = entries.select(
            "*", F.explode(json.members("entry")).alias("attribute_name", "value")
        )
        dtype = F.schema_of_variant(
            F.from_json("entry", "map<string,variant>")[F.col("attribute_name")]
        )
        is_number = dtype.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        text = F.when(
            dtype.startswith("ARRAY"), F.array_join(json.elements("value"), ",")
        ).otherwise(F.col("value"))
        return attributes.filter(F.col("value").isNotNull()).select(
            "file_name",
            "root_key",
            "entry_name",
            "attribute_name",
            F.when(is_number, F.col("value").try_cast("double")).alias("number_value"),
            F.when(~is_number, text).alias("text_value"),
        )

    def dialects(self, *names: str) -> DataFrame:
        """Return the field names for state of charge, speed and energy, with one row per file and OEM.

        The OEM mapping may be either the top-level JSON object or the first element of an array.
        """
        oems = F.coalesce(
            json.parse_record("file_text"),
            json.members(F.get(json.parse_list("file_text"), 0)),
        )
        entries = self._files(*(names or [DIALECT_FILE])).select(
            "file_name", F.explode(oems).alias("oem", "entry")
        )
        keys = json.members(field("telemetry_fields"))
        units = json.members(field("units"))
        readings = ("soc", "speed", "energy")
        return with_record(entries, "entry").select(
            "file_name",
            "oem",
            *(keys[reading].alias(f"{reading}_key") for reading in readings),
            F.coalesce(field("energy_type"), keys["energy_type"]).alias("energy_type"),
            *(units[reading].alias(f"{reading}_unit") for reading in readings),
            F.array_join(json.elements(field("models")), ",").alias("models"),
        )
