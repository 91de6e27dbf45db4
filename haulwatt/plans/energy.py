"""Energy consumption and charging jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.functions.columns import total
from haulwatt.operators import charge_planning, charging, consumption, tariffs, vehicles
from haulwatt.operators.rows import scalar_aggregate
from haulwatt.operators.weather import RouteWeather
from haulwatt.plans.reporting import report
from haulwatt.sources.paths import Location
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import resolve_output_folder


def energy_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kWh per km from the cumulative counters at vehicle, OEM and fleet grain."""
    return consumption.efficiency_by_grain(Warehouse(spark, data_dir)["telemetry"])


def expected_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered energy with the consumption predicted from distance, load and weather, per vehicle and day."""
    warehouse = Warehouse(spark, data_dir)
    return consumption.compare_to_expected(
        warehouse["telemetry"], warehouse["vehicles"], RouteWeather.of(warehouse)
    )


def fit_consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each OEM's unloaded consumption rate and load penalty to replace the planning assumptions."""
    warehouse = Warehouse(spark, data_dir)
    return consumption.fit_consumption_rates(
        warehouse["telemetry"], warehouse["vehicles"], RouteWeather.of(warehouse)
    )


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consumption, speed and delays across weather conditions, relative to clear weather."""
    warehouse = Warehouse(spark, data_dir)
    return consumption.summarise_by_weather(
        warehouse["telemetry"], warehouse["legs"], RouteWeather.of(warehouse)
    )


def charge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct charging sessions and compute their energy by integrating power over time, allowing for taper."""
    return charging.find_sessions(Warehouse(spark, data_dir)["telemetry"])


def fast_charge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast-charging share of sessions and energy, per OEM and battery chemistry."""
    return charging.fast_share(
        charge_sessions(spark, data_dir), Warehouse(spark, data_dir)["vehicles"]
    )


def charging_hour_slices(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Split charging energy at hour boundaries and join each hour's tariff and grid carbon intensity."""
    warehouse = Warehouse(spark, data_dir)
    rate_lookups = warehouse.lookups.tariffs(), warehouse.lookups.carbon_profile()
    return charging.hourly_charging(
        warehouse["telemetry"], warehouse["depots"], *rate_lookups, time_zone
    )


def charging_cost_emissions(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Aggregate charging cost, emissions and peak-tariff share by day and price zone."""
    return charging.cost_and_emissions(
        charging_hour_slices(spark, data_dir, time_zone), time_zone
    )


def write_power_statement(
    warehouse: Warehouse, folder: Location, time_zones: Sequence[str] = ("UTC",)
) -> DataFrame:
    """Overwrite ``power_statement`` with the depots' electricity statements in each given time zone."""
    quarter_hourly_df = charging.depot_energy_by_quarter_hour(
        warehouse["telemetry"], warehouse["depots"]
    )
    statement_df = tariffs.power_statement(
        quarter_hourly_df, warehouse.lookups.tariffs(), time_zones
    )
    return Table(folder / "power_statement").publish(statement_df)


def depot_power_statement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_zones: Sequence[str] = ("Europe/Stockholm", "Asia/Kolkata"),
) -> DataFrame:
    """Build each depot's daily electricity statement in the tariff's local time.

    Reports energy, cost, the peak-demand hour and the equivalent cost under UTC pricing. DST transition
    days are 23 or 25 hours long, and a time zone may have a half-hour UTC offset.
    """
    return write_power_statement(
        Warehouse(spark, data_dir), resolve_output_folder(spark, out_dir), time_zones
    )


def charger_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the concurrent charging sessions at each depot with its number of chargers."""
    warehouse = Warehouse(spark, data_dir)
    return charging.occupancy(
        charging.depot_sessions(warehouse["telemetry"], warehouse["depots"]),
        warehouse["depots"],
    )


def select_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a charger for each vehicle at each depot, subject to depot and battery pack limits."""
    warehouse = Warehouse(spark, data_dir)
    pack_limits_df = vehicles.pack_limits(
        warehouse["vehicles"], warehouse.lookups.keyed("battery_specs")
    )
    return charging.choose_chargers(
        pack_limits_df, warehouse["depots"], warehouse.lookups.keyed("charger_types")
    )


def plan_cheapest_charging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objective: str = "cost",
) -> DataFrame:
    """Reschedule each depot's charging to the cheapest or lowest-carbon hours while vehicles are parked.

    ``objective`` is cost or carbon. The plan respects each depot's charger count and power cap and each
    battery pack's limit. Writes the schedule to ``charging_plan`` and the savings to ``charging_plan_report``.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    telemetry_df = warehouse["telemetry"]
    depots_df = warehouse["depots"]
    lookups = warehouse.lookups
    plan_df = Table(folder / "charging_plan").publish(
        charge_planning.plan_charging(
            charging.depot_sessions(telemetry_df, depots_df),
            warehouse["legs"],
            depots_df,
            vehicles.pack_limits(warehouse["vehicles"], lookups.keyed("battery_specs")),
            lookups.tariffs(),
            lookups.carbon_profile(),
            now=scalar_aggregate(telemetry_df, F.max("ts")),
            objective=objective,
        )
    )
    savings_df = plan_df.agg(
        total("grid_kwh", F.col("is_placed")).alias("placed_kwh"),
        total("grid_kwh", ~F.col("is_placed")).alias("unplaced_kwh"),
        total(F.col("observed_cost_sek") - F.col("planned_cost_sek")).alias(
            "saved_sek"
        ),
        total(F.col("observed_co2_kg") - F.col("planned_co2_kg")).alias("saved_co2_kg"),
    )
    report(folder, "charging_plan_report", savings_df)
    return plan_df
