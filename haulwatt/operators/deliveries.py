"""Delivery performance metrics from the ledger.

Deadhead legs have no promised arrival and open legs have no actual arrival, so neither is ever late.
Delivered quantity is not recorded, so "on time in full" (OTIF) reduces to "on time".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, add_seconds, seconds_between, utc_date
from haulwatt.functions.columns import total
from haulwatt.functions.energy import payload_kg
from haulwatt.operators.rows import scalar_aggregate
from haulwatt.operators.weather import RouteWeather, with_rolling_resistance

# Nominal speeds in km/h: a loop is urban distribution, anything else a highway corridor.
LOOP_KMH = 42
CORRIDOR_KMH = 78

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The additive columns of :func:`customer_subtotals`.
LEG_COUNTS = ("leg_count", "open_count", "settled_count", "on_time_count")


def nominal_kmh() -> Column:
    """Return a leg's nominal speed in good weather."""
    return F.when(
        F.col("origin_depot_id") == F.col("dest_depot_id"), LOOP_KMH
    ).otherwise(CORRIDOR_KMH)


def nominal_hours() -> Column:
    """Return a leg's nominal travel time in good weather."""
    return F.col("planned_distance_km") / nominal_kmh()


def _delay_seconds() -> Column:
    return seconds_between("promised_arrival_at", "actual_arrival_at")


def with_delivery_status(legs: DataFrame) -> DataFrame:
    """Derive each leg's status and delay from its timestamps alone, and flag whether the source label agrees."""
    on_time = F.col("actual_arrival_at") <= F.col("promised_arrival_at")
    status = (
        F.when(F.col("actual_arrival_at").isNull(), "open")
        .when(F.col("promised_arrival_at").isNull(), "no_promise")
        .when(on_time, "on_time")
        .otherwise("late")
    )
    return legs.select(
        "dispatch_id",
        "customer_id",
        status.alias("status"),
        _delay_seconds().alias("delay_seconds"),
        seconds_between("dispatched_at", "actual_arrival_at").alias("transit_seconds"),
        F.col("delivered_on_time").eqNullSafe(on_time).alias("label_agrees"),
    )


def estimate_transit(
    legs: DataFrame, weather: RouteWeather, conditions: DataFrame
) -> DataFrame:
    """Estimate each leg's arrival from the weather at dispatch, and its slack against the promised arrival."""
    expected_hours = nominal_hours() * F.col("rolling_resistance")
    expected_arrival = add_seconds("dispatched_at", F.round(expected_hours * HOUR))
    slack = seconds_between(expected_arrival, "promised_arrival_at")
    return with_rolling_resistance(
        weather.attach(legs, "dispatched_at"), conditions
    ).select(
        "dispatch_id",
        "weather_condition",
        nominal_hours().alias("nominal_hours"),
        expected_hours.alias("expected_hours"),
        expected_arrival.alias("expected_arrival_at"),
        slack.alias("slack_seconds"),
        (slack < 0).alias("at_risk"),
    )


def delay_quantiles(legs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute median and tail delays per route, using mergeable sketches with rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("delay", list(DELAY_QUANTILES.values()), accuracy)
    return (
        legs.select("route_id", _delay_seconds().alias("delay"))
        .filter(F.col("delay").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count("*").alias("leg_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def aggregate_operations(
    legs: DataFrame, vehicles: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Aggregate deadhead distance, on-time delivery and fill rate by the ``group_by`` columns."""
    is_loaded = ~F.col("is_deadhead")
    km = F.col("planned_distance_km")
    on_time = F.when(is_loaded, F.col("delivered_on_time"))
    return (
        legs.join(
            vehicles.select("vehicle_id", "payload_capacity_kg"), "vehicle_id", "left"
        )
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("leg_count"),
            total(km).alias("total_km"),
            total(km, ~is_loaded).alias("empty_km"),
            F.try_divide(total(km, ~is_loaded), total(km)).alias("deadhead_ratio"),
            F.count(on_time).alias("settled_count"),
            F.count_if(on_time).alias("on_time_count"),
            F.try_divide(F.count_if(on_time), F.count(on_time)).alias("otif_ratio"),
            F.try_divide(
                total("cargo_weight_kg", is_loaded), total(payload_kg(), is_loaded)
            ).alias("fill_rate"),
            total(F.col("cargo_weight_kg") / 1000 * km, is_loaded).alias("tonne_km"),
        )
    )


def service_levels(
    legs: DataFrame, customers: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Compare each customer's monthly on-time rate with its SLA target.

    Customer records have no SLA tier, so each is assigned the strictest tier that its target meets.
    """
    ranked_tier = F.struct(
        (-F.col("otif_target")).alias("rank"), "sla_tier", "otif_target", "penalty_rate"
    )
    matched_tier = F.array_min(
        F.filter(
            "tiers", lambda tier: tier["otif_target"] <= F.col("sla_otif_target_pct")
        )
    )
    sla_terms = customers.withColumn(
        "tiers", scalar_aggregate(tiers, F.collect_list(ranked_tier))
    ).select(
        "customer_id",
        F.col("sla_otif_target_pct").alias("target_pct"),
        matched_tier.alias("tier"),
    )
    monthly_otif = (
        legs.filter(~F.col("is_deadhead"))
        .dropna(subset=["customer_id", "delivered_on_time"])
        .groupBy(
            "customer_id",
            F.trunc(utc_date("dispatched_at"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("settled_count"),
            F.count_if("delivered_on_time").alias("on_time_count"),
        )
        .withColumn("otif_pct", 100 * F.col("on_time_count") / F.col("settled_count"))
    )
    return monthly_otif.join(sla_terms, "customer_id", "left").select(
        *monthly_otif.columns,
        "target_pct",
        (F.col("otif_pct") < F.col("target_pct")).alias("in_breach"),
        "tier.sla_tier",
        "tier.penalty_rate",
    )


def customer_subtotals(legs: DataFrame, **aggregates: Column) -> DataFrame:
    """Count legs per customer. Open legs are also grouped by their promised arrival, ``due_at``."""
    is_open = F.col("actual_arrival_at").isNull()
    return legs.groupBy(
        "customer_id", F.when(is_open, F.col("promised_arrival_at")).alias("due_at")
    ).agg(
        F.count("*").alias("leg_count"),
        F.count_if(is_open).alias("open_count"),
        F.count("delivered_on_time").alias("settled_count"),
        F.count_if("delivered_on_time").alias("on_time_count"),
        *(value.alias(name) for name, value in aggregates.items()),
    )


def summarise_customer_loads(subtotals: DataFrame, now: Column) -> DataFrame:
    """Roll up :func:`customer_subtotals` into each customer's open, overdue and on-time loads as of ``now``."""
    count_columns = (
        "leg_count",
        "open_count",
        "overdue_count",
        "settled_count",
        "on_time_count",
    )
    return (
        subtotals.filter(F.col("customer_id").isNotNull())
        .withColumn("overdue_count", F.when(F.col("due_at") < now, F.col("open_count")))
        .groupBy("customer_id")
        .agg(*(total(name).alias(name) for name in count_columns))
        .withColumn("otif_ratio", F.try_divide("on_time_count", "settled_count"))
    )
