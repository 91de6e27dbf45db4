"""Reschedule observed charging to the lowest-cost or lowest-carbon hours in which each vehicle is parked.

Stays (parking windows) compete for chargers only if they overlap at the same depot. Each group of overlapping stays
is therefore solved as an independent minimum-cost flow problem, with all groups processed in one pass. The plan
allocates as much energy as charger capacity allows, at minimum cost. A task holds one narrow row per stay in its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import HOUR, seconds_between
from haulwatt.functions.columns import is_finite, is_true
from haulwatt.operators import charger_flow
from haulwatt.operators.charging import with_grid_rates
from haulwatt.operators.rows import split_by_period, union_by_name
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.sources.workspace import materialize, ship_module_with_tasks

ship_module_with_tasks(charger_flow)

# The rate column that each objective minimises.
OBJECTIVES = {"cost": "price_sek_per_kwh", "carbon": "gco2_per_kwh"}

_SESSION_KEY = "start_event_id"
_NEGLIGIBLE_KWH = 1e-9
_TASKS_PER_CORE = 4


def _build_charge_requests(
    sessions: DataFrame,
    legs: DataFrame,
    depots: DataFrame,
    pack_limits: DataFrame,
    now: Column,
) -> DataFrame:
    """Return one row per session that drew energy, with its ``power_kw`` and departure time ``leaves_at``."""
    departures = legs.select(
        "vehicle_id", F.col("dispatched_at").alias("started_at"), "dispatch_id"
    )
    vehicle_series = Series(["vehicle_id"], ["started_at", _SESSION_KEY, "dispatch_id"])
    duration = seconds_between("started_at", "ended_at")
    drew_energy = (F.col("grid_kwh") > 0) & (duration > 0)
    stays = vehicle_series.with_next(
        union_by_name([materialize(sessions), departures])
    ).where(drew_energy)
    # The observed mean power already reflects the charger in use and the charging taper.
    power = F.least(
        F.col("grid_kwh") * HOUR / duration, "max_charger_power_kw", "pack_limit_kw"
    )
    return (
        stays.join(
            depots.select("depot_id", "charger_count", "max_charger_power_kw"),
            "depot_id",
        )
        .join(pack_limits, "vehicle_id", "left")
        .select(
            _SESSION_KEY,
            "vehicle_id",
            "depot_id",
            "price_zone",
            "charger_count",
            "started_at",
            "ended_at",
            F.greatest("ended_at", F.coalesce("next.started_at", now)).alias(
                "leaves_at"
            ),
            power.alias("power_kw"),
            F.col("grid_kwh").alias("needed_kwh"),
        )
    )


def _with_overlap_group(requests: DataFrame) -> DataFrame:
    """Add ``group``: the key of the first session in each chain of overlapping stays at a depot."""
    depot_series = Series(["depot_id"], ["started_at", _SESSION_KEY])
    with_latest_departure = depot_series.with_earlier(
        requests, taken_until=MergeableAggregate(F.max, F.col("leaves_at"))
    )
    group_start = F.when(
        ~is_true(F.col("started_at") < F.col("taken_until")),
        F.struct(*depot_series.order),
    )
    with_group_start = materialize(
        with_latest_departure.withColumns({"opens": group_start, "opened": group_start})
    )
    return depot_series.carry_forward(with_group_start, "opened").withColumn(
        "group", F.coalesce("opens", "opened")[_SESSION_KEY]
    )


def _allocate_energy(
    requests: DataFrame, rates: tuple[DataFrame, DataFrame], objective: str
) -> DataFrame:
    """Return the ``kwh`` allocated to each session in each hour."""
    can_charge = (F.col("power_kw") > 0) & is_finite("needed_kwh")
    time_columns = F.unix_micros("started_at").alias("arrives"), F.unix_micros(
        "leaves_at"
    ).alias("leaves")
    columns = (
        "group",
        _SESSION_KEY,
        "price_zone",
        "charger_count",
        "power_kw",
        "needed_kwh",
    )
    stays = materialize(
        _with_overlap_group(requests.where(can_charge)).select(*columns, *time_columns)
    )
    hour = F.explode(
        F.sequence(F.lit(0), F.lit(charger_flow.HOURS_PER_WEEK - 1))
    ).alias("hour_of_week")
    group_hours = stays.where(F.col("group") == F.col(_SESSION_KEY)).select(
        F.col("group").alias(_SESSION_KEY), "price_zone", hour
    )
    with_rates = with_grid_rates(
        group_hours.withColumn(
            "hour_start", F.timestamp_seconds(F.col("hour_of_week") * HOUR)
        ),
        *rates,
    )
    weekly_rates = with_rates.select(
        _SESSION_KEY,
        "hour_of_week",
        F.col(OBJECTIVES[objective]).cast("double").alias("rate"),
    )
    # Set the partition count explicitly: the data is small but compute-heavy, so AQE would coalesce it into one task.
    num_partitions = _TASKS_PER_CORE * max(
        stays.sparkSession.sparkContext.defaultParallelism, stays.rdd.getNumPartitions()
    )
    known_rates = materialize(weekly_rates.where(is_finite("rate"))).repartition(
        num_partitions, _SESSION_KEY
    )
    cogrouped = (
        stays.repartition(num_partitions, "group")
        .groupBy("group")
        .cogroup(known_rates.groupBy(_SESSION_KEY))
    )
    planned = cogrouped.applyInPandas(charger_flow.plan_group, charger_flow.PLAN_SCHEMA)
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    return planned.groupBy(_SESSION_KEY, hour_start).agg(F.sum("kwh").alias("kwh"))


def _observed_rates(
    requests: DataFrame, rates: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Return the time-weighted mean of each rate over a session's observed charging period, ignoring null rates."""
    session_hours = split_by_period(
        requests, "started_at", "ended_at", HOUR
    ).withColumnRenamed("period_start", "hour_start")

    def time_weighted_mean(rate_column: str) -> Column:
        known_seconds = F.when(F.col(rate_column).isNotNull(), F.col("period_seconds"))
        return (
            F.sum(F.col(rate_column).cast("double") * known_seconds)
            / F.sum(known_seconds)
        ).alias(f"observed_{rate_column}")

    return (
        with_grid_rates(session_hours, *rates)
        .groupBy(_SESSION_KEY)
        .agg(*map(time_weighted_mean, OBJECTIVES.values()))
    )


def plan_charging(
    sessions: DataFrame,
    legs: DataFrame,
    depots: DataFrame,
    pack_limits: DataFrame,
    tariffs: DataFrame,
    carbon_profile: DataFrame,
    now: Column,
    objective: str = "cost",
) -> DataFrame:
    """Reschedule depot sessions into one row per session and planned hour, with planned and observed cost and CO2.

    A vehicle is parked until its next dispatch or session, or until ``now`` if there is none. Total energy is
    preserved: demand with no available charger has ``is_placed`` false and a null ``hour_start``.
    Hours with a missing rate are used only as a last resort, and amounts derived from that rate are null.
    """
    if objective not in OBJECTIVES:
        raise ValueError(
            f"objective must be one of {list(OBJECTIVES)}, not {objective!r}"
        )
    requests = materialize(
        _build_charge_requests(sessions, legs, depots, pack_limits, now)
    )
    rates = (tariffs, carbon_profile)
    allocated = materialize(_allocate_energy(requests, rates, objective))
    energy_balance = requests.select(_SESSION_KEY, "needed_kwh").union(
        allocated.select(_SESSION_KEY, -F.col("kwh"))
    )
    unmet_demand = energy_balance.groupBy(_SESSION_KEY).agg(
        F.sum("needed_kwh").alias("kwh")
    )
    plan = union_by_name([allocated, unmet_demand]).where(
        F.col("kwh") > _NEGLIGIBLE_KWH
    )
    enriched_plan = plan.join(requests, _SESSION_KEY).join(
        _observed_rates(requests, rates), _SESSION_KEY
    )
    kwh, (price, intensity) = F.col("kwh"), OBJECTIVES.values()
    return with_grid_rates(enriched_plan, *rates).select(
        _SESSION_KEY,
        "vehicle_id",
        "depot_id",
        "hour_start",
        F.col("hour_start").isNotNull().alias("is_placed"),
        "power_kw",
        kwh.alias("grid_kwh"),
        (kwh * F.col(price)).alias("planned_cost_sek"),
        (kwh * F.col(f"observed_{price}")).alias("observed_cost_sek"),
        (kwh * F.col(intensity) / 1000).alias("planned_co2_kg"),
        (kwh * F.col(f"observed_{intensity}") / 1000).alias("observed_co2_kg"),
    )
