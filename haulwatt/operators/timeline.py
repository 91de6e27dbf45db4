"""Vehicle activity timelines: operating states, intervals, trips, events and snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import (
    DAY,
    HOUR,
    period_index,
    add_seconds,
    seconds_between,
    utc_date,
)
from haulwatt.functions.columns import is_true, map_lookup, true_condition_names, total
from haulwatt.functions.message import (
    DRIVING_COLUMNS,
    PING_SECONDS,
    STATE_COLUMNS,
    TRUCK,
    is_driving,
    is_timer,
    operating_state,
)
from haulwatt.operators.messages import (
    BY_VEHICLE,
    COUNTER_COLUMNS,
    IDENTITY_COLUMNS,
    MESSAGE_ORDER,
    RAW_BY_VEHICLE,
    distinct_messages,
    prepare_for_pairing,
    intervals,
    select_message_columns,
    interval_metrics,
    valid_intervals,
)
from haulwatt.operators.rows import (
    first_per,
    last_per,
    scalar_aggregate,
    split_by_period,
)
from haulwatt.operators.series import MergeableAggregate, Series

MILESTONE_KM = 50


def label_states(telemetry: DataFrame) -> DataFrame:
    """Label each message with its operating state, clearing the stale speed and trip IDs of parked vehicles."""
    trip_id_cols = ("shipment_id", "customer_id", "driver_id")
    is_parked = operating_state().isin("charging", "idle")
    return distinct_messages(
        telemetry, *STATE_COLUMNS, "speed_kmh", *trip_id_cols
    ).select(
        *IDENTITY_COLUMNS,
        operating_state().alias("operating_state"),
        F.when(is_parked, 0.0).otherwise(F.col("speed_kmh")).alias("speed_kmh"),
        *(F.when(~is_parked, F.col(name)).alias(name) for name in trip_id_cols),
    )


def describe_intervals(telemetry: DataFrame) -> DataFrame:
    """Return the deltas for each pair of consecutive messages, labelled with the earlier message's state."""
    attribute_cols = ("cargo_weight_kg", "charge_power_kw", "route_id")
    intervals_df = intervals(
        telemetry, *STATE_COLUMNS, *attribute_cols, "driver_id", ahead=["soc_pct"]
    )
    return intervals_df.filter(F.col("next").isNotNull()).select(
        "event_id",
        "vehicle_id",
        F.col("ts").alias("start_ts"),
        F.col("next.ts").alias("end_ts"),
        "seconds",
        "km",
        "kwh",
        (F.col("next.soc_pct") - F.col("soc_pct")).alias("soc_change"),
        operating_state().alias("operating_state"),
        *attribute_cols,
        F.when(is_driving(), F.col("driver_id")).alias("driver_id"),
        "is_valid",
    )


def find_trips(telemetry: DataFrame) -> DataFrame:
    """Sessionize consecutive driving messages on the same route into trips, each ending at the following message.

    Trips are derived from state because the live feed has no ignition events. Reporting gaps do not end a trip.
    """
    metrics = interval_metrics()
    trips = RAW_BY_VEHICLE.runs(
        prepare_for_pairing(
            telemetry, *COUNTER_COLUMNS, *DRIVING_COLUMNS, "driver_id", "shipment_id"
        ),
        ahead=[*COUNTER_COLUMNS, *DRIVING_COLUMNS],
        member=is_driving(),
        continues=(F.col("next.route_id") == F.col("route_id"))
        & ~F.col("next.is_charging"),
        start=MergeableAggregate(
            F.min, F.struct(*MESSAGE_ORDER, "route_id", "driver_id", "shipment_id")
        ),
        ended_at=MergeableAggregate(F.max, F.coalesce("next.ts", "ts")),
        is_open=MergeableAggregate(F.max, F.col("next").isNull()),
        message_count=MergeableAggregate(F.sum, F.lit(1)),
        distance_km=MergeableAggregate(
            F.sum, F.when(metrics["is_valid"], metrics["km"]).otherwise(0.0)
        ),
        energy_kwh=MergeableAggregate(
            F.sum, F.when(metrics["is_valid"], metrics["kwh"]).otherwise(0.0)
        ),
    )
    return trips.select(
        F.col("start.event_id").alias("start_event_id"),
        "vehicle_id",
        "start.route_id",
        "start.driver_id",
        "start.shipment_id",
        F.col("start.ts").alias("started_at"),
        "ended_at",
        "is_open",
        "message_count",
        "distance_km",
        "energy_kwh",
    )


def snapshots_as_of(
    telemetry: DataFrame,
    hours_back: Sequence[int] = (0,),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each vehicle's latest message at each ``hours_back`` offset from ``as_of`` (default: the latest ``ts``)."""
    reading_cols = (
        "latitude",
        "longitude",
        "soc_pct",
        "state_of_health_pct",
        "cumulative_energy_kwh",
        "cumulative_distance_km",
        "route_id",
    )
    reference_ts = F.lit(as_of) if as_of else scalar_aggregate(telemetry, F.max("ts"))
    snapshot_times = F.array(
        *(add_seconds("as_of", -hours * HOUR) for hours in hours_back)
    )
    candidates_df = (
        select_message_columns(telemetry, *STATE_COLUMNS, *reading_cols)
        .withColumn("as_of", reference_ts)
        .withColumn("as_of", F.explode(snapshot_times))
        .filter(F.col("ts") <= F.col("as_of"))
    )
    return last_per(candidates_df, ["as_of", "vehicle_id"], MESSAGE_ORDER).select(
        "as_of",
        "vehicle_id",
        "event_id",
        "ts",
        seconds_between("ts", "as_of").alias("age_seconds"),
        operating_state().alias("operating_state"),
        *reading_cols,
    )


def infer_triggers(telemetry: DataFrame) -> DataFrame:
    """Infer ignition, driver and charging events from state transitions between timer pings."""
    timer_pings = telemetry.filter(is_timer()).withColumn("is_driving", is_driving())
    state_cols = ("is_driving", "is_charging", "driver_id")
    paired_df = BY_VEHICLE.with_previous(
        distinct_messages(timer_pings, "vehicle_type", *state_cols), *state_cols
    )

    def transitions_to(flag_col: str, value: bool) -> Column:
        return (F.col(flag_col) == value) & (F.col(f"previous.{flag_col}") != value)

    has_driver = F.col("vehicle_type") == TRUCK
    trigger_conditions = {
        "IGNITION_ON": transitions_to("is_driving", True),
        "IGNITION_OFF": transitions_to("is_driving", False),
        "DRIVER_LOGIN": transitions_to("is_driving", True) & has_driver,
        "DRIVER_LOGOUT": transitions_to("is_driving", False) & has_driver,
        "CHARGING_STARTED": transitions_to("is_charging", True),
        "CHARGING_STOPPED": transitions_to("is_charging", False),
    }
    driver_by_trigger = {
        "DRIVER_LOGIN": F.col("driver_id"),
        "DRIVER_LOGOUT": F.col("previous.driver_id"),
    }
    return paired_df.withColumn(
        "derived_trigger", F.explode(true_condition_names(trigger_conditions))
    ).select(
        "event_id",
        "derived_trigger",
        "vehicle_id",
        "ts",
        map_lookup("derived_trigger", driver_by_trigger).alias("driver_id"),
    )


def odometer_tenths() -> Column:
    """Return the odometer reading in integer tenths of a kilometre, its native resolution."""
    return F.round(F.col("cumulative_distance_km") * 10).try_cast("long")


def with_milestones(messages: DataFrame, every_km: int = MILESTONE_KM) -> DataFrame:
    """Add ``milestone`` (the number reached) and ``is_milestone`` (a new one was reached) to deduplicated messages.

    Each feed uses its own first odometer reading as the baseline, since readings jump between feeds. Integer
    arithmetic in tenths of a kilometre, the odometer's resolution, keeps milestone boundaries exact.
    """
    history_df = Series(["vehicle_id", "ingested_by"], MESSAGE_ORDER).with_earlier(
        messages.withColumn("_odometer", odometer_tenths()),
        _start=MergeableAggregate(
            F.min,
            F.when(
                F.col("_odometer").isNotNull(), F.struct(*MESSAGE_ORDER, "_odometer")
            ),
        ),
        _furthest=MergeableAggregate(F.max, F.col("_odometer")),
    )

    def count_milestones(odometer_col: str) -> Column:
        return F.floor(
            (F.col(odometer_col) - F.col("_start._odometer")) / (every_km * 10)
        )

    milestone_exprs = {
        "milestone": count_milestones("_odometer"),
        "is_milestone": is_true(
            count_milestones("_odometer") > count_milestones("_furthest")
        ),
    }
    return history_df.withColumns(milestone_exprs).select(
        *messages.columns, *milestone_exprs
    )


def find_milestones(telemetry: DataFrame, every_km: int = MILESTONE_KM) -> DataFrame:
    """Return the messages at which a vehicle completes another ``every_km`` kilometres."""
    odometer_df = telemetry.filter(F.col("cumulative_distance_km").isNotNull())
    flagged_df = with_milestones(
        distinct_messages(odometer_df, "ingested_by", "cumulative_distance_km"),
        every_km,
    )
    return flagged_df.filter("is_milestone").select(
        "event_id",
        "vehicle_id",
        "ingested_by",
        "ts",
        "cumulative_distance_km",
        "milestone",
    )


def downsample(telemetry: DataFrame) -> DataFrame:
    """Keep the first timer ping of each reporting interval and all non-timer messages, preserving input columns.

    ``stands_for`` is the number of distinct messages that each output row represents.
    """
    bucket_seconds = F.coalesce(
        map_lookup("vehicle_type", PING_SECONDS), F.lit(PING_SECONDS[TRUCK])
    )
    bucket_keys = {
        "_period": F.when(is_timer(), period_index("ts", bucket_seconds)),
        "_event": F.when(~is_true(is_timer()), F.col("event_id")),
    }
    messages = telemetry.distinct().withColumns(bucket_keys)
    downsampled_df = first_per(
        messages,
        ["vehicle_id", "vehicle_type", *bucket_keys],
        MESSAGE_ORDER,
        stands_for=F.count("*"),
    )
    return downsampled_df.select(*telemetry.columns, "stands_for")


def recent_messages(
    telemetry: DataFrame, vehicle_types: Sequence[str], days: int, clock: DataFrame
) -> DataFrame:
    """Return distinct messages for ``vehicle_types`` newer than the latest ``ts`` in ``clock`` minus ``days`` x 24 hours."""
    cutoff_ts = scalar_aggregate(clock, add_seconds(F.max("ts"), -days * DAY))
    return telemetry.filter(
        F.col("vehicle_type").isin(*vehicle_types) & (F.col("ts") > cutoff_ts)
    ).distinct()


def daily_time_by_state(telemetry: DataFrame) -> DataFrame:
    """Aggregate driving, charging and idle time per vehicle and day.

    Weights by duration, not message count, because messages arrive in bursts. Intervals spanning midnight are prorated.
    """
    intervals_df = valid_intervals(telemetry, *DRIVING_COLUMNS).filter(
        F.col("seconds") > 0
    )
    total_seconds = F.sum("period_seconds")
    driving_seconds = total("period_seconds", is_driving())
    charging_seconds = total("period_seconds", F.col("is_charging"))
    return (
        split_by_period(intervals_df, "ts", "next.ts", DAY)
        .groupBy("vehicle_id", utc_date("period_start").alias("report_date"))
        .agg(
            driving_seconds.alias("driving_seconds"),
            charging_seconds.alias("charging_seconds"),
            (total_seconds - driving_seconds - charging_seconds).alias("idle_seconds"),
            (driving_seconds / total_seconds).alias("driving_share"),
            (charging_seconds / total_seconds).alias("charging_share"),
            F.sum(F.col("km") * F.col("period_seconds") / F.col("seconds")).alias(
                "distance_km"
            ),
        )
    )


def active_counts(telemetry: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct vehicles, drivers and shipments in driving messages per hour, per day and overall.

    A single pass builds hourly HLL sketches, which are merged for the coarser grains. At 14 bits the
    standard error is under one percent, and small counts are exact.
    """
    entities = ("vehicle", "driver", "shipment")
    hourly_sketches = (
        telemetry.filter(is_driving())
        .groupBy(period_index("ts", HOUR).alias("hour"))
        .agg(
            *(
                F.hll_sketch_agg(f"{name}_id", sketch_bits).alias(name)
                for name in entities
            )
        )
    )
    first_hour_of_day = F.col("hour") - F.pmod("hour", F.lit(24))
    period_by_grain = F.create_map(
        F.lit("hour"),
        "hour",
        F.lit("day"),
        first_hour_of_day,
        F.lit("all"),
        F.lit(None),
    )
    return (
        hourly_sketches.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.timestamp_seconds(
                F.min(F.coalesce("period", first_hour_of_day)) * HOUR
            ).alias("period_start"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_count")
                for name in entities
            ),
        )
        .drop("period")
    )
