"""Daily distance and energy per vehicle, updated incrementally by scheduled loads."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.functions.clock import utc_midnight, utc_date
from haulwatt.functions.columns import total
from haulwatt.operators.messages import COUNTER_COLUMNS, intervals, message_schema
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import resolve_output_folder
from haulwatt.streaming.revisions import RevisableTable

_log = logging.getLogger(__name__)


class DailyUsage(RevisableTable):
    """One row per vehicle and day with at least one message, summing the valid intervals that start on that day."""

    name = "daily_usage"
    log_schema = message_schema(*COUNTER_COLUMNS)
    keys = ("vehicle_id",)
    first_column = "first_ts"

    def derive(self, log_rows: DataFrame, prior_results: DataFrame | None) -> DataFrame:
        is_valid = F.col("is_valid")
        return (
            intervals(log_rows)
            .groupBy("vehicle_id", utc_date("ts").alias("report_date"))
            .agg(
                F.count_if(is_valid).alias("interval_count"),
                total("km", is_valid).alias("distance_km"),
                total("kwh", is_valid).alias("energy_kwh"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    def covers_until(self) -> Column:
        return F.col("last_ts")

    def redo_from(self) -> Column:
        """Recompute from the preceding message's day, because a new message ends that message's interval."""
        return F.max(F.when(F.col("first_ts") < F.col("earliest"), F.col("first_ts")))


def _count_rows_per_day(
    telemetry: DataFrame, loaded_counts: dict[date, int]
) -> dict[date, int]:
    """Count rows per receipt date. Dates before the last loaded one are rescanned only if the total count differs."""

    def count_by_day(df: DataFrame) -> dict[date, int]:
        return dict(df.groupBy("received_on").count().collect())

    if loaded_counts:
        counts = loaded_counts | count_by_day(
            telemetry.filter(
                F.col("received_at") >= utc_midnight(F.lit(max(loaded_counts)))
            )
        )
        if sum(counts.values()) == telemetry.count():
            return counts
    return count_by_day(telemetry)


def incremental_daily_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_increments: int | None = None,
) -> DataFrame:
    """Load telemetry one receipt date at a time, recomputing the vehicle-days affected by late messages.

    Each loaded increment is recorded with its row count in a marker file under ``loaded/``. Later runs skip it
    unless more rows have since arrived for that date.
    """
    folder = resolve_output_folder(spark, out_dir)
    usage = DailyUsage(folder)
    marker_dir = folder / "loaded"
    telemetry = Warehouse(spark, data_dir)["telemetry"].select(
        *usage.log_schema, "received_at"
    )
    telemetry = telemetry.withColumn("received_on", utc_date("received_at"))
    marker_parts = (
        name.split("_") for name in marker_dir.names() if name.endswith("_rows")
    )
    loaded_counts = dict(
        sorted(
            (date.fromisoformat(day), int(row_count))
            for day, row_count, _ in marker_parts
        )
    )
    marker_names = {
        day: f"{day}_{row_count}_rows"
        for day, row_count in _count_rows_per_day(telemetry, loaded_counts).items()
    }
    if pending_days := sorted(
        day
        for day, marker in marker_names.items()
        if not (marker_dir / marker).exists()
    )[:max_increments]:
        # Stage all pending increments in a single scan of the source.
        is_pending = (
            F.col("received_at") >= utc_midnight(F.lit(pending_days[0]))
        ) & F.col("received_on").isin(pending_days)
        increments = Table(folder / "increments").publish(
            telemetry.filter(is_pending), partition_by=["received_on"]
        )
        for day in pending_days:
            usage.absorb(increments.filter(F.col("received_on") == day))
            (marker_dir / marker_names[day]).create_text("")
            _log.info("loaded increment %s", marker_names[day])
    return usage.read().filter(F.col("interval_count") > 0).drop("first_ts", "last_ts")
