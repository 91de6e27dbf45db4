"""Persisted per-vehicle time series: daily incremental intervals, trips and sessions, plus repaired counters."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.functions.clock import add_seconds, utc_date
from haulwatt.functions.columns import total
from haulwatt.operators import continuation, meters
from haulwatt.operators.messages import COUNTER_COLUMNS
from haulwatt.operators.rows import union_by_name
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import to_ddl
from haulwatt.sources.tables import Table
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import run_concurrently, resolve_output_folder

_log = logging.getLogger(__name__)

# Start of the fleet's operating day, as an offset from midnight UTC.
DAY_START = timedelta(hours=5, minutes=30)

_OPEN = "open"
_METRIC_SCHEMA = {
    "interval_count": "bigint",
    "distance_km": "double",
    "closed_trips": "bigint",
    "closed_trip_kwh": "double",
    "closed_sessions": "bigint",
    "closed_grid_kwh": "double",
}
_OPEN_STATE_METRICS = {
    "open_trip_event_id": ("open_trip.start_event_id", "string"),
    "open_trip_km": ("open_trip.distance_km", "double"),
    "open_session_event_id": ("open_session.start_event_id", "string"),
    "open_grid_kwh": ("open_session.grid_kwh", "double"),
}

_TimeRange = tuple[datetime, datetime]


def _name(span: _TimeRange) -> str:
    return "/".join(ts.astimezone(UTC).isoformat() for ts in span)


def _day_range(run_date: date) -> _TimeRange:
    start = datetime.combine(run_date, time(), UTC) + DAY_START
    return start, start + timedelta(days=1)


class SeriesTables:
    """The ``intervals``, ``trips`` and ``charge_sessions`` tables, updated incrementally by time range.

    Each table has one partition per run, holding the records that run closed. Open trips and sessions are stored in
    a separate partition, which the latest run overwrites. ``series_state`` stores each vehicle's state after every
    run, along with that run's metrics. It is written last, so a failed run is never recorded as complete.
    """

    def __init__(self, folder: Location):
        self.intervals, self.trips, self.sessions, self.state = (
            Table(folder / name)
            for name in ("intervals", "trips", "charge_sessions", "series_state")
        )

    def runs(self) -> list[_TimeRange]:
        """Return the processed time ranges in chronological order."""
        return sorted(
            tuple(map(datetime.fromisoformat, name.split("/")))
            for name in self.state.parts()
        )

    def run(
        self,
        warehouse: Warehouse,
        start: datetime,
        end: datetime,
        state: DataFrame | None = None,
    ) -> None:
        """Process only the messages in ``[start, end)``. Reruns are idempotent.

        ``state`` is the state after all earlier messages and defaults to the one saved by the previous run. If the
        range contains late-arriving messages that precede other runs, those runs are invalidated and must be rerun.
        """
        other_runs = [span for span in self.runs() if span != (start, end)]
        partition = _name((start, end))
        if end <= start or any(
            start < other_end and other_start < end
            for other_start, other_end in other_runs
        ):
            raise ValueError(
                f"the range {partition} is empty or overlaps another run's"
            )
        earlier, later = (
            [_name(span) for span in other_runs if (span[0] < start) == before]
            for before in (True, False)
        )
        telemetry = warehouse.telemetry_between(start, end)
        if later and telemetry.count() != self._rows_taken(partition):
            for table in (self.state, self.intervals, self.trips, self.sessions):
                table.drop_parts(later)
            later = []
        if state is None and earlier:
            state = self.state.read_part(earlier[-1])
        increment = continuation.extend(telemetry, state)

        def write_partitions(table: Table, df: DataFrame) -> DataFrame:
            if not later:
                table.publish_part(df.filter("is_open"), _OPEN)
            return table.publish_part(df.filter("NOT is_open"), partition)

        writes = [
            partial(self.intervals.publish_part, increment.intervals, partition),
            partial(write_partitions, self.trips, increment.trips),
            partial(write_partitions, self.sessions, increment.sessions),
        ]
        metrics = _aggregate_vehicle_metrics(
            telemetry, *run_concurrently(telemetry.sparkSession, writes)
        )
        zero_filled_metrics = {
            name: F.coalesce(name, F.lit(0)) for name in metrics.columns[1:]
        }
        new_state = increment.state.join(metrics, "vehicle_id", "left").withColumns(
            zero_filled_metrics
        )
        self.state.publish_part(
            new_state.withColumn("run_date", F.lit(start.astimezone(UTC).date())),
            partition,
        )

    def _rows_taken(self, part: str) -> int:
        return (
            self.state.read_part(part).agg(total("row_count")).first()[0]
            if part in self.state.parts()
            else 0
        )

    def summary(self) -> DataFrame:
        """Return the incremental metrics and any open trip or session, per run and vehicle seen up to that run."""
        if not self.state.exists():
            base_schema = {
                "run_date": "date",
                "vehicle_id": "string",
                "last_ts": "timestamp",
                **_METRIC_SCHEMA,
            }
            schema = to_ddl(
                base_schema
                | {name: dtype for name, (_, dtype) in _OPEN_STATE_METRICS.items()}
            )
            return self.state.location.spark.read.schema(schema).parquet()
        open_metrics = (
            F.col(path).alias(name) for name, (path, _) in _OPEN_STATE_METRICS.items()
        )
        last_ts = F.col("last.ts").alias("last_ts")
        return self.state.read().select(
            "run_date", "vehicle_id", last_ts, *_METRIC_SCHEMA, *open_metrics
        )


def _aggregate_vehicle_metrics(
    telemetry: DataFrame, intervals: DataFrame, trips: DataFrame, sessions: DataFrame
) -> DataFrame:
    metric_dfs = [
        telemetry.selectExpr("vehicle_id", "1 AS row_count"),
        intervals.selectExpr(
            "vehicle_id", "1 AS interval_count", "if(is_valid, km, 0) AS distance_km"
        ),
        trips.selectExpr(
            "vehicle_id", "1 AS closed_trips", "energy_kwh AS closed_trip_kwh"
        ),
        sessions.selectExpr(
            "vehicle_id", "1 AS closed_sessions", "grid_kwh AS closed_grid_kwh"
        ),
    ]
    sums = (total(name).alias(name) for name in ("row_count", *_METRIC_SCHEMA))
    return union_by_name(metric_dfs).groupBy("vehicle_id").agg(*sums)


def _pending_days(warehouse: Warehouse, tables: SeriesTables) -> list[date]:
    """Return the days with telemetry, starting at the first that is unprocessed or whose row count has changed."""
    run_date = utc_date(add_seconds("ts", -DAY_START.seconds))
    available = dict(warehouse["telemetry"].groupBy(run_date).count().collect())
    processed = (
        dict(tables.state.read().groupBy("run_date").sum("row_count").collect())
        if tables.state.exists()
        else {}
    )
    first_pending = min(
        (
            day
            for day, row_count in available.items()
            if row_count != processed.get(day)
        ),
        default=date.max,
    )
    return sorted(day for day in available if day >= first_pending)


def continue_series_from_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the daily update of intervals, trips and charging sessions from saved state, without reprocessing history.

    Days start at 05:30 UTC. Processes only ``run_date`` if given, otherwise all pending days, oldest first.
    The resulting tables match ``ping_intervals``, ``trips`` and ``charge_sessions`` computed over all messages so
    far. Returns the incremental metrics and any open trip or session per run and vehicle.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = SeriesTables(resolve_output_folder(spark, out_dir))
    for day in [run_date] if run_date else _pending_days(warehouse, tables):
        tables.run(warehouse, *_day_range(day))
        _log.info("extended the series by %s", day)
    return tables.summary()


def repair_lifetime_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reset_drop: float = meters.RESET_DROP,
) -> DataFrame:
    """Build monotonically non-decreasing odometer and energy counters for each vehicle.

    Counters stay flat during dips, and a meter reset or feed change contributes no increment. The
    ``repaired_counters`` table also includes each message's feed and raw counter values.
    """
    repaired = meters.repair_counters(
        Warehouse(spark, data_dir)["telemetry"], reset_drop
    )
    return (
        Table(resolve_output_folder(spark, out_dir) / "repaired_counters")
        .publish(repaired)
        .drop(*COUNTER_COLUMNS)
    )
