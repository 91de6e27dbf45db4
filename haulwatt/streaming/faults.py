"""Streaming fault report processing: episode detection and throttling of repeated alerts.

In-order reports are grouped in the micro-batch they arrive in, using Spark's keyed state. An event-time timeout
evicts the state of inactive faults. Late reports are counted at their event time: the batch operator recomputes
only the affected fault from a report log, starting at the first group that the late report could change.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from haulwatt.functions.clock import MICROS_PER_SECOND, seconds_between, utc_date
from haulwatt.functions.message import MAX_DELAY_SECONDS
from haulwatt.operators.alerts import (
    EPISODE_GAP_SECONDS,
    FAULT_KEY,
    REPEAT_SECONDS,
    find_episodes,
    explode_alert_codes,
    throttle,
)
from haulwatt.operators.rows import (
    broadcast_if_small,
    key_pushdown_filter,
    union_by_name,
)
from haulwatt.sources.keyed import KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import to_ddl
from haulwatt.sources.tables import MergedLog
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    ship_module_with_tasks,
)
from haulwatt.streaming import bursts
from haulwatt.streaming.bursts import Sessionizer
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import (
    get_batch_partition,
    foreach_batch_with_id,
    write_once,
)

ship_module_with_tasks(bursts)

_REPORT_SCHEMA = {"vehicle_id": "string", "code": "string", "ts": "timestamp"}

# A group is keyed by its first report. The gap that closes it is measured from ``waits_from``.
_GROUP_SCHEMA = {**_REPORT_SCHEMA, "waits_from": "timestamp", "report_count": "bigint"}


class ReportGroups(ABC):
    """Base class that maintains the table ``name``, with one row per group of a fault's consecutive reports."""

    name: str
    grouping: Sessionizer

    def __init__(self, folder: Location):
        self.folder = folder
        self.log = MergedLog(
            folder / f"{self.name}_log", utc_date("ts"), _REPORT_SCHEMA, ["vehicle_id"]
        )
        self.table = KeyedTable(folder / self.name, list(_REPORT_SCHEMA))
        self.table.create_if_missing(StructType.fromDDL(to_ddl(_GROUP_SCHEMA)))

    @abstractmethod
    def derive(self, fault_reports: DataFrame) -> DataFrame:
        """Group reports using the batch operator. The input may contain duplicates."""

    def announce(
        self,
        new_groups: DataFrame,
        recomputed_groups: DataFrame,
        stale_groups: DataFrame,
        batch_id: int,
    ) -> None:
        """Hook called before the table is updated, with new in-order groups and any corrections for late data."""

    def writer(self, telemetry: DataFrame) -> DataStreamWriter:
        """Return the writer that maintains the table. Clock skew cannot advance its watermark past ``received_at``."""
        event_times = telemetry.select(F.least("ts", "received_at").alias("clock"))
        watermarked = event_times.withWatermark("clock", f"{MAX_DELAY_SECONDS} seconds")
        fault_reports = explode_alert_codes(telemetry).select(
            *FAULT_KEY, F.unix_micros("ts").alias("at")
        )
        # Spark drops rows behind the watermark. Reports have a null ``clock``, so the watermark only drives timeouts.
        report_times = union_by_name(
            [
                watermarked.where(F.col("clock").isNull()),
                fault_reports.mapInArrow(
                    bursts.gather_times, bursts.REPORT_TIMES_SCHEMA
                ),
            ]
        )
        grouped = report_times.groupBy(*FAULT_KEY).applyInPandasWithState(
            partial(self.grouping.follow),
            bursts.GROUPED_TIMES_SCHEMA,
            bursts.STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        return foreach_batch_with_id(
            grouped, self.folder, self.name, self._apply
        ).outputMode("update")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.withColumn("earliest", F.get("times", 0)))
        fault_count, min_late_micros = batch.agg(
            F.count("*"), F.min(F.when(F.isnull("groups"), F.col("earliest")))
        ).first()
        if not fault_count:
            return
        first_micros, last_micros, report_count = (F.col("group")[i] for i in range(3))
        timestamps = (
            F.timestamp_micros(micros)
            for micros in (
                first_micros,
                first_micros if self.grouping.counts_from_first else last_micros,
            )
        )
        in_order_groups = batch.withColumn("group", F.explode("groups")).select(
            *FAULT_KEY, *timestamps, report_count, "earliest"
        )
        in_order_groups = in_order_groups.toDF(*_GROUP_SCHEMA, "earliest")
        new_reports = batch.withColumn("at", F.explode("times")).select(
            *FAULT_KEY, F.timestamp_micros("at").alias("ts")
        )

        def upsert_groups() -> None:
            recomputed_groups = stale_groups = in_order_groups.select(
                *_GROUP_SCHEMA
            ).limit(0)
            if min_late_micros is not None:
                recomputed_groups, stale_groups = self._repaired(
                    batch.where(F.isnull("groups")), new_reports, min_late_micros
                )
            self.announce(
                in_order_groups.where(F.unix_micros("ts") >= F.col("earliest")),
                recomputed_groups,
                stale_groups,
                batch_id,
            )
            self.table.put(
                union_by_name([in_order_groups, recomputed_groups]),
                removed=None if min_late_micros is None else stale_groups,
            )

        run_concurrently(
            self.folder.spark, [upsert_groups, partial(self.log.append, new_reports)]
        )

    def _repaired(
        self, late_faults: DataFrame, new_reports: DataFrame, min_late_micros: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the recomputed groups for faults with late reports, and the stale stored groups they replace."""
        late_faults = late_faults.select(*FAULT_KEY, "earliest")
        ends_at = F.unix_micros("waits_from") + self.grouping.pause
        is_recent = F.col("waits_from") > F.timestamp_micros(
            F.lit(min_late_micros - self.grouping.pause)
        )
        stored_groups = self.table.lookup(late_faults, is_recent)
        stale_groups = materialize(
            stored_groups.join(late_faults, FAULT_KEY)
            .where(ends_at > F.col("earliest"))
            .select(*_GROUP_SCHEMA)
        )
        start_times = union_by_name(
            [
                stale_groups.select(*FAULT_KEY, F.unix_micros("ts").alias("earliest")),
                late_faults,
            ]
        )
        lower_bounds = broadcast_if_small(
            start_times.groupBy(*FAULT_KEY).agg(F.min("earliest").alias("since"))
        )
        logged_reports = self.log.read_since(
            start_times.agg(F.min("earliest")).first()[0]
        )
        candidate_reports = union_by_name(
            [
                logged_reports.where(key_pushdown_filter(late_faults, "vehicle_id")),
                new_reports,
            ]
        )
        fault_reports = materialize(
            candidate_reports.join(lower_bounds, FAULT_KEY).where(
                F.unix_micros("ts") >= F.col("since")
            )
        )
        return (
            materialize(self.derive(fault_reports).toDF(*_GROUP_SCHEMA)),
            stale_groups,
        )


class FaultEpisodes(ReportGroups):
    """Maintains fault episodes. A late report can extend an episode or merge two."""

    name = "fault_episodes"
    grouping = Sessionizer(
        EPISODE_GAP_SECONDS * MICROS_PER_SECOND + 1, counts_from_first=False
    )

    def derive(self, fault_reports: DataFrame) -> DataFrame:
        return find_episodes(fault_reports).drop("lit_seconds")

    def read(self) -> DataFrame:
        """Return one row per episode detected so far."""
        episodes = self.table.read().withColumnsRenamed(
            {"ts": "started_at", "waits_from": "last_seen_at"}
        )
        duration_seconds = seconds_between("started_at", "last_seen_at").alias(
            "lit_seconds"
        )
        return episodes.select(
            *FAULT_KEY, "started_at", "last_seen_at", duration_seconds, "report_count"
        )


class PassedAlerts(ReportGroups):
    """Maintains the reports that pass the alert throttle.

    Each is also emitted once to the append-only ``alert_feed`` with ``action`` set to ``pass``. A late report can
    shift subsequent throttle windows, in which case the feed gets corrections that withdraw alerts and pass others.
    """

    name = "passed_alerts"
    grouping = Sessionizer(REPEAT_SECONDS * MICROS_PER_SECOND, counts_from_first=True)

    def derive(self, fault_reports: DataFrame) -> DataFrame:
        return throttle(fault_reports).select(
            *_REPORT_SCHEMA,
            F.col("ts").alias("waits_from"),
            F.col("suppressed_after") + 1,
        )

    def announce(
        self,
        new_groups: DataFrame,
        recomputed_groups: DataFrame,
        stale_groups: DataFrame,
        batch_id: int,
    ) -> None:
        entries = [
            (new_groups, "pass", False),
            (
                recomputed_groups.join(stale_groups, list(_REPORT_SCHEMA), "left_anti"),
                "pass",
                True,
            ),
            (
                stale_groups.join(recomputed_groups, list(_REPORT_SCHEMA), "left_anti"),
                "withdraw",
                True,
            ),
        ]
        feed = union_by_name(
            df.select(
                *_REPORT_SCHEMA,
                F.lit(action).alias("action"),
                F.lit(is_correction).alias("is_correction"),
            )
            for df, action, is_correction in entries
        )
        write_once(
            feed.write.parquet,
            get_batch_partition(self.folder / "alert_feed", batch_id),
        )

    def read(self) -> DataFrame:
        """Return one row per passed alert, with the number of reports suppressed since the previous one."""
        # Throttling bounds the window partition size to 96 rows per fault per day.
        suppressed_count = F.lag(F.col("report_count") - 1, default=0).over(
            Window.partitionBy(*FAULT_KEY).orderBy("ts")
        )
        return self.table.read().select(
            *_REPORT_SCHEMA, suppressed_count.alias("suppressed_before")
        )


def episode_writer(telemetry: DataFrame, folder: Location) -> DataStreamWriter:
    """Return a writer that maintains the ``fault_episodes`` table."""
    return FaultEpisodes(folder).writer(telemetry)


def throttle_writer(telemetry: DataFrame, folder: Location) -> DataStreamWriter:
    """Return a writer that maintains the ``passed_alerts`` table and appends to ``alert_feed``."""
    return PassedAlerts(folder).writer(telemetry)


def _replay_alerts(
    spark: SparkSession, data_dir: str, folder: Location, rows_per_batch: int | None
) -> Replay:
    alerts = Warehouse(spark, data_dir)["telemetry"].select(
        "vehicle_id", "ts", "alerts", "received_at"
    )
    return Replay(alerts, "received_at", folder / "replay", rows_per_batch)


def stream_fault_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Sessionize streaming fault reports into episodes, including episodes that are still active."""
    folder = resolve_output_folder(spark, out_dir)
    replay = _replay_alerts(spark, data_dir, folder, rows_per_batch)
    replay.play(partial(episode_writer, folder=folder), max_batches=max_batches)
    return FaultEpisodes(folder).read()


def stream_throttle_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Emit an alert when a fault is first seen and then at most every 15 minutes, counting suppressed reports."""
    folder = resolve_output_folder(spark, out_dir)
    replay = _replay_alerts(spark, data_dir, folder, rows_per_batch)
    replay.play(partial(throttle_writer, folder=folder), max_batches=max_batches)
    return PassedAlerts(folder).read()
