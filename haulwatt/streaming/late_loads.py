"""Track in-transit loads from the ping and shipment feeds and warn about late deliveries.

A ping and its leg can arrive in either order with unbounded delay, which rules out a watermarked stream-stream join.
Instead, pings are logged and load state is looked up by shipment. In-order pings update a load incrementally. A load
is recomputed from the log only when it is new, has changed or receives an out-of-order ping.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from haulwatt.functions.clock import utc_date
from haulwatt.functions.columns import is_true
from haulwatt.operators import load_progress
from haulwatt.operators.ledger import latest_changes
from haulwatt.operators.load_progress import (
    LOAD_SCHEMA,
    PING_SCHEMA,
    PROGRESS_SCHEMA,
    DISPATCH_COLUMNS,
)
from haulwatt.operators.messages import MESSAGE_ORDER
from haulwatt.operators.rows import union_by_name
from haulwatt.sources.keyed import Changes, KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import to_ddl
from haulwatt.sources.tables import MergedLog, TableGroup
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch

_LOAD_CHANGE_SCHEMA = {**LOAD_SCHEMA, "change_seq": "bigint"}
_LOAD_KEY = ["shipment_id", "dispatch_id"]
_DISPLAY_COLUMNS = (
    "dispatch_id",
    "vehicle_id",
    "customer_id",
    "promised_arrival_at",
    "actual_arrival_at",
)


def union_pings_and_changes(
    telemetry: DataFrame, leg_changes: DataFrame, *shared_columns: str
) -> DataFrame:
    """Union usable pings and leg changes as ``ping`` and ``change`` structs, keeping ``shared_columns``."""
    pings = telemetry.filter(load_progress.is_usable()).select(
        F.struct(*PING_SCHEMA).alias("ping"), *shared_columns
    )
    return union_by_name(
        [
            pings,
            leg_changes.select(
                F.struct(*_LOAD_CHANGE_SCHEMA).alias("change"), *shared_columns
            ),
        ]
    )


class LoadMonitor:
    """Maintains ``load_estimates``, the progress of every leg with a shipment and a promised arrival time."""

    def __init__(self, folder: Location):
        self.log = MergedLog(folder / "load_pings", utc_date("ts"), PING_SCHEMA)
        self._legs = KeyedTable(folder / "load_legs", ["dispatch_id"])
        self._loads = KeyedTable(folder / "load_estimates", _LOAD_KEY)
        self._legs.create_if_missing(StructType.fromDDL(to_ddl(_LOAD_CHANGE_SCHEMA)))
        self._loads.create_if_missing(
            StructType.fromDDL(to_ddl({**LOAD_SCHEMA, **PROGRESS_SCHEMA}))
        )
        self._together = TableGroup(folder / "load_tables", self._legs, self._loads)

    def read(self) -> DataFrame:
        """Return the warnings and latest ETA for each load with at least one ping."""
        loads_with_pings = self._loads.read().filter(F.col("ping_count") > 0)
        metric_columns = "ping_count", "warning_count", "first_warned_at", "driven_km"
        eta = load_progress.estimated_arrival("last.ts").alias("estimated_arrival_at")
        return loads_with_pings.select(*_DISPLAY_COLUMNS, *metric_columns, eta)

    def apply(self, batch: DataFrame) -> None:
        """Apply a micro-batch from :func:`union_pings_and_changes` idempotently."""
        pings, changes = (
            batch.filter(F.col(kind).isNotNull()).select(f"{kind}.*")
            for kind in ("ping", "change")
        )
        with self._together.change():
            writes = [
                partial(self.log.append, pings),
                partial(self._legs.upsert, changes, latest_changes),
            ]
            _, changed_legs = run_concurrently(batch.sparkSession, writes)
            loads = self._touched(pings, changed_legs)
            to_recompute = loads.filter("is_redone").select(*LOAD_SCHEMA)
            to_update = loads.filter("NOT is_redone")
            matched_pings = [load_progress.match_pings_to_loads(to_update, pings)]
            if (
                since := to_recompute.agg(
                    F.unix_micros(F.min("dispatched_at"))
                ).first()[0]
            ) is not None:
                matched_pings.append(
                    load_progress.match_pings_to_loads(
                        to_recompute, self.log.read_since(since)
                    )
                )
            updated = load_progress.update_progress(
                union_by_name([to_update.drop("is_redone"), to_recompute]),
                union_by_name(matched_pings),
            )
            self._loads.put(
                materialize(updated),
                removed=changed_legs.before.filter(load_progress.is_load()),
            )

    def _touched(self, pings: DataFrame, changed_legs: Changes) -> DataFrame:
        """Return the loads affected by a batch with their stored progress. ``is_redone`` flags those to recompute."""
        shipment_ids = union_by_name(
            df.select("shipment_id") for df in (pings, changed_legs.after)
        )
        stored = materialize(self._loads.lookup(shipment_ids))
        # A delivered load has ignored pings after its arrival, so any change invalidates its stored progress.
        in_transit = stored.filter(F.col("actual_arrival_at").isNull()).select(
            *DISPATCH_COLUMNS, *PROGRESS_SCHEMA
        )
        changed_loads = changed_legs.after.filter(load_progress.is_load()).join(
            in_transit, DISPATCH_COLUMNS, "left"
        )
        unchanged_loads = stored.join(changed_legs.after, "dispatch_id", "left_anti")
        loads = union_by_name(
            [unchanged_loads, changed_loads.withColumn("is_changed", F.lit(True))]
        )

        first_new = F.min(F.struct(*MESSAGE_ORDER)).alias("first_new")
        first_pings = (
            load_progress.match_pings_to_loads(loads, pings)
            .groupBy("dispatch_id")
            .agg(first_new)
        )
        is_out_of_order = F.col("first_new") < F.struct("last.ts", "last.event_id")
        needs_recompute = F.col("ping_count").isNull() | is_true(
            is_out_of_order | (F.col("actual_arrival_at") <= F.col("last.ts"))
        )
        affected = loads.join(first_pings, "dispatch_id", "left").filter(
            F.col("is_changed") | F.col("first_new").isNotNull()
        )
        return materialize(
            affected.select(
                *LOAD_SCHEMA, *PROGRESS_SCHEMA, needs_recompute.alias("is_redone")
            )
        )


def late_load_writer(feeds: DataFrame, folder: Location) -> DataStreamWriter:
    """Build a writer that updates a :class:`LoadMonitor` from a :func:`union_pings_and_changes` stream."""
    return foreach_batch(feeds, folder, "load_estimates", LoadMonitor(folder).apply)


def stream_late_load_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Maintain an ETA for each in-transit load and warn when it will miss its promised arrival time."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    feeds = union_pings_and_changes(
        warehouse["telemetry"], warehouse["leg_changes"], "received_at"
    )
    replay = Replay(feeds, "received_at", folder / "replay", rows_per_batch)
    replay.play(partial(late_load_writer, folder=folder), max_batches=max_batches)
    return LoadMonitor(folder).read()
