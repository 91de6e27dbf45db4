"""Per-vehicle running state in Spark's state store that stays exact despite late or duplicate messages.

Each micro-batch is range-partitioned by vehicle and time, and each task pre-aggregates its messages into *segments*.
This spreads a skewed vehicle across the cluster, so its state update receives only a few rows. In-order segments are
merged into the state without reading any stored data other than the current state table.

A late message changes deltas that have already been counted. Messages are therefore also appended to a log, and the
state to ``savepoints`` at each new hour. Only vehicles with a late message are recomputed, from the savepoint for that
message's hour. A query cannot write back to its own state store, so the stored totals are reset to zero and the table
adds them to the recomputed ``base``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial, reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from haulwatt.functions.clock import utc_date
from haulwatt.operators.rows import (
    broadcast_if_small,
    last_per,
    key_pushdown_filter,
    union_by_name,
)
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import Schema
from haulwatt.sources.tables import MergedLog, Table
from haulwatt.sources.workspace import (
    run_concurrently,
    materialize,
    ship_module_with_tasks,
)
from haulwatt.streaming import stretches
from haulwatt.streaming.sinks import foreach_batch
from haulwatt.streaming.stretches import (
    PERIOD_MICROS,
    STATE_SCHEMA,
    SEGMENT_SCHEMA,
    StateAggregator,
)

ship_module_with_tasks(stretches)

_SORT_COLUMNS = ("vehicle_id", "at", "event_id")
_SAVEPOINT_SCHEMA = {
    "vehicle_id": "string",
    "ts": "timestamp",
    "state": "string",
    "totals": "array<double>",
}


def get_state_field(path: str, type_name: str) -> Column:
    """Extract a field from the JSON ``state`` column by its dotted path, such as ``last.at``."""
    names = path.split(".")
    schema = reduce(
        lambda inner, name: f"struct<`{name}` {inner}>", reversed(names), type_name
    )
    return reduce(getitem, names, F.from_json("state", schema))


def _period_start(period_column: str) -> Column:
    return F.timestamp_micros(F.col(period_column) * PERIOD_MICROS)


class VehicleStateTracker(ABC):
    """Maintain the table ``name``, with one row per vehicle, from messages matching ``log_schema``."""

    name: str
    log_schema: Schema

    def __init__(self, folder: Location, initial_states: DataFrame | None = None):
        """``initial_states`` holds the initial state per ``vehicle_id`` as JSON in its ``start`` column."""
        self.table = Table(folder / self.name)
        self._folder = folder
        self.log = MergedLog(
            folder / f"{self.name}_log", utc_date("ts"), self.log_schema, ["vehicle_id"]
        )
        self.savepoints = MergedLog(
            folder / f"{self.name}_savepoints",
            utc_date("ts"),
            _SAVEPOINT_SCHEMA,
            ["vehicle_id"],
        )
        self._tally = self.tally(
            to_arrow_schema(
                self._prepared(self.log.read_days([])).drop("vehicle_id").schema
            )
        )
        self._starts = initial_states
        if not self.table.exists():
            empty_df = self.savepoints.read_days([]).withColumn("base", F.col("totals"))
            if initial_states is None:
                self.table.create_if_missing(self._described(empty_df).schema)
            else:
                self.table.publish(
                    self._described(
                        union_by_name(
                            [
                                empty_df,
                                initial_states.withColumnRenamed("start", "state"),
                            ]
                        )
                    )
                )

    @abstractmethod
    def tally(self, schema: pa.Schema) -> StateAggregator:
        """Return the state aggregator for messages with the given schema."""

    @abstractmethod
    def readings(self) -> list[Column | str]:
        """Return the message columns that the aggregator needs in addition to the timestamp and event ID."""

    @abstractmethod
    def columns(self, totals: dict[str, Column]) -> list[Column]:
        """Return the output columns, derived from ``state`` and ``totals``, which includes ``message_count``."""

    def read(self) -> DataFrame:
        """Return the current table without the internal columns that only the next batch needs."""
        return self.table.read().drop("base")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the streaming writer that maintains the table. A retried batch rewrites the same states."""
        log_rows = messages.select(*self.log_schema)
        segments = (
            self._prepared(log_rows)
            .repartitionByRange(*_SORT_COLUMNS)
            .mapInArrow(self._tally.condense, SEGMENT_SCHEMA)
        )
        if self._starts is None:
            with_initial_state = segments.withColumn(
                "start", F.lit(None).cast("string")
            )
        else:
            with_initial_state = segments.join(self._starts, "vehicle_id", "left")
        states = with_initial_state.groupBy("vehicle_id").applyInPandasWithState(
            partial(self._tally.follow),
            STATE_SCHEMA,
            "state string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return foreach_batch(
            union_by_name([states, log_rows]), self._folder, self.name, self._apply
        ).outputMode("update")

    def _prepared(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            "vehicle_id", F.unix_micros("ts").alias("at"), "event_id", *self.readings()
        )

    def _described(self, states: DataFrame) -> DataFrame:
        names = ("message_count", *self._tally.measures)
        totals = {
            name: F.coalesce(F.get("totals", index), F.lit(0.0))
            for index, name in enumerate(names)
        }
        return states.select("vehicle_id", *self.columns(totals), "base")

    @staticmethod
    def _with_totals(states: DataFrame) -> DataFrame:
        state_totals = get_state_field("totals", "array<double>")
        return states.withColumn(
            "totals",
            F.coalesce(
                F.zip_with("base", state_totals, lambda a, b: a + b), state_totals
            ),
        )

    def _apply(self, batch: DataFrame) -> None:
        batch = materialize(batch)
        current = self.table.read()
        late = batch.where(F.col("late_in_period").isNotNull())
        append_to_log = partial(
            self.log.append,
            batch.where(F.col("event_id").isNotNull()).select(*self.log_schema),
        )
        _, (first_late_period,) = run_concurrently(
            self._folder.spark, [append_to_log, late.agg(F.min("late_in_period")).first]
        )

        state_updates = batch.where(F.col("state").isNotNull()).select(
            "vehicle_id", "state", "opens_period"
        )
        states = self._with_totals(
            current.select("vehicle_id", "base").join(
                state_updates, "vehicle_id", "right"
            )
        )
        if first_late_period is not None:
            states = materialize(
                union_by_name(
                    [states, self._repaired(late, first_late_period * PERIOD_MICROS)]
                )
            )
        latest, snapshots = (
            states.where(F.col("opens_period").isNull() == is_latest)
            for is_latest in (True, False)
        )
        updated = union_by_name(
            [current.join(latest, "vehicle_id", "left_anti"), self._described(latest)]
        )
        savepoints = snapshots.withColumn("ts", _period_start("opens_period")).select(
            *_SAVEPOINT_SCHEMA
        )
        run_concurrently(
            self._folder.spark,
            [
                partial(self.savepoints.append, savepoints),
                partial(self.table.publish, updated),
            ],
        )

    def _repaired(self, late: DataFrame, since_micros: int) -> DataFrame:
        """Recompute each affected vehicle's state from its late period onward. No row before ``since_micros`` is read."""
        cutoffs = broadcast_if_small(
            late.select("vehicle_id", _period_start("late_in_period").alias("since"))
        )
        vehicle_filter = key_pushdown_filter(late, "vehicle_id")

        def read_since_cutoff(log: MergedLog) -> DataFrame:
            log_rows = log.read_since(since_micros).where(vehicle_filter)
            return log_rows.join(cutoffs, "vehicle_id").where(
                F.col("ts") >= F.col("since")
            )

        # Recomputing saves a period's state again. Messages are append-only, so the highest message count is correct.
        ends_before_cutoff = F.coalesce(
            get_state_field("last.at", "long") < F.unix_micros("since"), F.lit(True)
        )
        savepoints = (
            read_since_cutoff(self.savepoints)
            .where(ends_before_cutoff)
            .selectExpr("vehicle_id", "state start", "totals base")
        )
        initial_states = (
            []
            if self._starts is None
            else [self._starts.join(cutoffs, "vehicle_id", "left_semi")]
        )
        base_states = last_per(
            union_by_name([savepoints, *initial_states]),
            ["vehicle_id"],
            [F.get("base", 0)],
        )
        messages = self._prepared(read_since_cutoff(self.log)).repartitionByRange(
            *_SORT_COLUMNS
        )
        segments = messages.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            self._tally.condense, SEGMENT_SCHEMA
        )
        by_vehicle = segments.join(
            base_states.drop("base"), "vehicle_id", "left"
        ).groupBy("vehicle_id")
        aggregator = self._tally
        recomputed = by_vehicle.applyInPandas(
            lambda key, pdf: aggregator.redo(key, pdf), STATE_SCHEMA
        )
        states = recomputed.join(base_states.drop("start"), "vehicle_id", "left")
        return self._with_totals(states).withColumn("base", F.col("totals"))
