"""Keep the ledger consistent when the change feed's producer restarts and resets its sequence numbers.

The feed has no restart marker. However, ``change_seq`` strictly increases while a producer is running, so a new *run*
starts wherever it fails to increase in send order. A leg is therefore keyed by its run and ``dispatch_id``.

A late-arriving change can extend a run, create one between two others, or split one in two, but can never merge
runs. A run therefore keeps its ``run_id`` as long as it contains its original first change, and legs are recomputed
only for runs that split. Run numbers are assigned at read time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from haulwatt.functions.clock import utc_date
from haulwatt.operators.rows import last_per, union_by_name
from haulwatt.operators.series import MergeableAggregate, Series
from haulwatt.plans.reporting import report
from haulwatt.sources.keyed import KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import LEG_CHANGE_SCHEMA, to_ddl
from haulwatt.sources.tables import MergedLog, Table, TableGroup
from haulwatt.sources.workspace import materialize
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch

_IMAGE_SCHEMA = {
    "dispatch_id": "string",
    **{
        name: data_type
        for name, data_type in LEG_CHANGE_SCHEMA.items()
        if name != "received_at"
    },
}
_LEG_KEY = ["dispatch_id", "run_id"]
_POSITION_TYPE = "struct<sent_at bigint, change_seq bigint, dispatch_id string>"

# Treat the whole feed as a single series. It is still split into segments like any other series.
_FEED_SERIES = Series(["feed"], ["place"])


def _place() -> Column:
    return (
        F.struct(F.unix_micros("ts"), "change_seq", "dispatch_id")
        .cast(_POSITION_TYPE)
        .alias("place")
    )


def _at(position: Row) -> Column:
    return F.struct(*map(F.lit, position)).cast(_POSITION_TYPE)


def _materialize_feed_series(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("feed", F.lit(0)))


class RunLedger:
    """Maintains the ``producer_runs`` table (each run's ``first`` and ``last`` feed position) and ``run_legs``."""

    def __init__(self, folder: Location, sent_at: str = "changed_at"):
        """Open or create the tables. ``sent_at`` is the name of the feed's send timestamp column."""
        self.log = MergedLog(
            folder / "change_log", utc_date("ts"), {"ts": "timestamp", **_IMAGE_SCHEMA}
        )
        self._runs = Table(folder / "producer_runs")
        self._legs = KeyedTable(folder / "run_legs", _LEG_KEY)
        self._runs.create_if_missing(
            StructType.fromDDL(
                f"run_id string, first {_POSITION_TYPE}, last {_POSITION_TYPE}"
            )
        )
        self._legs.create_if_missing(
            StructType.fromDDL(to_ddl({"run_id": "string", **_IMAGE_SCHEMA}))
        )
        self._together = TableGroup(folder / "run_tables", self._runs, self._legs)
        self._sent_at = sent_at

    def apply(self, batch: DataFrame) -> None:
        """Apply a micro-batch of changes idempotently."""
        changes = batch.select(
            F.col(self._sent_at).cast("timestamp").alias("ts"), *_IMAGE_SCHEMA
        )
        if (earliest := changes.agg(F.min(_place())).first()[0]) is None:
            return
        self.log.append(changes)
        with self._together.change():
            positions, is_affected = self._disturbed(changes, earliest)
            existing_runs = self._runs.read()
            runs = self._found(positions, existing_runs.filter(is_affected))
            split_runs = existing_runs.join(
                runs.selectExpr("split_from AS run_id"), "run_id", "left_semi"
            )
            if (
                recompute_from := split_runs.agg(F.min("first")).first()[0]
            ) is not None:
                changes = union_by_name([changes, self._logged_from(recompute_from)])
            self._upsert(
                self._with_runs(changes, runs),
                None if recompute_from is None else split_runs,
            )
            self._runs.publish(
                union_by_name(
                    [
                        existing_runs.filter(~is_affected),
                        runs.select(*existing_runs.columns),
                    ]
                )
            )

    def _logged_from(self, position: Row) -> DataFrame:
        return self.log.read_since(position.sent_at).filter(_place() >= _at(position))

    def _disturbed(self, changes: DataFrame, earliest: Row) -> tuple[DataFrame, Column]:
        """Return the feed positions to process and a predicate matching the runs they affect.

        In-order batches skip the log. Otherwise, it is read from the position preceding ``earliest``.
        """
        latest = self._runs.read().agg(F.max("last")).first()[0]
        if latest is None or latest <= earliest:
            return changes.select(_place()), F.col("last") >= _at(latest or earliest)
        preceding = self.log.read_before(earliest.sent_at).filter(
            _place() < _at(earliest)
        )
        start = preceding.agg(F.max(_place())).first()[0] or earliest
        return self._logged_from(start).select(_place()), F.col("last") >= _at(start)

    def _found(self, positions: DataFrame, affected_runs: DataFrame) -> DataFrame:
        """Group positions into runs. An existing run's endpoints represent its changes outside ``positions``."""
        endpoints = [
            affected_runs.selectExpr(f"{bound} AS place", f"run_id AS {bound}_of")
            for bound in ("first", "last")
        ]
        run_id_aggs = {
            name: MergeableAggregate(F.max, F.col(name))
            for name in ("first_of", "last_of")
        }
        distinct_positions = (
            union_by_name([*endpoints, positions])
            .groupBy("place")
            .agg(*(F.max(name).alias(name) for name in run_id_aggs))
        )
        bound_aggs = {
            "first": MergeableAggregate(F.min, F.col("place")),
            "last": MergeableAggregate(F.max, F.col("place")),
        }
        is_increasing = F.col("next.place.change_seq") > F.col("place.change_seq")
        runs = _FEED_SERIES.runs(
            _materialize_feed_series(distinct_positions),
            [],
            is_increasing,
            F.lit(True),
            **bound_aggs,
            **run_id_aggs,
        )
        new_id = F.concat_ws(
            " ",
            F.lit(self._runs.version()),
            "first.sent_at",
            "first.change_seq",
            "first.dispatch_id",
        )
        id_columns = F.coalesce("first_of", new_id).alias("run_id"), F.nullif(
            "last_of", "first_of"
        ).alias("split_from")
        return materialize(runs.select(*bound_aggs, *id_columns))

    @staticmethod
    def _with_runs(changes: DataFrame, runs: DataFrame) -> DataFrame:
        run_starts = runs.select(
            F.col("first").alias("place"), F.struct("first", "run_id").alias("run")
        )
        deduplicated = changes.select(
            _place(), F.lit(True).alias("is_change"), *_IMAGE_SCHEMA
        ).dropDuplicates(["place"])
        forward_filled = Series(["feed"], ["place", "is_change"]).carry_forward(
            _materialize_feed_series(union_by_name([run_starts, deduplicated])), "run"
        )
        return materialize(
            forward_filled.filter("is_change").select("run.run_id", *_IMAGE_SCHEMA)
        )

    def _upsert(self, leg_images: DataFrame, split_runs: DataFrame | None) -> None:
        if split_runs is not None:
            stale_legs = materialize(
                self._legs.lookup(leg_images).join(split_runs, "run_id", "left_semi")
            )
            self._legs.put(stale_legs.limit(0), removed=stale_legs)
        self._legs.upsert(
            leg_images, partial(last_per, keys=_LEG_KEY, order=["change_seq"])
        )

    def _numbered(self) -> tuple[DataFrame, DataFrame]:
        runs, legs = self._together.read()
        numbered = Series(["feed"], ["first"]).numbered(
            _materialize_feed_series(runs), "run_number"
        )
        return numbered.withColumn("run_number", F.col("run_number").cast("int")), legs

    def legs(self) -> DataFrame:
        """Return the change with the highest ``change_seq`` for each ``run_number`` and ``dispatch_id``."""
        runs, legs = self._numbered()
        return legs.join(runs, "run_id").select("run_number", *_IMAGE_SCHEMA)

    def runs(self) -> DataFrame:
        """Return each run's first and last send time, leg count and open leg count."""
        runs, legs = self._numbered()
        open_count = F.count_if(F.col("actual_arrival_at").isNull()).alias("open_count")
        time_bounds = (
            F.timestamp_micros(f"{bound}.sent_at").alias(f"{bound}_sent_at")
            for bound in ("first", "last")
        )
        counts = legs.groupBy("run_id").agg(F.count("*").alias("leg_count"), open_count)
        return runs.join(counts, "run_id").select(
            "run_number", *time_bounds, "leg_count", "open_count"
        )


def run_ledger_writer(
    changes: DataFrame, folder: Location, sent_at: str = "changed_at"
) -> DataStreamWriter:
    """Build a writer that updates a :class:`RunLedger` from any stream of leg changes."""
    return foreach_batch(changes, folder, "run_legs", RunLedger(folder, sent_at).apply)


def replay_legs_across_runs(
    feed: DataFrame,
    folder: Location,
    sent_at: str = "changed_at",
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Replay a stored change feed into a :class:`RunLedger` in ``received_at`` order and return its legs.

    Writes each run's time range and leg counts to ``run_report``. Later calls resume and pick up new changes.
    """
    replay = Replay(feed, "received_at", folder / "replay", rows_per_batch)
    replay.play(
        partial(run_ledger_writer, folder=folder, sent_at=sent_at),
        max_batches=max_batches,
    )
    ledger = RunLedger(folder, sent_at)
    report(folder, "run_report", ledger.runs())
    return ledger.legs()
