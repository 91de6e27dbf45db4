"""Stream the ledger's CDC feed. Upserts keep the highest sequence number, so no watermark is needed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulwatt.functions.clock import add_seconds
from haulwatt.operators.deliveries import (
    LEG_COUNTS,
    summarise_customer_loads,
    customer_subtotals,
)
from haulwatt.operators.ledger import latest_changes
from haulwatt.operators.rows import scalar_aggregate, union_by_name
from haulwatt.sources.keyed import Changes, KeyedTable
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import LEG_SCHEMA
from haulwatt.sources.tables import Table, TableGroup
from haulwatt.sources.warehouse import Warehouse
from haulwatt.sources.workspace import resolve_output_folder
from haulwatt.streaming.replay import Replay
from haulwatt.streaming.sinks import foreach_batch

_IMAGE_COLUMNS = tuple(
    dict.fromkeys(
        ["dispatch_id", "change_seq", "change_type", "changed_at", *LEG_SCHEMA]
    )
)


def current_legs(folder: Location) -> KeyedTable:
    """Return the table holding each leg's latest row image, bucketed by ``dispatch_id``."""
    return KeyedTable(folder / "current_legs", ["dispatch_id"])


def _build_leg_images(changes: DataFrame) -> DataFrame:
    """Select row images and add ``last_heard_at`` to track a leg's latest change time, including superseded changes."""
    return changes.select(*_IMAGE_COLUMNS, F.col("changed_at").alias("last_heard_at"))


def _apply(legs: KeyedTable, changes: DataFrame) -> Changes:
    return legs.upsert(
        _build_leg_images(changes),
        partial(latest_changes, last_heard_at=F.max("last_heard_at")),
    )


def leg_table_writer(changes: DataFrame, folder: Location) -> DataStreamWriter:
    """Build a writer that upserts into ``current_legs``. Each batch reads only files that may contain its legs."""
    legs = current_legs(folder)
    legs.create_if_missing(_build_leg_images(changes).schema)
    return foreach_batch(changes, folder, "current_legs", partial(_apply, legs))


def _compute_subtotals(legs: DataFrame) -> DataFrame:
    return customer_subtotals(legs, last_heard_at=F.max("last_heard_at"))


def _update_subtotals(subtotals: DataFrame, changed_legs: Changes) -> DataFrame:
    """Subtract the before-image counts from the subtotals and add the after-image counts.

    The as-of time never decreases, so a customer's overdue legs can be collapsed into one row with a shared ``due_at``.
    """
    retractions = _compute_subtotals(changed_legs.before).withColumns(
        {name: -F.col(name) for name in LEG_COUNTS}
    )
    as_of = scalar_aggregate(
        union_by_name(
            df.select("last_heard_at") for df in (subtotals, changed_legs.after)
        ),
        F.max("last_heard_at"),
    )
    due_at = F.when(F.col("due_at") < F.col("now"), add_seconds("now", -1)).otherwise(
        F.col("due_at")
    )
    return (
        union_by_name([subtotals, retractions, _compute_subtotals(changed_legs.after)])
        .withColumn("now", as_of)
        .groupBy("customer_id", due_at.alias("due_at"))
        .agg(
            *(F.sum(name).alias(name) for name in LEG_COUNTS),
            F.max("now").alias("last_heard_at"),
        )
        .filter(F.col("leg_count") > 0)
    )


def customer_standing_writer(changes: DataFrame, folder: Location) -> DataStreamWriter:
    """Build a writer that maintains ``current_legs`` and ``customer_otif`` as of the feed's latest change time.

    Each batch updates the customer subtotals incrementally, reading only the legs it changes.
    """
    legs = current_legs(folder)
    subtotals = Table(folder / "customer_counts")
    otif = Table(folder / "customer_otif")
    table_group = TableGroup(folder / "customer_otif_tables", legs, subtotals)

    def compute_otif() -> DataFrame:
        counts = subtotals.read()
        return summarise_customer_loads(
            counts, now=scalar_aggregate(counts, F.max("last_heard_at"))
        )

    def process_batch(batch: DataFrame) -> None:
        with table_group.change():
            subtotals.publish(_update_subtotals(subtotals.read(), _apply(legs, batch)))
        otif.publish(compute_otif())

    legs.create_if_missing(_build_leg_images(changes).schema)
    subtotals.create_if_missing(_compute_subtotals(legs.read()).schema)
    otif.create_if_missing(compute_otif().schema)
    return foreach_batch(changes, folder, "customer_otif", process_batch)


def stream_apply_leg_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Upsert the change feed into the legs table, tolerating out-of-order and duplicate messages."""
    folder = resolve_output_folder(spark, out_dir)
    replay = Replay(
        Warehouse(spark, data_dir)["leg_changes"],
        "received_at",
        folder / "replay",
        rows_per_batch,
    )
    replay.play(partial(leg_table_writer, folder=folder), max_batches=max_batches)
    return current_legs(folder).read().select(*_IMAGE_COLUMNS)


def stream_customer_otif(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Maintain each customer's open, overdue and on-time load metrics from the change feed."""
    folder = resolve_output_folder(spark, out_dir)
    replay = Replay(
        Warehouse(spark, data_dir)["leg_changes"],
        "received_at",
        folder / "replay",
        rows_per_batch,
    )
    replay.play(
        partial(customer_standing_writer, folder=folder), max_batches=max_batches
    )
    return Table(folder / "customer_otif").read()
