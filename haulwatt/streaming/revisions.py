"""Incrementally maintained results of scheduled loads that stay exact despite late or duplicate rows.

Distance and energy depend on row order, which a late row changes retroactively. A scheduled load
has no state store, so its state is kept in tables: a log of the projected input rows, and result
rows that each cover a time range of one key's series. A batch recomputes only the affected keys,
starting from the first affected range, and reads and rewrites only those days. Recomputation uses
the batch operators, so it shares their logic and skew handling. A per-key summary is used in place
of the stored results, so older days are read only for keys with a late row.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatt.functions.clock import utc_date
from haulwatt.functions.columns import is_true
from haulwatt.operators.rows import broadcast_if_small, last_per, union_by_name
from haulwatt.sources.paths import Location
from haulwatt.sources.schemas import Schema
from haulwatt.sources.tables import DailyTable, MergedLog, Table, collect_distinct_days
from haulwatt.sources.workspace import materialize


class RevisableTable(ABC):
    """A result table where each row is derived from one key's log rows from ``first_column`` to ``covers_until``.

    Log rows contain the ``keys`` columns and a ``ts`` timestamp.
    """

    name: str
    log_schema: Schema
    keys: Sequence[str]
    first_column: str

    def __init__(self, folder: Location):
        self.log = MergedLog(
            folder / f"{self.name}_log", utc_date("ts"), self.log_schema
        )
        self.table = DailyTable(folder / self.name, utc_date(self.first_column))
        self._summary = Table(folder / f"{self.name}_summary")

    @abstractmethod
    def derive(self, log_rows: DataFrame, prior_results: DataFrame | None) -> DataFrame:
        """Compute results from possibly duplicated log rows, given the same keys' ``prior_results``, if any."""

    @abstractmethod
    def covers_until(self) -> Column:
        """Return an inclusive upper bound on the timestamps of a result row's log rows."""

    @abstractmethod
    def redo_from(self) -> Column:
        """Aggregate a key's results into the time to recompute from for a new row at ``earliest``, or null."""

    def summarize(self, results: DataFrame) -> DataFrame:
        """Return summary rows that can replace a key's full results unless :meth:`is_late` holds for a new row."""
        return last_per(results, self.keys, [self.first_column])

    def is_late(self) -> Column:
        """Return whether a new row at ``earliest`` may affect results that a summary row does not cover."""
        return F.col("earliest") <= F.col(self.first_column)

    def read(self) -> DataFrame:
        """Return the results for all batches ingested so far."""
        return (
            self.table.read()
            if self.table.exists()
            else self.derive(self.log.read_days([]), None)
        )

    def summary(self) -> DataFrame:
        """Return the summary. It is versioned in step with the results and rebuilt if a failure left it stale."""
        if not self.table.exists():
            return self.summarize(self.read())
        if self._summary.version() < self.table.version():
            return self._summary.publish(self.summarize(self.table.read()))
        return self._summary.read()

    def absorb(self, batch: DataFrame) -> None:
        """Append a batch to the log and update the results. This operation is idempotent."""
        batch = batch.select(*self.log_schema)
        self.log.append(batch)
        if self.table.exists():
            self._revise(batch)
        else:
            self.table.replace_days(self.derive(self.log.read_days(), None))
            self.summary()

    def _revise(self, batch: DataFrame) -> None:
        keys, summary = list(self.keys), self.summary()
        per_day = batch.groupBy(*keys, utc_date("ts").alias("day")).agg(
            F.min("ts").alias("ts")
        )
        range_aggs = F.min("ts").alias("earliest"), F.collect_list("day").alias("days")
        batch_ranges = materialize(per_day.groupBy(*keys).agg(*range_aggs))
        late_keys = (
            batch_ranges.join(summary, keys).filter(self.is_late()).select(*keys)
        )
        existing = summary
        if not late_keys.isEmpty():
            late_key_history = self.table.read().join(late_keys, keys, "left_semi")
            existing = materialize(
                union_by_name(
                    [summary.join(late_keys, keys, "left_anti"), late_key_history]
                )
            )
        recompute_ranges = materialize(
            existing.join(batch_ranges, keys, "right")
            .groupBy(*keys, "earliest", "days")
            .agg(F.least("earliest", self.redo_from()).alias("since"))
        )
        cutoffs = broadcast_if_small(recompute_ranges.select(*keys, "since"))
        is_stale = is_true(F.col(self.first_column) >= F.col("since"))
        covered_days = F.sequence(
            utc_date(self.first_column), utc_date(self.covers_until())
        ).alias("days")
        affected = union_by_name(
            [
                recompute_ranges.select("days"),
                existing.join(cutoffs, keys).filter(is_stale).select(covered_days),
            ]
        )
        days = collect_distinct_days(affected.select(F.explode("days")))

        log_rows = (
            self.log.read_days(days)
            .join(cutoffs, keys)
            .filter(F.col("ts") >= F.col("since"))
            .drop("since")
        )
        recomputed = materialize(
            self.derive(
                log_rows, existing.join(cutoffs, keys).filter(~is_stale).drop("since")
            )
        )

        def replace_stale_rows(results: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    results.join(cutoffs, keys, "left").filter(~is_stale).drop("since"),
                    recomputed,
                ]
            )

        self.table.replace_days(replace_stale_rows(self.table.read_days(days)), days)
        self._summary.publish(self.summarize(replace_stale_rows(existing)))
