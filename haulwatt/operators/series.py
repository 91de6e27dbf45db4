"""Skew-resistant window calculations over ordered rows per key.

``Window.partitionBy("vehicle_id")`` sends all rows of a vehicle to one task. This module instead
samples rows as cut points, which range-partition each key's series into consecutive segments, and
runs windows per segment. The number of cut points is proportional to a key's row count: a typical
vehicle gets none, while a hot key is spread across the cluster, even if its rows share one timestamp.
Sampling only determines the boundaries. Every row is processed and results are merged across
segments, so the output matches that of a plain window.

The sample depends only on row values. Every retry and every branch of a plan therefore sees the
same cut points, provided that the input is deterministic. The input is scanned more than once; only
its key and order columns are read for the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulwatt.functions.columns import evaluate_once
from haulwatt.operators.rows import first_per, union_by_name
from haulwatt.sources.workspace import materialize

# The sample has a fixed number of hash buckets, which bounds the size of every broadcast in this module.
_CUTS_PER_PARTITION = 8
_MAX_CUTS = 2**16 - 1

# Using every Nth sampled row as a cut point balances segment sizes and avoids splitting small keys.
_SAMPLES_PER_CUT = 4

_KEY = "_series_key"
_POSITION = "_series_position"
_CUTS = "_series_cuts"
_SEGMENT = "_series_segment"


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results merge with the same function: ``F.sum``, ``F.min`` or ``F.max``."""

    function: Callable[[Column], Column]
    value: Column

    def over_rows(self) -> Column:
        """Aggregate the input rows."""
        return self.function(self.value)

    def over_parts(self, name: str) -> Column:
        """Aggregate the partial results in column ``name``."""
        return self.function(F.col(name))

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial results, treating null as "no rows"."""
        if self.function is F.sum:
            return F.coalesce(left + right, left, right)
        return {F.min: F.least, F.max: F.greatest}[self.function](left, right)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``. Together, these columns must uniquely identify a row.

    One row in ``sample_one_in`` is sampled as a candidate cut point. If ``has_copies`` is set, the lead, lag and
    row-numbering methods also drop exact duplicates. Their sort makes duplicates adjacent, which saves a shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sample_one_in: int = 128
    has_copies: bool = False

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the struct ``next``: the order columns and ``columns`` of the following row, or null."""
        return self.paired(df, *columns).drop(_SEGMENT)

    def paired(self, df: DataFrame, *columns: str) -> DataFrame:
        """Like :meth:`with_next`, but keep the segment index so this method and :meth:`runs` can reuse stored output."""
        return df if is_paired(df) else self._with_neighbour(df, columns, forward=True)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the struct ``previous``: the order columns and ``columns`` of the preceding row, or null."""
        return self._with_neighbour(df, columns, forward=False).drop(_SEGMENT)

    def with_next_and_latest(
        self, df: DataFrame, markers_df: DataFrame, marker_col: str, *columns: str
    ) -> DataFrame:
        """Apply :meth:`with_next` and an as-of join to ``markers_df`` in a single sort.

        Each row gets ``marker_col`` from the latest preceding marker, or null. ``markers_df`` holds the keys, the
        order columns and ``marker_col``, which must increase monotonically within a series. Cut points are sampled
        only from ``df``, so ``markers_df`` should be the sparser input. The cut points are materialized eagerly.
        """
        cuts_df = materialize(self._cut_points(self._placed(df), _max_cut_points(df)))
        segmented_markers_df = self._located(markers_df, cuts_df)
        prior_totals_df = _prior_segment_totals(
            _filter_segmented_keys(segmented_markers_df),
            {marker_col: MergeableAggregate(F.max, F.col(marker_col))},
        )
        combined_df = union_by_name(
            [
                self._overlapping(df, cuts_df),
                segmented_markers_df.select(*markers_df.columns, _SEGMENT),
            ]
        )
        fields = list(dict.fromkeys([*self.order, *columns]))
        dedup_cols = self._compared(df)
        row_struct = F.when(
            F.col("_right").isNotNull(),
            F.struct(*dict.fromkeys([*fields, *dedup_cols])),
        )
        window = self._within_segment(*dedup_cols)
        window_exprs = {
            "next": F.expr("lead(_row) IGNORE NULLS").over(window),
            marker_col: F.max(marker_col).over(_preceding_rows(window)),
        }
        is_duplicate = (
            F.col("next").eqNullSafe(F.col("_row")) if self.has_copies else F.lit(False)
        )
        next_struct = F.when(
            F.col("next").isNotNull(),
            F.struct(*(F.col("next")[name].alias(name) for name in fields)),
        )
        return (
            combined_df.repartition(*self.keys, _SEGMENT)
            .withColumn("_row", row_struct)
            .withColumns(window_exprs)
            .filter((F.col(_SEGMENT) == F.col("_right")) & ~is_duplicate)
            .withColumn(_KEY, F.struct(*self.keys))
            .join(F.broadcast(prior_totals_df), [_KEY, _SEGMENT], "left")
            .select(
                *df.columns,
                next_struct.alias("next"),
                F.greatest(marker_col, f"_carried_{marker_col}").alias(marker_col),
            )
        )

    def with_earlier(
        self, df: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add running aggregates over all preceding rows of the series. They are null on the first row."""
        return self._with_earlier(df, aggregates, contributes=F.lit(True))

    def carry_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a sparse column with its last preceding non-null value. Values must increase monotonically."""
        aggregates = {"_latest": MergeableAggregate(F.max, F.col(column))}
        filled_df = self._with_earlier(
            df, aggregates, contributes=F.col(column).isNotNull()
        )
        return filled_df.drop(column).withColumnRenamed("_latest", column)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        if self.has_copies:
            return (
                self._ranked(df, output_col, *self._compared(df))
                .filter("_is_first")
                .select(*df.columns, output_col)
            )
        counted_df = self.with_earlier(
            df, **{output_col: MergeableAggregate(F.sum, F.lit(1))}
        )
        return counted_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)

    def ranked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based dense rank within each series. Unlike :meth:`numbered`, rows may tie on keys and order."""
        return self._ranked(df, output_col).select(*df.columns, output_col)

    def firsts_with_earlier(
        self, df: DataFrame, tiebreaker: str, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Deduplicate on keys and order, keeping the lowest ``tiebreaker``, then aggregate as in :meth:`with_earlier`.

        Full rows are shuffled only once, and the output is sorted by keys and order.
        """
        segmented_df = self._located(df)
        window = self._within_segment(tiebreaker)
        sort_key = F.struct(*self.order)
        partial_df = (
            segmented_df.select(*df.columns, _SEGMENT)
            .repartitionByRange(*self.keys, _SEGMENT)
            .withColumn("_is_repeat", F.lag(sort_key).over(window).eqNullSafe(sort_key))
            .filter("NOT _is_repeat")
            .withColumns(
                {
                    name: agg.over_rows().over(_preceding_rows(window))
                    for name, agg in aggregates.items()
                }
            )
        )
        dedup_keys = [_KEY, "_last_segment", _SEGMENT, _POSITION]
        agg_inputs = (agg.value.alias(name) for name, agg in aggregates.items())
        deduped_df = first_per(
            _filter_segmented_keys(segmented_df).select(
                *dedup_keys, tiebreaker, *agg_inputs
            ),
            dedup_keys,
            [tiebreaker],
        )
        prior_totals_df = _prior_segment_totals(
            deduped_df,
            aggregates,
            {name: agg.over_parts(name) for name, agg in aggregates.items()},
        )
        return self._with_carried(partial_df, prior_totals_df, aggregates).select(
            *df.columns, *aggregates
        )

    def runs(
        self,
        df: DataFrame,
        ahead: Sequence[str],
        continues: Column,
        member: Column,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Return the keys and aggregates for each maximal run of consecutive rows (gaps and islands).

        ``member`` is true if a row belongs to a run, and ``continues`` if the following row belongs to
        the same run. Both predicates and the aggregates can read the ``ahead`` columns from ``next``.
        """
        is_run_end = F.col("next").isNull() | ~F.coalesce(continues, F.lit(False))
        members_df = (
            self.paired(df, *ahead).filter(member).withColumn("_ends", is_run_end)
        )
        partial_runs_df = (
            members_df.withColumn(
                "_piece",
                F.count_if("_ends").over(_preceding_rows(self._within_segment())),
            )
            .groupBy(*self.keys, _SEGMENT, "_piece")
            .agg(
                F.max("_ends").alias("_ends"),
                *(agg.over_rows().alias(name) for name, agg in aggregates.items()),
            )
        )
        # Only a segment's first and last runs can cross a boundary. These (at most two per segment) are
        # merged in one window partition per key; all other runs stay in their segment's partition.
        is_complete_run = (F.col("_piece") > 0) & F.col("_ends")
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy(
            _SEGMENT, "_piece"
        )
        return (
            partial_runs_df.withColumn(
                "_lane", F.when(is_complete_run, F.col(_SEGMENT)).otherwise(-1)
            )
            .withColumn("_run", F.count_if("_ends").over(_preceding_rows(merge_window)))
            .groupBy(*self.keys, "_lane", "_run")
            .agg(
                *(agg.over_parts(name).alias(name) for name, agg in aggregates.items())
            )
            .select(*self.keys, *aggregates)
        )

    def _within_segment(self, *tiebreakers: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SEGMENT).orderBy(
            *self.order, *tiebreakers
        )

    def _compared(self, df: DataFrame) -> list[str]:
        """Return the columns besides keys and order used to detect duplicates; empty unless ``has_copies`` is set."""
        return [
            name
            for name in df.columns
            if self.has_copies and name not in (*self.keys, *self.order)
        ]

    def _cut_points(self, keyed_df: DataFrame, max_cuts: int) -> DataFrame:
        """Return one row per hot key with its sorted cut points. Each sample bucket keeps its lowest-hash row."""
        row_hash = F.xxhash64(*self.keys, *self.order)
        return (
            keyed_df.filter(F.pmod(row_hash, F.lit(self.sample_one_in)) == 0)
            .groupBy(F.pmod(F.hash(row_hash), F.lit(max_cuts * _SAMPLES_PER_CUT)))
            .agg(F.min(F.struct(row_hash, _KEY, _POSITION)).alias("drawn"))
            .groupBy(F.col("drawn")[_KEY].alias(_KEY))
            .agg(
                F.sort_array(F.collect_list(F.col("drawn")[_POSITION])).alias("sample")
            )
            .filter(F.size("sample") >= _SAMPLES_PER_CUT)
            .select(
                _KEY,
                F.filter(
                    "sample", lambda _, index: (index + 1) % _SAMPLES_PER_CUT == 0
                ).alias(_CUTS),
            )
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        # Structs compare field by field, with nulls equal and sorted first, which matches window semantics.
        return df.withColumns(
            {_KEY: F.struct(*self.keys), _POSITION: F.struct(*self.order)}
        )

    def _segmented(self, df: DataFrame, cuts_df: DataFrame | None = None) -> DataFrame:
        """Add the key's cut points and the segment index, which is the number of cut points at or before the row."""
        max_cuts = _max_cut_points(df)
        keyed_df = self._placed(df)
        cuts_df = self._cut_points(keyed_df, max_cuts) if cuts_df is None else cuts_df
        joined_df = keyed_df.join(F.broadcast(cuts_df), _KEY, "left")
        return with_cuts_passed(joined_df, _SEGMENT, _CUTS, _POSITION, max_cuts)

    def _located(self, df: DataFrame, cuts_df: DataFrame | None = None) -> DataFrame:
        # Catalyst traces a join key back through projections, which would triple the expression at each binary search step.
        return self._segmented(df, cuts_df).withColumn(
            _SEGMENT, evaluate_once(F.col(_SEGMENT))
        )

    def _overlapping(
        self, df: DataFrame, cuts_df: DataFrame | None = None
    ) -> DataFrame:
        """Replicate boundary rows into their ``_left`` and ``_right`` segments so every adjacent pair shares a segment."""
        is_cut_point = F.get(_CUTS, F.col(_SEGMENT) - 1).eqNullSafe(F.col(_POSITION))
        segment_range = {
            "_left": F.col(_SEGMENT) - is_cut_point.cast("int"),
            "_right": F.col(_SEGMENT),
        }
        return (
            self._segmented(df, cuts_df)
            .withColumns(segment_range)
            .select(
                *df.columns,
                *segment_range,
                F.explode(F.sequence("_left", "_right")).alias(_SEGMENT),
            )
        )

    def _with_neighbour(
        self, df: DataFrame, columns: Sequence[str], forward: bool
    ) -> DataFrame:
        overlapping_df = self._overlapping(df)
        output_col, offset_fn, owner_segment_col = (
            ("next", F.lead, "_right") if forward else ("previous", F.lag, "_left")
        )
        fields = list(dict.fromkeys([*self.order, *columns]))
        dedup_cols = self._compared(df)
        window = self._within_segment(*dedup_cols)
        offset_exprs = {
            f"_other_{column}": offset_fn(column).over(window)
            for column in (*fields, *dedup_cols, _SEGMENT)
        }
        equality_checks = (
            F.col(column).eqNullSafe(F.col(f"_other_{column}"))
            for column in (*self.order, *dedup_cols, _SEGMENT)
        )
        is_duplicate = (
            reduce(and_, equality_checks) if self.has_copies else F.lit(False)
        )
        neighbour = F.struct(
            *(F.col(f"_other_{column}").alias(column) for column in fields)
        )
        return (
            overlapping_df.withColumns(offset_exprs)
            .filter((F.col(_SEGMENT) == F.col(owner_segment_col)) & ~is_duplicate)
            .withColumn(
                output_col, F.when(F.col(f"_other_{_SEGMENT}").isNotNull(), neighbour)
            )
            .drop("_left", "_right", *offset_exprs)
        )

    def _with_earlier(
        self,
        df: DataFrame,
        aggregates: dict[str, MergeableAggregate],
        contributes: Column,
    ) -> DataFrame:
        segmented_df = self._located(df)
        preceding_window = _preceding_rows(self._within_segment())
        partial_df = segmented_df.withColumns(
            {
                name: agg.over_rows().over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
        prior_totals_df = _prior_segment_totals(
            _filter_segmented_keys(segmented_df.filter(contributes)), aggregates
        )
        return self._with_carried(partial_df, prior_totals_df, aggregates).select(
            *df.columns, *aggregates
        )

    def _ranked(self, df: DataFrame, output_col: str, *tiebreakers: str) -> DataFrame:
        segmented_df = self._located(df)
        aggregates = {output_col: MergeableAggregate(F.sum, F.lit(1))}
        window = self._within_segment(*tiebreakers)
        is_first = F.row_number().over(window) == F.rank().over(window)
        partial_df = segmented_df.withColumns(
            {output_col: F.dense_rank().over(window), "_is_first": is_first}
        )
        distinct_count = F.count_distinct(_POSITION, *map(F.xxhash64, tiebreakers))
        prior_totals_df = _prior_segment_totals(
            _filter_segmented_keys(segmented_df),
            aggregates,
            {output_col: distinct_count},
        )
        return self._with_carried(partial_df, prior_totals_df, aggregates)

    def _with_carried(
        self,
        partial_df: DataFrame,
        prior_totals_df: DataFrame,
        aggregates: dict[str, MergeableAggregate],
    ) -> DataFrame:
        merged_exprs = {
            name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        joined_df = partial_df.withColumn(_KEY, F.struct(*self.keys)).join(
            F.broadcast(prior_totals_df), [_KEY, _SEGMENT], "left"
        )
        return joined_df.withColumns(merged_exprs)


def is_paired(df: DataFrame) -> bool:
    """Return whether ``df`` was produced by :meth:`Series.paired`."""
    return _SEGMENT in df.columns


def with_cuts_passed(
    df: DataFrame, output_col: str, cuts_col: str, position_col: str, max_cuts: int
) -> DataFrame:
    """Add the number of elements in the sorted array ``cuts_col`` that are less than or equal to ``position_col``."""
    df = df.withColumn(output_col, F.lit(0))
    # Binary search with one projection per step. Unlike a higher-order function, this supports codegen,
    # so the cut points are read in place rather than copied for each row.
    for bit in reversed(range(max_cuts.bit_length())):
        candidate_index = F.col(output_col) + 2**bit
        is_at_or_after_cut = F.get(cuts_col, candidate_index - 1) <= F.col(position_col)
        df = df.withColumn(
            output_col,
            F.when(is_at_or_after_cut, candidate_index).otherwise(F.col(output_col)),
        )
    return df


def _filter_segmented_keys(segmented_df: DataFrame) -> DataFrame:
    return segmented_df.filter(F.col(_CUTS).isNotNull()).withColumn(
        "_last_segment", F.size(_CUTS)
    )


def _prior_segment_totals(
    df: DataFrame,
    aggregates: dict[str, MergeableAggregate],
    segment_exprs: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate the preceding segments for each segment after a key's first. ``segment_exprs`` aggregate one segment."""
    segment_exprs = segment_exprs or {
        name: agg.over_rows() for name, agg in aggregates.items()
    }
    window = Window.partitionBy(_KEY).orderBy(_SEGMENT)
    running_totals = {
        f"_carried_{name}": agg.over_parts(name).over(window)
        for name, agg in aggregates.items()
    }
    end_segment = F.coalesce(F.lead(_SEGMENT).over(window), F.col("_last_segment"))
    return (
        df.groupBy(_KEY, "_last_segment", _SEGMENT)
        .agg(*(expr.alias(name) for name, expr in segment_exprs.items()))
        .withColumns({**running_totals, "_until": end_segment})
        .filter(F.col("_until") > F.col(_SEGMENT))
        .select(
            _KEY,
            F.explode(F.sequence(F.col(_SEGMENT) + 1, "_until")).alias(_SEGMENT),
            *running_totals,
        )
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _max_cut_points(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        * _CUTS_PER_PARTITION
        - 1,
        _MAX_CUTS,
    )
