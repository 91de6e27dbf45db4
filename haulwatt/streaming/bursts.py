"""Executor-side code for :mod:`haulwatt.streaming.faults`: stateful sessionization of each fault's reports.

A *group* is a session of consecutive reports: either an episode, or a passed alert plus the reports it suppresses.
After a long enough gap a report always starts a new group, so the state of an inactive fault can safely expire.
All times are in microseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

REPORT_TIMES_SCHEMA = "vehicle_id string, code string, times array<bigint>"
GROUPED_TIMES_SCHEMA = f"{REPORT_TIMES_SCHEMA}, groups array<array<bigint>>"
STATE_SCHEMA = "clear_from bigint, open_group array<bigint>"


def gather_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per fault with its distinct timestamps, to reduce shuffle volume."""
    for batch in batches:
        faults = (
            pa.table(batch)
            .group_by(["vehicle_id", "code"], use_threads=False)
            .aggregate([("at", "distinct")])
        )
        yield from faults.rename_columns({"at_distinct": "times"}).select(
            ["vehicle_id", "code", "times"]
        ).to_batches()


@dataclass(frozen=True)
class Sessionizer:
    """Groups reports into sessions, starting a new group once ``pause`` has elapsed.

    The pause is measured from the group's first report if ``counts_from_first`` is set, otherwise from its last.
    """

    pause: int
    counts_from_first: bool

    def grouped(
        self, open_group: list[int] | None, times: np.ndarray
    ) -> list[list[int]]:
        """Return ``[first, last, count]`` for each group started or extended by ``times``, which must be ascending."""
        groups = [list(open_group)] if open_group else []
        for ts in times.tolist():
            if (
                groups
                and ts - groups[-1][0 if self.counts_from_first else 1] < self.pause
            ):
                groups[-1][1:] = ts, groups[-1][2] + 1
            else:
                groups.append([ts, ts, 1])
        return [group for group in groups if group != open_group]

    def follow(
        self, key: tuple[str, str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update a fault's state for one micro-batch and yield its new timestamps and their groups.

        ``groups`` is null if they must be recomputed from the report log.

        A report at or after ``clear_from`` always starts a new group. Without state, ``clear_from`` defaults to the
        watermark, because state expires only once the watermark has passed its ``clear_from``. A late report can
        regroup all subsequent reports, so the open group is then unknown until the next gap of at least ``pause``.
        """
        if state.hasTimedOut:
            state.remove()
            return
        watermark_ms = state.getCurrentWatermarkMs()
        clear_from, open_group = state.getOption or (watermark_ms * 1000, None)
        times, groups = (
            np.unique(
                np.concatenate([times for pdf in pdf_iter for times in pdf["times"]])
            ),
            None,
        )
        max_ts = int(times[-1])
        if times[0] >= (open_group[1] if open_group else clear_from):
            times = times[times > open_group[1]] if open_group else times
            groups = self.grouped(open_group, times)
            open_group = groups[-1] if groups else open_group
        else:
            is_after_gap = times >= np.maximum(
                clear_from, np.append(clear_from, times[:-1] + self.pause)
            )
            open_group = (
                self.grouped(None, times[is_after_gap.argmax() :])[-1]
                if is_after_gap.any()
                else None
            )
        clear_from = max(clear_from, max_ts + self.pause)
        state.update((clear_from, open_group))
        state.setTimeoutTimestamp(max(clear_from // 1000, watermark_ms) + 1)
        yield pd.DataFrame(
            [(*key, times, groups)], columns=["vehicle_id", "code", "times", "groups"]
        )
