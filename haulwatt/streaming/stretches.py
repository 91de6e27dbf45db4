"""Executor-side logic for :mod:`haulwatt.streaming.tracking`: aggregate messages into segments and merge them.

A *segment* (the ``stretch`` column) summarizes consecutive messages of one vehicle: the ``first`` and ``last`` message,
``totals`` of the deltas between messages, and ``marks``, any auxiliary state that later messages depend on. Adjacent
segments are merged by adding the delta across their boundary. A vehicle's state is the segment of all its messages.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.streaming.state import GroupState

# State is saved whenever a vehicle enters a new period of this many microseconds. Segments never span periods.
PERIOD_MICROS = 3_600_000_000

SEGMENT_SCHEMA = "vehicle_id string, stretch string"
STATE_SCHEMA = (
    "vehicle_id string, state string, opens_period bigint, late_in_period bigint"
)

_GATHERED_ROWS = 2_000_000


def _message_sort_key(message: dict) -> tuple[int, str]:
    return message["at"], message["event_id"]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _GATHERED_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _differs_from_previous(values: pa.ChunkedArray) -> np.ndarray:
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _to_numpy_mask(condition: pa.ChunkedArray) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False)


def _is_less_than(values: pa.ChunkedArray, other: pa.ChunkedArray) -> np.ndarray:
    """Return ``values < other`` using Spark semantics, where NaN is the largest value. False if either is null."""
    return _to_numpy_mask(
        pc.or_(pc.less(values, other), pc.greater(pc.is_nan(other), pc.is_nan(values)))
    )


def _compute_counter_deltas(
    previous: pa.Table, current: pa.Table, counter: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a counter's deltas and a mask of those that are neither null nor negative."""
    deltas = pc.subtract(current[counter], previous[counter])
    return deltas.fill_null(0).to_numpy(), _to_numpy_mask(pc.invert(pc.less(deltas, 0)))


def _build_state_frame(vehicle_id: str, rows: list[tuple]) -> pd.DataFrame:
    columns = ["vehicle_id", "state", "opens_period", "late_in_period"]
    return pd.DataFrame(
        [(vehicle_id, *row) for row in rows], columns=columns, dtype=object
    )


class StateAggregator(ABC):
    """Base class for running state aggregations. Totals hold the message count followed by the ``measures``."""

    measures: tuple[str, ...]

    def __init__(self, schema: pa.Schema):
        """``schema`` is the message schema, where ``at`` is the event time in microseconds."""
        self._schema = schema

    @abstractmethod
    def steps(self, previous: pa.Table, current: pa.Table) -> list[np.ndarray]:
        """Return each measure's delta for every pair of consecutive messages."""

    def marks(self, messages: pa.Table, offsets: list[int]) -> Iterator[dict]:
        """Return the auxiliary state of each segment delimited by consecutive offsets."""
        return ({} for _ in offsets[1:])

    def pass_marks(self, state: dict, marks: dict) -> None:
        """Merge a segment's ``marks`` into ``state``. The resulting marks must not depend on merge order."""

    def condense(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate a partition's messages and aggregate them into segments by vehicle and period."""
        for table in _coalesce_batches(batches):
            ordered = table.sort_by(
                [(name, "ascending") for name in ("vehicle_id", "at", "event_id")]
            )
            distinct = ordered.filter(
                _differs_from_previous(ordered["event_id"])
                | _differs_from_previous(ordered["vehicle_id"])
            )
            vehicle_ids = distinct["vehicle_id"]
            messages = distinct.drop_columns("vehicle_id").combine_chunks()
            starts = np.flatnonzero(
                _differs_from_previous(vehicle_ids)
                | _differs_from_previous(
                    pa.array(messages["at"].to_numpy() // PERIOD_MICROS)
                )
            )
            deltas = self._added(
                messages.take(np.arange(-1, len(messages) - 1).clip(0)), messages
            )
            deltas[starts, 1:] = 0
            offsets = [*starts.tolist(), len(messages)]
            fields = {
                "first": messages.take(starts).to_pylist(),
                "last": messages.take(np.array(offsets[1:]) - 1).to_pylist(),
                "totals": np.add.reduceat(deltas, starts).tolist(),
                "marks": self.marks(messages, offsets),
            }
            segments = [
                json.dumps(dict(zip(fields, values)))
                for values in zip(*fields.values())
            ]
            yield pa.record_batch(
                {
                    "vehicle_id": vehicle_ids.take(starts).combine_chunks(),
                    "stretch": segments,
                }
            )

    def follow(
        self, key: tuple[str], groups: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update a vehicle's stored state with its segments from one micro-batch.

        If any segment is out of order, the first and last messages and the marks are still merged, but the totals
        are reset to zero and the period to recompute them from is emitted.
        """
        pdf = pd.concat(list(groups))
        state = (
            json.loads(group_state.get[0])
            if group_state.exists
            else self._started(pdf["start"].iloc[0])
        )
        segments = self._in_order(pdf)
        adjacent_pairs = pairwise([state, *segments] if state["last"] else segments)
        if all(
            _message_sort_key(left["last"]) <= _message_sort_key(right["first"])
            for left, right in adjacent_pairs
        ):
            results = self._extend(state, segments)
        else:
            for segment in segments:
                self._take_in(state, segment)
            state = self._started(json.dumps(state))
            results = [(None, None, segments[0]["first"]["at"] // PERIOD_MICROS)]
        group_state.update((json.dumps(state),))
        yield _build_state_frame(key[0], results)

    def redo(self, key: tuple[str], pdf: pd.DataFrame) -> pd.DataFrame:
        """Recompute a vehicle's state by merging segments rebuilt from its log into a saved state."""
        return _build_state_frame(
            key[0],
            self._extend(self._started(pdf["start"].iloc[0]), self._in_order(pdf)),
        )

    def _started(self, state_json: str | None) -> dict:
        empty_state = {"first": None, "last": None, "marks": {}}
        return (
            empty_state
            | json.loads(state_json or "{}")
            | {"totals": [0.0] * (len(self.measures) + 1)}
        )

    @staticmethod
    def _in_order(pdf: pd.DataFrame) -> list[dict]:
        return sorted(
            map(json.loads, pdf["stretch"]),
            key=lambda s: (_message_sort_key(s["first"]), _message_sort_key(s["last"])),
        )

    def _added(self, previous: pa.Table, current: pa.Table) -> np.ndarray:
        return np.column_stack([np.ones(len(current)), *self.steps(previous, current)])

    def _take_in(self, state: dict, stretch: dict) -> None:
        state["first"] = min(
            state["first"] or stretch["first"], stretch["first"], key=_message_sort_key
        )
        state["last"] = max(
            state["last"] or stretch["last"], stretch["last"], key=_message_sort_key
        )
        self.pass_marks(state, stretch["marks"])

    def _extend(self, state: dict, segments: list[dict]) -> list[tuple]:
        """Merge segments into ``state``. Return a snapshot from before each new period, then the final state."""
        previous_messages = [
            state["last"] or {},
            *(segment["last"] for segment in segments[:-1]),
        ]
        first_messages = [segment["first"] for segment in segments]
        boundary_deltas = self._added(
            *(
                pa.Table.from_pylist(messages, self._schema)
                for messages in (previous_messages, first_messages)
            )
        )
        results = []
        for previous, segment, delta in zip(
            previous_messages, segments, boundary_deltas.tolist()
        ):
            period = segment["first"]["at"] // PERIOD_MICROS
            if not previous or previous["at"] // PERIOD_MICROS < period:
                results.append((json.dumps(state), period, None))
            is_duplicate = previous and _message_sort_key(
                previous
            ) == _message_sort_key(segment["first"])
            delta = [-1, *[0] * len(self.measures)] if is_duplicate else [0, *delta[1:]]
            state["totals"] = [
                sum(parts) for parts in zip(state["totals"], delta, segment["totals"])
            ]
            self._take_in(state, segment)
        return [*results, (json.dumps(state), None, None)]


class RunningStateAggregator(StateAggregator):
    """Track distance, energy, counter regressions, the low-charge indicator and distance milestones.

    The marks hold the last message that sets the ``light`` and, per feed, the first and highest ``odometer`` reading.
    """

    measures = ("distance_km", "energy_kwh", "regression_count", "milestone_count")

    def __init__(self, schema: pa.Schema, milestone_tenths: int):
        super().__init__(schema)
        self._milestone_tenths = milestone_tenths

    def steps(self, previous: pa.Table, current: pa.Table) -> list[np.ndarray]:
        counters = ("cumulative_distance_km", "cumulative_energy_kwh")
        (km, has_km), (kwh, has_kwh) = (
            _compute_counter_deltas(previous, current, counter) for counter in counters
        )
        is_valid = (
            has_km
            & has_kwh
            & _to_numpy_mask(pc.equal(previous["ingested_by"], current["ingested_by"]))
        )
        km_decreased, kwh_decreased = (
            _is_less_than(current[counter], previous[counter]) for counter in counters
        )
        health_increased = _is_less_than(
            previous["state_of_health_pct"], current["state_of_health_pct"]
        )
        return [
            *np.where(is_valid, [km, kwh], 0),
            km_decreased | kwh_decreased | health_increased,
            np.zeros(len(km)),
        ]

    def marks(self, messages: pa.Table, offsets: list[int]) -> Iterator[dict]:
        times, ids, feeds = (
            messages[name].to_numpy() for name in ("at", "event_id", "ingested_by")
        )
        has_light, has_odometer = (
            _to_numpy_mask(pc.is_valid(messages[name]))
            for name in ("light", "odometer")
        )
        is_on = _to_numpy_mask(messages["light"])
        odometers = messages["odometer"].fill_null(0).to_numpy()
        for start, end in pairwise(offsets):
            light_rows, odometer_rows = (
                start + np.flatnonzero(mask[start:end])
                for mask in (has_light, has_odometer)
            )
            marks = {
                "light": [
                    [int(times[row]), ids[row], bool(is_on[row])]
                    for row in light_rows[-1:]
                ],
                "feeds": {},
            }
            for feed in set(feeds[odometer_rows]):
                feed_rows = odometer_rows[feeds[odometer_rows] == feed]
                running_maxima = np.unique(
                    np.maximum.accumulate(odometers[feed_rows])
                ).tolist()
                marks["feeds"][feed] = {
                    "origin": [
                        int(times[feed_rows[0]]),
                        ids[feed_rows[0]],
                        running_maxima[0],
                    ],
                    "highs": running_maxima,
                }
            yield marks

    def pass_marks(self, state: dict, marks: dict) -> None:
        state_marks = state["marks"]
        state_marks["light"] = max([state_marks.get("light", []), *marks["light"]])
        for feed, incoming in marks["feeds"].items():
            existing = state_marks.setdefault("feeds", {}).get(
                feed, {"origin": incoming["origin"], "furthest": incoming["highs"][0]}
            )
            origin, max_odometer = (
                min(existing["origin"], incoming["origin"]),
                existing["furthest"],
            )
            running_maxima = [
                max_odometer,
                *(reading for reading in incoming["highs"] if reading > max_odometer),
            ]
            state["totals"][-1] += (
                len(
                    {
                        (reading - origin[2]) // self._milestone_tenths
                        for reading in running_maxima
                    }
                )
                - 1
            )
            state_marks["feeds"][feed] = {
                "origin": origin,
                "furthest": running_maxima[-1],
            }


class LiveProgressAggregator(StateAggregator):
    """Track the odometer delta from a hand-off message to the first live message, and subsequent increases."""

    measures = ("handoff_step_km", "live_km")

    def steps(self, previous: pa.Table, current: pa.Table) -> list[np.ndarray]:
        (km, is_valid), follows_handoff = _compute_counter_deltas(
            previous, current, "cumulative_distance_km"
        ), _to_numpy_mask(previous["is_handoff"])
        return [
            np.where(follows_handoff, km, 0),
            np.where(is_valid & ~follows_handoff, km, 0),
        ]
