"""Executor-side solver for :mod:`haulwatt.operators.charge_planning`: optimises one group of overlapping stays.

Time is split into intervals with a constant rate and a constant set of parked vehicles. Charging time is modelled as
a flow from sessions to intervals. Each session is limited to the interval length, and the total to that length times
the charger count. These limits hold exactly when the sessions can time-share the chargers within the interval. The
minimum-cost flow is found by successive shortest paths. Times are integer microseconds.

Every stay adds two intervals, so at a busy depot each session spans thousands of them. Large groups therefore use
pools of intervals instead, whose count scales with the number of hours and chargers rather than the number of stays.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

PLAN_SCHEMA = "start_event_id string, hour bigint, kwh double"
HOURS_PER_WEEK = 168

_MICROS_PER_HOUR = 3_600_000_000

# Penalty costs for hours with a missing rate and for unmet demand. Known rates are normalised to at most 1.
_UNKNOWN_RATE = 1e3
_UNMET_DEMAND_PENALTY = 1e6

_TOLERANCE = 1e-8
_NO_SESSION = -1

# Pooling intervals gives no speedup for groups with up to this many stays.
_SMALL_GROUP_STAYS = 64

# An augmenting path as (session, cumulative cost) pairs, from its end back to the most recently added session.
_Path = list[tuple[int, float]]


class _Labels:
    """Shortest-path labels for sessions or intervals: each node's lowest ``cost`` and predecessor session ``taker``."""

    def __init__(self, size: int):
        self.cost = np.full(size, np.inf)
        self.taker = np.full(size, _NO_SESSION)
        self._touched: list[np.ndarray] = []

    def lower(
        self, nodes: np.ndarray, costs: np.ndarray, predecessors: np.ndarray
    ) -> np.ndarray:
        """Relax each node's label to its lowest candidate cost, and return the nodes that improved."""
        improved = (costs < self.cost[nodes] - _TOLERANCE).nonzero()
        nodes = nodes[improved]
        costs = costs[improved]
        predecessors = predecessors[improved]
        np.minimum.at(self.cost, nodes, costs)
        is_min = costs == self.cost[nodes]
        self.taker[nodes[is_min]] = predecessors[is_min]
        self._touched.append(np.unique(nodes[is_min]))
        return self._touched[-1]

    def clear(self) -> tuple[np.ndarray, np.ndarray]:
        """Reset the costs, and return the visited nodes (possibly with duplicates) and their previous costs."""
        nodes, self._touched = np.concatenate(self._touched), []
        costs, self.cost[nodes] = self.cost[nodes], np.inf
        return nodes, costs


class Schedule:
    """Minimum-cost flow for the sessions added so far. ``use`` holds each session's time per interval of its stay.

    A saturated interval has a shadow price on top of its rate, so that no session can lower its cost by moving. This
    keeps reduced costs non-negative, so the search can prune any branch that costs as much as the best path so far and
    remains local. Each search depth is expanded in one batch, and equal-cost intervals are augmented together.
    """

    def __init__(self, lengths: np.ndarray, rates: np.ndarray, charger_count: int):
        self.use: list[np.ndarray] = []
        self._lengths = lengths
        self._rates = rates
        self._free = lengths * max(charger_count, 0)
        self._prices = np.zeros(len(lengths))
        self._stays: list[slice] = []
        self._numbers = np.arange(len(lengths))
        self._powers = np.zeros(0)
        self._users: dict[int, set[int]] = defaultdict(set)
        self._entered = _Labels(0)
        self._reached = _Labels(len(lengths))

    def add(self, first: int, end: int, power: float, demand: int) -> None:
        """Add a session parked during intervals ``[first, end)``. ``power`` is normalised to at most 1."""
        self._stays.append(slice(first, end))
        self._powers, self._entered = np.append(self._powers, power), _Labels(
            len(self._stays)
        )
        self.use.append(np.zeros(end - first, np.int64))
        while demand:
            demand -= self._shift(*self._cheapest_path(), demand)

    def overbooked(self) -> np.ndarray:
        """Return a mask of the saturated intervals that cause unmet demand. Assumes every session has a power of 1."""
        return self._prices > _UNMET_DEMAND_PENALTY / 2

    def _costs_for(self, session: int, path_cost: float) -> np.ndarray:
        stay = self._stays[session]
        return (
            path_cost + self._powers[session] * self._rates[stay] + self._prices[stay]
        )

    def _offer(self, sessions: np.ndarray) -> np.ndarray:
        """Relax the residual edges from ``sessions`` to intervals, and return the intervals that improved."""
        session_ids = sessions.tolist()
        allocations = [self.use[session] for session in session_ids]
        intervals = np.concatenate(
            [self._numbers[self._stays[session]] for session in session_ids]
        )
        has_capacity = np.concatenate(allocations) < self._lengths[intervals]
        intervals = intervals[has_capacity]
        recipients = sessions.repeat([*map(len, allocations)])[has_capacity]
        costs = (
            self._entered.cost[recipients]
            + self._powers[recipients] * self._rates[intervals]
            + self._prices[intervals]
        )
        return self._reached.lower(intervals, costs, recipients)

    def _displace(self, intervals: np.ndarray) -> np.ndarray:
        """Relax the reverse edges from ``intervals`` to the sessions using them, and return those that improved."""
        active_sessions = [self._users[interval] for interval in intervals.tolist()]
        donors, intervals = np.fromiter(
            chain.from_iterable(active_sessions), int
        ), intervals.repeat([*map(len, active_sessions)])
        costs = (
            self._reached.cost[intervals]
            - self._powers[donors] * self._rates[intervals]
            - self._prices[intervals]
        )
        return self._entered.lower(donors, costs, self._reached.taker[intervals])

    def _cheapest_path(self) -> tuple[_Path, float | None]:
        """Return the shortest augmenting path for the latest session, and its cost to reach free capacity.

        Each session takes time from the previous one in the list. If the cost is ``None``, the time that the first
        session gives up becomes unmet demand. Also updates the shadow prices.
        """
        session_labels = self._entered
        interval_labels = self._reached
        last_session = len(self.use) - 1
        sessions = session_labels.lower(
            np.array([last_session]), np.zeros(1), np.array([_NO_SESSION])
        )
        best_cost = np.inf
        is_allocated = False
        while len(sessions):
            unmet_costs = (
                session_labels.cost[sessions]
                + self._powers[sessions] * _UNMET_DEMAND_PENALTY
            )
            if unmet_costs[min_index := unmet_costs.argmin()] < best_cost - _TOLERANCE:
                last_session = sessions[min_index]
                best_cost = unmet_costs[min_index]
                is_allocated = False
            intervals = self._offer(sessions)
            available = intervals[self._free[intervals] > 0]
            if (
                len(available)
                and interval_labels.cost[
                    min_index := available[interval_labels.cost[available].argmin()]
                ]
                < best_cost - _TOLERANCE
            ):
                last_session = interval_labels.taker[min_index]
                best_cost = interval_labels.cost[min_index]
                is_allocated = True
            frontier = intervals[
                interval_labels.cost[intervals] < best_cost - _TOLERANCE
            ]
            sessions = self._displace(frontier) if len(frontier) else frontier
        path = []
        while last_session != _NO_SESSION:
            path.append((int(last_session), float(session_labels.cost[last_session])))
            last_session = session_labels.taker[last_session]
        session_labels.clear()
        visited, costs = interval_labels.clear()
        self._prices[visited] += np.where(
            costs < best_cost - _TOLERANCE, best_cost - costs, 0
        )
        return path, best_cost if is_allocated else None

    def _shift(self, path: _Path, path_cost: float | None, demand: int) -> int:
        """Push up to ``demand`` of flow along ``path`` through all equal-cost intervals, and return the amount."""
        transfers = [
            self._handover(*donor, *recipient) for donor, recipient in pairwise(path)
        ]
        if path_cost is not None:
            session = path[0][0]
            stay = self._stays[path[0][0]]
            residual = np.minimum(
                self._free[stay], self._lengths[stay] - self.use[session]
            )
            transfers.append(
                (
                    None,
                    session,
                    stay.start,
                    residual * (self._costs_for(*path[0]) <= path_cost + _TOLERANCE),
                )
            )
        amount = min([demand, *(int(residual.sum()) for *_, residual in transfers)])
        for donor, recipient, first, residual in transfers:
            deltas = np.diff(np.minimum(residual.cumsum(), amount), prepend=0)
            intervals = np.flatnonzero(deltas)
            self._change(recipient, first + intervals, deltas[intervals])
            if donor is not None:
                self._change(donor, first + intervals, -deltas[intervals])
        return amount

    def _handover(
        self, donor: int, donor_cost: float, recipient: int, recipient_cost: float
    ) -> tuple:
        """Return the donor, the recipient, their first shared interval and the transferable time per shared interval."""
        stays = self._stays[donor], self._stays[recipient]
        first = max(stay.start for stay in stays)
        end = min(stay.stop for stay in stays)
        donor_slice, recipient_slice = (
            slice(first - stay.start, end - stay.start) for stay in stays
        )
        reduced_costs = (
            self._costs_for(recipient, recipient_cost)[recipient_slice]
            - self._costs_for(donor, donor_cost)[donor_slice]
        )
        residual = np.minimum(
            self.use[donor][donor_slice],
            self._lengths[first:end] - self.use[recipient][recipient_slice],
        )
        return donor, recipient, first, residual * (reduced_costs <= _TOLERANCE)

    def _change(self, session: int, intervals: np.ndarray, deltas: np.ndarray) -> None:
        offsets = intervals - self._stays[session].start
        self._free[intervals] -= deltas
        self.use[session][offsets] += deltas
        for interval, time in zip(
            intervals.tolist(), self.use[session][offsets].tolist()
        ):
            (self._users[interval].add if time else self._users[interval].discard)(
                session
            )


class _Pool(NamedTuple):
    """A set of intervals in one hour, with its sessions, their charging ``times`` and the ``booked`` charger time."""

    intervals: np.ndarray
    users: np.ndarray = np.zeros(0, int)
    times: np.ndarray = np.zeros(0, np.int64)
    booked: int = 0
    price: float = 0.0


class PooledSchedule:
    """Minimum-cost flow over pools of intervals, matching the optimum of :class:`Schedule`. Starts with a pool per hour.

    A pool constrains only the per-session and overall totals, so the pooled problem is a relaxation of the original.
    Its solution is feasible if the sessions can time-share the chargers within every pool. An infeasible pool is
    split into its overbooked intervals and the rest, and the flow is rebalanced, until all pools are feasible.

    Searches run over pools, with each edge using the session that is cheapest to move. An extra sink node,
    ``_outside``, receives the pools' booked time and the sessions' unmet demand.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        rates: np.ndarray,
        hours: np.ndarray,
        charger_count: int,
        stays: list[tuple],
    ):
        """``stays`` holds argument tuples for :meth:`Schedule.add`. ``hours`` must be sorted, with one rate per hour."""
        self._lengths = lengths
        self._interval_rates = rates
        self._hours = hours
        self._chargers = max(charger_count, 0)
        self._firsts, self._ends, self._powers, self._unplaced = map(
            np.array, zip(*stays)
        )
        arrivals, departures = (
            np.bincount(indices, minlength=len(lengths) + 1)
            for indices in (self._firsts, self._ends)
        )
        self._usable = lengths * np.minimum(
            (arrivals - departures).cumsum()[:-1], self._chargers
        )
        parked_by_hour = defaultdict(list)
        for session, (first, end, *_) in enumerate(stays):
            for hour in range(hours[first], hours[end - 1] + 1):
                parked_by_hour[hour].append(session)
        self._parked = {
            hour: np.array(parked_by_hour[hour], int)
            for hour in np.unique(hours).tolist()
        }
        self._lay_out(
            [
                *map(
                    _Pool,
                    np.split(np.arange(len(hours)), np.flatnonzero(np.diff(hours)) + 1),
                )
            ]
        )

    def solve(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, for each session, the hour of each pool in its stay and the charging time allocated there."""
        # Any order gives an optimum, but this one rarely displaces an earlier session or splits a pool.
        for session in np.lexsort(
            (self._firsts - self._ends, -self._powers.round(12))
        ).tolist():
            self._add(session)
        while self._split_overbooked():
            self._settle(np.flatnonzero(self._excess > 0))
        pool_ranges = zip(self._base, self._low, self._high)
        return [
            (self._pool_hours[low:high], self._use[base + low : base + high])
            for base, low, high in pool_ranges
        ]

    def _lay_out(self, pools: list[_Pool]) -> None:
        """Rebuild the solver arrays. Allocations and residual capacities are indexed by ``_base[session] + pool``."""
        self._pools, self._outside, first_intervals = (
            pools,
            len(pools),
            [pool.intervals[0] for pool in pools],
        )
        self._pool_hours, self._rates = (
            self._hours[first_intervals],
            self._interval_rates[first_intervals],
        )
        self._low = np.searchsorted(self._pool_hours, self._hours[self._firsts])
        self._high = np.searchsorted(
            self._pool_hours, self._hours[self._ends - 1], "right"
        )
        self._base = (self._high - self._low).cumsum() - self._high
        self._use, self._room = np.zeros((2, (self._high - self._low).sum()), np.int64)
        for pool_index, pool in enumerate(pools):
            sessions = self._parked[self._pool_hours[pool_index]]
            arrivals, departures = self._within(pool.intervals, sessions)
            self._room[self._base[sessions] + pool_index] = departures - arrivals
            self._use[self._base[pool.users] + pool_index] = pool.times
        self._room -= self._use
        self._booked = np.array([pool.booked for pool in pools], np.int64)
        self._free = (
            np.array([self._usable[pool.intervals].sum() for pool in pools])
            - self._booked
        )
        self._excess = np.array(
            [*(pool.times.sum() - pool.booked for pool in pools), 0]
        )
        self._prices = np.array([*(pool.price for pool in pools), 0])
        self._changed = self._excess != 0
        self._known_exits: dict[int, tuple] = {}
        self._entry_costs, self._entrants = np.zeros(len(pools)), np.zeros(
            len(pools), int
        )
        self._is_stale = np.ones(len(pools), bool)

    def _within(self, intervals: np.ndarray, sessions: np.ndarray) -> np.ndarray:
        """Return each session's arrival and departure as time offsets into the concatenated ``intervals``."""
        offsets = np.append(0, self._lengths[intervals].cumsum())
        return offsets[
            np.searchsorted(intervals, [self._firsts[sessions], self._ends[sessions]])
        ]

    def _users(self, pool: int) -> np.ndarray:
        sessions = self._parked[self._pool_hours[pool]]
        return sessions[self._use[self._base[sessions] + pool] > 0]

    def _add(self, session: int) -> None:
        """Greedily allocate a session to the cheapest pools at current prices, then rebalance the excess flow."""
        pools = np.arange(self._low[session], self._high[session])
        costs = (
            self._powers[session] * (self._rates[pools] - _UNMET_DEMAND_PENALTY)
            + self._prices[pools]
        )
        pools = pools[costs.argsort(kind="stable")[: np.count_nonzero(costs < 0)]]
        for pool in pools.tolist():
            if amount := self._movable(self._outside, pool, session):
                self._move(self._outside, pool, session, amount)
        self._settle(pools)

    def _settle(self, nodes: np.ndarray) -> None:
        for node in nodes.tolist():
            while self._excess[node] > 0:
                edges = self._cheapest_steps(node)
                amount = min(
                    self._excess[node],
                    -self._excess[edges[0][1]],
                    *(self._movable(*edge) for edge in edges),
                )
                for edge in edges:
                    self._move(*edge, amount)

    def _movable(self, source: int, target: int, session: int) -> int:
        if session == _NO_SESSION:
            return (
                self._free[source] if target == self._outside else self._booked[target]
            )
        available = (
            self._unplaced[session]
            if source == self._outside
            else self._use[self._base[session] + source]
        )
        return (
            available
            if target == self._outside
            else min(available, self._room[self._base[session] + target])
        )

    def _move(self, source: int, target: int, session: int, amount: int) -> None:
        """Push flow along an edge. With no session, flow to the sink books charger time and flow from it frees time."""
        for node, delta in ((source, -amount), (target, amount)):
            self._excess[node] += delta
            self._known_exits.pop(node, None)
            if session == _NO_SESSION:
                if node != self._outside:
                    self._booked[node] -= delta
                    self._free[node] += delta
                    self._is_stale[node] = True
            elif node == self._outside:
                self._unplaced[session] += delta
                self._is_stale[self._low[session] : self._high[session]] = True
            else:
                self._use[self._base[session] + node] += delta
                self._room[self._base[session] + node] -= delta
                self._changed[node] = self._is_stale[node] = True
        if session != _NO_SESSION:
            base = self._base[session]
            low = self._low[session]
            high = self._high[session]
            for pool in (
                low + self._use[base + low : base + high].nonzero()[0]
            ).tolist():
                self._known_exits.pop(pool, None)

    def _exits(self, pool: int) -> tuple[slice, np.ndarray, np.ndarray, float, int]:
        """Return a pool's cheapest outgoing edges as (neighbour pools, costs, sessions, sink cost, sink session)."""
        if pool not in self._known_exits:
            sessions = self._users(pool)
            out_edges = (
                slice(0, 0),
                np.zeros(0),
                np.zeros(0, int),
                np.inf,
                _NO_SESSION,
            )
            if len(sessions):
                neighbours = slice(
                    self._low[sessions].min(), self._high[sessions].max()
                )
                powers = self._powers[sessions]
                pools = np.arange(neighbours.start, neighbours.stop)
                in_stay = (self._low[sessions, None] <= pools) & (
                    pools < self._high[sessions, None]
                )
                has_capacity = in_stay & (
                    self._room.take(self._base[sessions, None] + pools, mode="clip") > 0
                )
                costs = np.where(
                    has_capacity,
                    powers[:, None] * (self._rates[neighbours] - self._rates[pool]),
                    np.inf,
                )
                unmet_edge = (
                    powers.min() * (_UNMET_DEMAND_PENALTY - self._rates[pool]),
                    sessions[powers.argmin()],
                )
                out_edges = (
                    neighbours,
                    costs.min(0),
                    sessions[costs.argmin(0)],
                    *unmet_edge,
                )
            self._known_exits[pool] = (
                (*out_edges[:3], 0.0, _NO_SESSION) if self._free[pool] else out_edges
            )
        return self._known_exits[pool]

    def _entries(self) -> tuple[slice, np.ndarray, np.ndarray, float, int]:
        """Return the sink's edge to each pool, via the highest-power session with unmet demand or a freed booking."""
        for pool in np.flatnonzero(self._is_stale).tolist():
            sessions = self._parked[self._pool_hours[pool]]
            candidates = sessions[
                (self._unplaced[sessions] > 0)
                & (self._room[self._base[sessions] + pool] > 0)
            ]
            if len(candidates):
                self._entrants[pool] = max_power_session = candidates[
                    self._powers[candidates].argmax()
                ]
                self._entry_costs[pool] = self._powers[max_power_session] * (
                    self._rates[pool] - _UNMET_DEMAND_PENALTY
                )
            else:
                self._entrants[pool], self._entry_costs[pool] = _NO_SESSION, (
                    0 if self._booked[pool] else np.inf
                )
        self._is_stale[:] = False
        return (
            slice(0, self._outside),
            self._entry_costs,
            self._entrants,
            np.inf,
            _NO_SESSION,
        )

    def _cheapest_steps(self, start: int) -> list[tuple[int, int, int]]:
        """Run Dijkstra to the nearest deficit node, and return the (source, target, session) edges in reverse order.

        The tolerance is added to each edge cost to break ties in favour of paths with fewer edges.
        """
        sink = self._outside
        prices = self._prices
        out_edges = {}
        distances, frontier = np.full((2, sink + 1), np.inf)
        predecessors, node, distances[start] = np.empty(sink + 1, int), start, 0
        while self._excess[node] >= 0:
            neighbours, costs, _, sink_cost, _ = out_edges[node] = (
                self._entries() if node == sink else self._exits(node)
            )
            distance, frontier[node] = distances[node], np.inf
            offset = distance - prices[node] + _TOLERANCE
            new_distances = np.maximum(costs + prices[neighbours] + offset, distance)
            improved = (new_distances < distances[neighbours]).nonzero()[0]
            distances[neighbours][improved] = frontier[neighbours][improved] = (
                new_distances[improved]
            )
            predecessors[neighbours][improved] = node
            if (sink_distance := max(sink_cost + offset, distance)) < distances[sink]:
                distances[sink], frontier[sink], predecessors[sink] = (
                    sink_distance,
                    sink_distance,
                    node,
                )
            node = int(frontier.argmin())
            if self._excess[sink] < 0 and frontier[sink] == frontier[node]:
                node = sink
        prices += np.maximum(distances[node] - distances, 0)
        prices -= prices[sink]
        edges = []
        while node != start:
            neighbours, _, edge_sessions, _, sink_session = out_edges[
                source := int(predecessors[node])
            ]
            edges.append(
                (
                    source,
                    node,
                    (
                        sink_session
                        if node == sink
                        else edge_sessions[node - neighbours.start]
                    ),
                )
            )
            node = source
        return edges

    def _split_overbooked(self) -> bool:
        """Split the infeasible pools, and return whether any were split."""
        pools = []
        for pool_index, pool in enumerate(self._pools):
            sessions = self._users(pool_index)
            times = self._use[self._base[sessions] + pool_index]
            updated_pool = _Pool(
                pool.intervals,
                sessions,
                times,
                self._booked[pool_index],
                self._prices[pool_index],
            )
            pools += (
                self._parts(updated_pool)
                if self._changed[pool_index]
                else [updated_pool]
            )
        if is_split := len(pools) > len(self._pools):
            self._lay_out(pools)
        return is_split

    def _parts(self, pool: _Pool) -> list[_Pool]:
        """Return a feasible pool unchanged. Otherwise split it in two, leaving the excess in the overbooked part."""
        if len(pool.users) <= self._chargers:
            return [pool]
        stays = self._within(pool.intervals, pool.users)
        interval_ends = self._lengths[pool.intervals].cumsum()
        if len(boundaries := np.union1d(stays, [0, interval_ends[-1]])) == 2:
            return [pool]
        (starts, ends), subproblem = np.searchsorted(boundaries, stays), Schedule(
            np.diff(boundaries), 0.0 * boundaries[1:], self._chargers
        )
        order = np.lexsort((-pool.times, ends - starts))
        for i in order:
            subproblem.add(starts[i], ends[i], 1.0, pool.times[i])
        if not (is_overbooked := subproblem.overbooked()).any():
            return [pool]
        uncongested_times = np.array(
            [
                allocation[~is_overbooked[starts[i] : ends[i]]].sum()
                for i, allocation in zip(order, subproblem.use)
            ]
        )
        in_overbooked_part = is_overbooked[
            np.searchsorted(boundaries, interval_ends) - 1
        ]
        sessions = pool.users[order]
        overbooked_capacity = self._usable[pool.intervals[in_overbooked_part]].sum()
        return [
            _Pool(
                pool.intervals[in_overbooked_part],
                sessions,
                pool.times[order] - uncongested_times,
                overbooked_capacity,
                pool.price,
            ),
            _Pool(
                pool.intervals[~in_overbooked_part],
                sessions,
                uncongested_times,
                pool.booked - overbooked_capacity,
                pool.price,
            ),
        ]


def _sum_by_hour(hours: np.ndarray, times: np.ndarray) -> list[tuple[int, float]]:
    totals = np.bincount(hours - hours[0], times)
    return [(hours[0] + offset, totals[offset]) for offset in np.flatnonzero(totals)]


def _solve_min_cost_schedule(
    lengths: np.ndarray,
    rates: np.ndarray,
    hours: np.ndarray,
    charger_count: int,
    stays: list[tuple],
) -> list[tuple[np.ndarray, np.ndarray]]:
    if len(stays) > _SMALL_GROUP_STAYS:
        return PooledSchedule(lengths, rates, hours, charger_count, stays).solve()
    schedule = Schedule(lengths, rates, charger_count)
    for stay in stays:
        schedule.add(*stay)
    return [
        (hours[first:end], allocation)
        for (first, end, *_), allocation in zip(stays, schedule.use)
    ]


def plan_group(stays: pd.DataFrame, week: pd.DataFrame) -> pd.DataFrame:
    """Plan each stay's energy per hour. ``week`` holds the known rates by ``hour_of_week``, counted from the epoch."""
    stays = stays.sort_values(
        ["power_kw", "leaves", "start_event_id"], ascending=[False, True, True]
    )
    hour_starts = (
        np.arange(
            stays["arrives"].min() // _MICROS_PER_HOUR + 1,
            stays["leaves"].max() // _MICROS_PER_HOUR + 1,
        )
        * _MICROS_PER_HOUR
    )
    boundaries = np.unique(
        np.concatenate([stays["arrives"], stays["leaves"], hour_starts])
    )
    rates = np.full(HOURS_PER_WEEK, _UNKNOWN_RATE)
    hours = boundaries[:-1] // _MICROS_PER_HOUR
    rates[week["hour_of_week"].to_numpy(int)] = week["rate"] / (
        week["rate"].abs().max() or 1
    )
    demands = [
        max(1, int(time))
        for time in stays["needed_kwh"] / stays["power_kw"] * _MICROS_PER_HOUR + 1e-3
    ]
    starts, ends = np.searchsorted(
        boundaries, [stays["arrives"], stays["leaves"]]
    ).tolist()
    requests = list(
        zip(starts, ends, stays["power_kw"] / stays["power_kw"].max(), demands)
    )
    charger_count = int(stays["charger_count"].iloc[0])
    allocations = _solve_min_cost_schedule(
        np.diff(boundaries),
        rates[hours % HOURS_PER_WEEK],
        hours,
        charger_count,
        requests,
    )
    plan_rows = [
        (start_event_id, hour, kwh * time / demand)
        for start_event_id, kwh, demand, allocation in zip(
            stays["start_event_id"], stays["needed_kwh"], demands, allocations
        )
        for hour, time in _sum_by_hour(*allocation)
    ]
    return pd.DataFrame(plan_rows, columns=["start_event_id", "hour", "kwh"])
