"""Tests for charge planning. Optimal plans are not unique, so check constraints and the optimum on small inputs."""

from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulwatt.operators import charge_planning, charger_flow, charging
from haulwatt.plans import energy
from haulwatt.sources.warehouse import Warehouse
from tests.support import (
    at,
    depot,
    make_df,
    leg,
    open_output_table,
    records,
    run_sql,
    values,
)


@pytest.fixture
def plan(spark):
    """Return a function that plans one-hour, 100 kWh sessions, starting at 18:00 by default.

    Hour 2 has the lowest price, followed by hour 3. Hour 23 has the lowest carbon intensity.
    """
    prices = [
        ("Z1", hour, "weekday", {2: 0.1, 3: 0.2}.get(hour, 1.0)) for hour in range(24)
    ]
    intensities = [("Z1", hour, 5.0 if hour == 23 else 50.0) for hour in range(24)]
    rates = (
        spark.createDataFrame(
            prices, ["price_zone", "hour_of_day", "day_type", "price_sek_per_kwh"]
        ),
        spark.createDataFrame(
            intensities, ["price_zone", "hour_of_day", "gco2_per_kwh"]
        ),
    )

    def build_plan(departure_hours, depot_row=None, start=18, **options):
        sessions = spark.createDataFrame(
            [
                (name, name, "A", "Z1", at(hours=start), at(hours=start + 1), 100.0)
                for name in departure_hours
            ],
            [
                "start_event_id",
                "vehicle_id",
                "depot_id",
                "price_zone",
                "started_at",
                "ended_at",
                "grid_kwh",
            ],
        )
        legs = make_df(
            spark,
            "legs",
            [
                leg(name, 3_600 * h, vehicle_id=name)
                for name, h in departure_hours.items()
            ],
        )
        packs = spark.createDataFrame([], "vehicle_id string, pack_limit_kw double")
        depots = make_df(spark, "depots", [depot_row or depot()])
        return charge_planning.plan_charging(
            sessions, legs, depots, packs, *rates, F.lit(at(hours=48)), **options
        )

    return build_plan


def energy_by_hour(plan):
    rows = values(plan, "vehicle_id", "hour_start", "grid_kwh")
    return {
        (vehicle_id, start and start.hour): round(kwh, 6)
        for vehicle_id, start, kwh in rows
    }


def brute_force_optimum(stays, rates, charger_count):
    """Return the maximum energy and its minimum cost by trying every charger assignment at each time step."""

    @cache
    def solve(step, demands):
        if step == len(rates):
            return 0, 0
        waiting = [
            n
            for n, (first, end, _, _) in enumerate(stays)
            if first <= step < end and demands[n]
        ]
        outcomes = []
        for active in (
            subset
            for size in range(charger_count + 1)
            for subset in combinations(waiting, size)
        ):
            energy, cost = solve(
                step + 1,
                tuple(demand - (n in active) for n, demand in enumerate(demands)),
            )
            step_energy = sum(stays[n][2] for n in active)
            outcomes.append((energy + step_energy, cost + step_energy * rates[step]))
        return min(outcomes, key=lambda outcome: (-outcome[0], outcome[1]))

    return solve(0, tuple(stay[3] for stay in stays))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4), st.integers(1, 5), st.integers(1, 4), st.integers(1, 5)
        ),
        max_size=5,
    ),
    st.lists(st.tuples(st.integers(1, 3), st.integers(-2, 8)), min_size=5, max_size=5),
    st.integers(0, 3),
)
def test_schedule_matches_brute_force_optimum(sessions, intervals, chargers):
    lengths, rates = map(np.array, zip(*intervals))
    starts = np.append(0, lengths.cumsum())
    schedule = charger_flow.Schedule(lengths, rates / 8, chargers)
    stays = [
        (first, min(first + width, 5), power / 4, demand)
        for first, width, power, demand in sessions
    ]
    for stay in stays:
        schedule.add(*stay)
    usage = [
        pair
        for stay, use in zip(stays, schedule.use)
        for pair in zip(stay[2] * use, rates[stay[0] :])
    ]
    stays_in_steps = [
        (starts[first], starts[end], power, demand)
        for first, end, power, demand in stays
    ]
    expected = brute_force_optimum(stays_in_steps, rates.repeat(lengths), chargers)
    assert (
        sum(energy for energy, _ in usage),
        sum(energy * rate for energy, rate in usage),
    ) == expected


@pytest.mark.parametrize("seed", range(60))
def test_pooled_schedule_matches_unpooled_energy_and_cost(seed):
    rng = np.random.default_rng(seed)
    hours = np.arange(6).repeat(rng.integers(1, 9, 6))
    lengths = rng.integers(1, 30, 48)
    lengths = lengths[: len(hours)]
    rates = rng.integers(-2, 8, 6)[hours] / 8
    chargers = seed % 5
    spans = [
        sorted(rng.choice(len(hours) + 1, 2, replace=False))
        for _ in range(rng.integers(1, 40))
    ]
    stays = [
        (first, end, rng.integers(1, 9) / 8, rng.integers(1, 120))
        for first, end in spans
    ]
    unpooled = charger_flow.Schedule(lengths, rates, chargers)
    for stay in stays:
        unpooled.add(*stay)

    def get_totals(plan):
        usage = [
            (stay[2] * use, rates[hours.searchsorted(stay_hours)])
            for stay, (stay_hours, use) in zip(stays, plan)
        ]
        return sum(energy.sum() for energy, _ in usage), sum(
            energy @ rate for energy, rate in usage
        )

    pooled = charger_flow.PooledSchedule(lengths, rates, hours, chargers, stays).solve()
    assert get_totals(pooled) == get_totals(
        (hours[stay[0] : stay[1]], use) for stay, use in zip(stays, unpooled.use)
    )


def test_congested_depot_is_fully_utilized_without_scanning_every_stay_interval(
    monkeypatch,
):
    hour_us = 3_600_000_000
    rng = np.random.default_rng(0)
    original_add = charger_flow.Schedule.add

    def add_with_span_check(schedule, first, end, *args):
        assert end - first < 100
        original_add(schedule, first, end, *args)

    monkeypatch.setattr(charger_flow.Schedule, "add", add_with_span_check)
    arrivals = rng.integers(0, 48 * hour_us, 2_000)
    stays = pd.DataFrame(
        {
            "arrives": arrivals,
            "leaves": arrivals + rng.integers(hour_us, 20 * hour_us, 2_000),
        }
    )
    stays = stays.assign(
        start_event_id=stays.index.astype(str),
        charger_count=5,
        power_kw=100.0,
        needed_kwh=60.0,
    )
    plan = charger_flow.plan_group(
        stays, pd.DataFrame({"hour_of_week": range(168), "rate": rng.random(168)})
    )
    assert plan.groupby("hour")["kwh"].sum().loc[1:48].tolist() == pytest.approx(
        [500] * 48
    )
    assert plan.groupby("start_event_id")["kwh"].sum().max() == pytest.approx(60)


def test_materialization_count_is_bounded_for_long_queue(spark, plan, monkeypatch):
    calls = []
    materialize = charge_planning.materialize
    monkeypatch.setattr(
        charge_planning, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    result = plan({f"V{n}": 18 + 500 for n in range(500)})
    assert values(
        result.groupBy("is_placed").agg(F.round(F.sum("grid_kwh"), 6).alias("kwh")),
        "kwh",
    ) == [50_000]
    assert len(calls) <= 10


def test_charging_shifts_to_lowest_cost_or_lowest_carbon_hour(plan):
    cheapest = plan({"V1": 30})
    assert energy_by_hour(cheapest) == {("V1", 2): 100}
    assert values(cheapest, "planned_cost_sek", "observed_cost_sek") == [
        pytest.approx((10, 100))
    ]
    assert energy_by_hour(plan({"V1": 30}, objective="carbon")) == {("V1", 23): 100}


def test_shared_charger_prioritizes_earlier_departure(plan):
    assert energy_by_hour(plan({"stays": 30, "leaves": 27})) == {
        ("leaves", 2): 100,
        ("stays", 3): 100,
    }


def test_depot_power_cap_extends_session(plan):
    assert energy_by_hour(plan({"V1": 30}, depot(max_charger_power_kw=60))) == {
        ("V1", 2): 60,
        ("V1", 3): 40,
    }


def test_reports_unplaced_energy_when_no_charger_is_available(plan):
    assert energy_by_hour(plan({"V1": 19, "V2": 19})) == {
        ("V1", 18): 100,
        ("V2", None): 100,
    }


def test_morning_arrival_can_charge_overnight(plan):
    assert values(plan({"V1": 30}, start=10), "hour_start", "planned_cost_sek") == [
        (at(hours=26), pytest.approx(10))
    ]


def test_energy_is_unplaced_only_when_chargers_are_fully_utilized(plan):
    result = plan({f"V{n}": 22 + n % 2 for n in range(60)}, depot(charger_count=3))
    per_hour = dict(
        values(
            result.groupBy("hour_start").agg(F.sum("grid_kwh").alias("kwh")),
            "hour_start",
            "kwh",
        )
    )
    assert per_hour == pytest.approx(
        {None: 4_500, **{at(hours=hour): 300 for hour in range(18, 23)}}
    )


def test_places_all_sessions_at_large_depot(plan):
    result = plan({f"V{n}": 19 for n in range(2_500)}, depot(charger_count=2_500))
    assert values(result.groupBy("is_placed").count(), "is_placed", "count") == [
        (True, 2_500)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_plan_is_complete_and_feasible(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    warehouse = Warehouse(spark, data_dir)
    plan = records(energy.plan_cheapest_charging(spark, data_dir, out_dir))
    observed = records(
        charging.depot_sessions(warehouse["telemetry"], warehouse["depots"])
    )
    sessions = {row["start_event_id"]: row for row in observed if row["grid_kwh"] > 0}
    depots = {row["depot_id"]: row for row in records(warehouse["depots"])}
    dispatches = run_sql(
        data_dir, "SELECT vehicle_id, dispatched_at FROM legs"
    ).to_pylist()

    energy_by_session = Counter()
    charger_hours = Counter()
    for row in plan:
        session = sessions[row["start_event_id"]]
        energy_by_session[row["start_event_id"]] += row["grid_kwh"]
        assert row["power_kw"] <= depots[row["depot_id"]]["max_charger_power_kw"]
        if row["is_placed"]:
            hours = row["grid_kwh"] / row["power_kw"]
            charger_hours[row["depot_id"], row["hour_start"]] += hours
            dispatch_times = [
                d["dispatched_at"]
                for d in dispatches
                if d["vehicle_id"] == row["vehicle_id"]
            ]
            departure = min(
                (ts for ts in dispatch_times if ts > session["started_at"]),
                default=at(days=999),
            )
            window_end = min(
                max(departure, session["ended_at"]),
                row["hour_start"] + timedelta(hours=1),
            )
            assert (
                hours
                <= (window_end - max(session["started_at"], row["hour_start"]))
                / timedelta(hours=1)
                + 1e-9
            )
    assert energy_by_session == pytest.approx(
        {key: session["grid_kwh"] for key, session in sessions.items()}
    )
    assert all(
        hours <= depots[depot_id]["charger_count"] + 1e-9
        for (depot_id, _), hours in charger_hours.items()
    )
    assert (
        values(
            open_output_table(spark, out_dir, "charging_plan_report").read(),
            "saved_sek",
        )[0]
        > 0
    )
