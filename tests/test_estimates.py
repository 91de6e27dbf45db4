"""Check that jobs with approximate or non-unique results stay within bounds computed by brute force."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from haulwatt.operators import deliveries, dispatch, forecasts, timeline
from haulwatt.operators.weather import RouteWeather
from haulwatt.plans import batteries, shipments, telemetry
from haulwatt.plans.dispatch import eligible_drivers
from haulwatt.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    at,
    make_df,
    leg,
    ping,
    open_output_table,
    records,
    run_sql,
    values,
    vehicle_day,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def assert_counts_are_close(estimates, pings):
    distinct_ids = defaultdict(lambda: defaultdict(set))
    driving_pings = [
        row
        for row in pings
        if row.get("route_id") is not None and not row["is_charging"]
    ]
    first_day = min(row["ts"] for row in driving_pings).replace(
        hour=0, minute=0, second=0
    )
    for row in driving_pings:
        hour = row["ts"].replace(minute=0, second=0)
        for period in [
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("all", first_day),
        ]:
            for entity in ("vehicle", "driver", "shipment"):
                distinct_ids[period][entity] |= {row.get(f"{entity}_id")} - {None}
    assert sorted((row["grain"], row["period_start"]) for row in estimates) == sorted(
        distinct_ids
    )
    for row in estimates:
        for entity, ids in distinct_ids[row["grain"], row["period_start"]].items():
            assert row[f"{entity}_count"] == pytest.approx(len(ids), rel=0.05)


@PARAMETRIZE_DATASETS
def test_active_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = records(telemetry.active_fleet_counts(spark, data_dir))
    assert_counts_are_close(estimates, run_sql(data_dir, "FROM telemetry").to_pylist())


def test_active_counts_are_within_tolerance_for_large_fleet(spark):
    pings = [
        ping(n * 3, vehicle_id=f"V{n % 30_000}", shipment_id=f"H{n}", route_id="R1")
        for n in range(50_000)
    ]
    assert_counts_are_close(
        records(timeline.active_counts(make_df(spark, "telemetry", pings))), pings
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, warehouse):
    delays = {
        "long": [n * n % 10_007 - 500 for n in range(30_000)],
        "tied": [5, 5, 5, 9],
        "single": [-3],
    }
    legs = [
        leg(
            f"{route_id}{n}",
            route_id=route_id,
            promised_arrival_at=at(),
            actual_arrival_at=at(delay),
        )
        for route_id, route_delays in delays.items()
        for n, delay in enumerate(route_delays)
    ]
    result = records(
        shipments.delay_percentiles(
            spark, warehouse(legs=[*legs, leg("open", route_id="unsettled")])
        )
    )
    assert {row["route_id"] for row in result} == set(delays)
    for row in result:
        sorted_delays = sorted(delays[row["route_id"]])
        assert (row["leg_count"], row["max_delay_seconds"]) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        for column, quantile in deliveries.DELAY_QUANTILES.items():
            ranks = [
                rank
                for rank, delay in enumerate(sorted_delays, 1)
                if delay == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(sorted_delays)) for rank in ranks)
                <= 0.005 * len(sorted_delays) + 1
            )


def test_suggested_drivers_are_sampled_uniformly_from_eligible_pool(spark, warehouse):
    driver_rows = [
        {"driver_id": f"P{n}", "home_depot_id": depot_id}
        for n, depot_id in enumerate("AAAB")
    ]
    leg_rows = [
        leg(f"{depot_id}{n}", origin_depot_id=depot_id)
        for depot_id in "AC"
        for n in range(1_200)
    ]
    data_dir = warehouse(
        legs=[*leg_rows, leg("pod", vehicle_type="autonomous_pod")], drivers=driver_rows
    )
    legs, drivers = (Warehouse(spark, data_dir)[name] for name in ("legs", "drivers"))
    suggestions = eligible_drivers(spark, data_dir)
    assert Counter(
        values(
            suggestions,
            "origin_depot_id",
            "pool_kind",
            "pool_size",
            "suggested_driver_id",
        )
    ) == {
        **{("A", "depot", 3, f"P{n}"): pytest.approx(400, abs=60) for n in range(3)},
        **{("C", "all", 4, f"P{n}"): pytest.approx(300, abs=60) for n in range(4)},
        ("A", "none", 0, None): 1,
    }
    repartitioned = dispatch.suggest_drivers(
        legs.repartition(5), drivers.repartition(3)
    )
    assert_same_table(repartitioned.toArrow(), suggestions.toArrow())
    without_drivers = dispatch.suggest_drivers(legs, drivers.limit(0))
    assert set(values(without_drivers, "pool_size", "suggested_driver_id")) == {
        (0, None)
    }


def test_health_forecast_halves_last_value_baseline_error(spark, sample_dir, out_dir):
    forecast = records(batteries.forecast_battery_health(spark, sample_dir, out_dir))
    model_error, baseline_error = (
        statistics.median(
            abs(row[prediction_col] - row["actual_soh_pct"]) for row in forecast
        )
        for prediction_col in ("forecast_soh_pct", "last_known_soh_pct")
    )
    assert len(forecast) >= 300 and model_error <= baseline_error / 2
    (report,) = records(
        open_output_table(spark, out_dir, "health_forecast_report").read()
    )
    assert (
        report["forecast_error_pct"],
        report["last_known_error_pct"],
    ) == pytest.approx((model_error, baseline_error), rel=0.05)


def test_health_forecast_ignores_future_data_and_pack_swaps(spark):
    def run_forecast(future_soh):
        history = [
            vehicle_day(n, state_of_health_pct=(80 if n < 20 else 99) - n / 100)
            for n in range(41)
        ]
        rising = [
            vehicle_day(n, vehicle_id="rising", state_of_health_pct=90 + n / 100)
            for n in range(30, 41)
        ]
        future = [
            vehicle_day(70, vehicle_id=name, state_of_health_pct=future_soh)
            for name in ("V1", "rising", "new")
        ]
        days = make_df(spark, "vehicle_days", [*history, *history, *rising, *future])
        vehicles = make_df(
            spark, "vehicles", [{"vehicle_id": "rising", "battery_chemistry": "LFP"}]
        )
        return dict(
            values(
                forecasts.forecast_health(days, vehicles),
                "vehicle_id",
                "forecast_soh_pct",
            )
        )

    assert (
        run_forecast(10.0)
        == run_forecast(99.0)
        == pytest.approx({"V1": 98.3, "rising": 90.4})
    )


def test_lateness_scores_meet_auc_and_calibration_thresholds(
    spark, sample_dir, out_dir
):
    scores = records(shipments.predict_late_delivery(spark, sample_dir, out_dir))
    assert all(0 <= row["late_probability"] <= 1 for row in scores)
    late = [row["late_probability"] for row in scores if row["was_late"] is True]
    on_time = [row["late_probability"] for row in scores if row["was_late"] is False]
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in late for neg in on_time
    )
    assert len(late + on_time) >= 200 and auc >= 0.8
    assert statistics.mean(late + on_time) == pytest.approx(
        len(late) / len(late + on_time), abs=0.07
    )
    assert values(
        open_output_table(spark, out_dir, "late_delivery_report").read(), "auc"
    ) == pytest.approx([auc])


def test_lateness_scores_have_no_label_leakage(spark, sample_dir):
    legs = run_sql(sample_dir, "FROM legs").to_pylist()
    cutoff = max(row["dispatched_at"] for row in legs) - timedelta(days=14)
    label_overrides = {
        "actual_arrival_at": cutoff - timedelta(days=1),
        "delivered_on_time": False,
    }
    altered_legs = [
        row | label_overrides if row["dispatched_at"] >= cutoff else row for row in legs
    ]
    weather = RouteWeather.of(Warehouse(spark, sample_dir))
    before, after = (
        values(
            forecasts.predict_lateness(make_df(spark, "legs", rows), weather),
            "dispatch_id",
            "late_probability",
        )
        for rows in (legs, altered_legs)
    )
    assert before == after
    assert len(before) == sum(
        row["dispatched_at"] >= cutoff and row["promised_arrival_at"] is not None
        for row in legs
    )


@pytest.mark.parametrize("holdout_days", [2, 14])
def test_holdout_legs_are_scored_even_without_training_data(
    spark, awkward_dir, holdout_days
):
    scores = values(
        shipments.predict_late_delivery(spark, awkward_dir, holdout_days=holdout_days),
        "late_probability",
    )
    assert scores and all(0 <= score <= 1 for score in scores)
