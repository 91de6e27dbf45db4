"""Tests for local-time tariff pricing across DST transitions and fractional-hour UTC offsets."""

from datetime import UTC, date, datetime, timedelta

import pytest

from haulwatt.plans import energy
from haulwatt.sources.paths import Location
from haulwatt.sources.warehouse import Warehouse
from tests.support import (
    depot,
    make_mapping_file_rows,
    ping,
    open_output_table,
    records,
    values,
    write_warehouse,
)

SPRING = date(2025, 3, 30)
AUTUMN = date(2025, 10, 26)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Warehouse with 1 kW of charging for four UTC days from the Saturday before each DST transition.

    The price per kWh equals the hour of day.
    """

    def make_charging_pings(dst_date):
        start = datetime(*dst_date.timetuple()[:3], tzinfo=UTC)
        charging = {"is_charging": True, "charge_power_kw": 1.0}
        return [
            ping(ts=start - timedelta(1), **charging),
            ping(ts=start + timedelta(3)),
        ]

    prices = [
        {
            "price_zone": "Z1",
            "hour_of_day": hour,
            "day_type": day_type,
            "price_sek_per_kwh": hour,
        }
        for hour in range(1, 24)
        for day_type in ("weekday", "weekend")
    ]
    tables = {
        "depots": [depot()],
        "mapping_files": make_mapping_file_rows({"tariffs.json": prices}),
    }
    return write_warehouse(
        tmp_path_factory.mktemp("zones"),
        telemetry=make_charging_pings(SPRING) + make_charging_pings(AUTUMN),
        **tables
    )


def test_dst_days_and_fractional_offsets_are_priced_in_local_time(spark, data_dir):
    zones = ["Europe/Stockholm", "Asia/Kolkata", "Asia/Kathmandu", "Atlantic/Azores"]
    rows = records(energy.depot_power_statement(spark, data_dir, time_zones=zones))
    metrics = {
        (row.pop("time_zone"), row.pop("local_date")): tuple(row.values())[1:]
        for row in rows
    }
    full_day_cost = sum(range(24))
    # Tuple fields: hours, energy, peak energy, unpriced energy, cost, UTC-based cost and maximum hourly load.
    assert metrics[zones[0], SPRING] == (
        23,
        23,
        0,
        1,
        full_day_cost - 2,
        full_day_cost - 22,
        1,
    )
    assert metrics[zones[0], AUTUMN] == (
        25,
        25,
        0,
        1,
        full_day_cost + 2,
        full_day_cost + 22,
        1,
    )
    assert metrics[zones[0], AUTUMN + timedelta(1)] == (
        24,
        24,
        12,
        1,
        full_day_cost,
        full_day_cost,
        1,
    )
    assert metrics[zones[1], SPRING - timedelta(1)] == (
        24,
        18.5,
        0,
        0,
        2.5 + sum(range(6, 24)),
        sum(range(18)) + 9,
        1,
    )
    assert metrics[zones[3], SPRING][:4] == (23, 23, 0, 0) and metrics[
        zones[3], AUTUMN
    ][:4] == (25, 25, 0, 2)
    assert {
        sum(day[1] for (zone, _), day in metrics.items() if zone == zone_name)
        for zone_name in zones
    } == {2 * 96}


def test_power_statement_defaults_to_utc_and_is_overwritten_on_rerun(
    spark, data_dir, out_dir
):
    for _ in range(2):
        energy.write_power_statement(
            Warehouse(spark, data_dir), Location(spark, out_dir)
        )
    statement_df = open_output_table(spark, out_dir, "power_statement").read()
    assert (
        values(statement_df, "time_zone", "grid_kwh", "cost_sek", "utc_cost_sek")
        == [("UTC", 24, 276, 276)] * 8
    )


def test_hour_slices_align_to_time_zone_and_preserve_total_energy(spark, data_dir):
    slices_df = energy.charging_hour_slices(spark, data_dir, "Asia/Kolkata")
    slices = values(slices_df, "hour_start", "grid_kwh", "price_sek_per_kwh")
    first_hour_start = datetime(2025, 3, 28, 23, 30, tzinfo=UTC)
    assert slices[:2] == [
        (first_hour_start, 0.5, 5),
        (first_hour_start + timedelta(hours=1), 1, 6),
    ]
    assert sum(kwh for _, kwh, _ in slices) == 2 * 96
    kwh_by_date = dict(
        values(
            energy.charging_cost_emissions(spark, data_dir, "Europe/Stockholm"),
            "charge_date",
            "grid_kwh",
        )
    )
    assert (kwh_by_date[SPRING], kwh_by_date[AUTUMN]) == (23, 25)
