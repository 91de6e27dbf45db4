"""Arrival estimates (ETAs) from telemetry and leg change feeds that can arrive out of order."""

from haulwatt.sources.paths import Location
from haulwatt.streaming import late_loads
from tests.support import at, make_df, leg_change, ping, corrupt_files, values


def en_route(minute, km, **overrides):
    return ping(
        60 * minute,
        **{"cumulative_distance_km": float(km), "shipment_id": "H1", "route_id": "R1"}
        | overrides,
    )


def load(change_seq, **overrides):
    """Build a change record for a 78 km leg that takes an hour and is due after 70 minutes."""
    return leg_change(
        "L1",
        change_seq,
        **{"shipment_id": "H1", "promised_arrival_at": at(minutes=70)} | overrides,
    )


def make_load_monitor(spark, out_dir):
    monitor = late_loads.LoadMonitor(Location(spark, out_dir))

    def process_batch(pings=(), changes=()):
        batch_df = late_loads.union_pings_and_changes(
            make_df(spark, "telemetry", pings), make_df(spark, "leg_changes", changes)
        )
        monitor.apply(batch_df.coalesce(1))
        columns = (
            "ping_count",
            "warning_count",
            "first_warned_at",
            "driven_km",
            "estimated_arrival_at",
        )
        return values(monitor.read(), *columns)

    return process_batch


def test_in_order_pings_update_eta_without_reading_log(small_spark, out_dir):
    process_batch = make_load_monitor(small_spark, out_dir)
    slow_ping = en_route(30, 1_026)
    ignored_pings = [en_route(5, 0, route_id="R2"), en_route(6, "nan"), en_route(-1, 0)]
    assert process_batch(
        [en_route(0, 1_000), slow_ping, *ignored_pings], [load(1)]
    ) == [(2, 0, None, 26, at(minutes=70))]
    corrupt_files(f"{out_dir}/load_pings")
    new_feed = [
        en_route(minute, km, ingested_by="event_hub_stream")
        for minute, km in [(32, 5_000), (40, 5_099)]
    ]
    arrival = load(2, actual_arrival_at=at(minutes=41))
    assert process_batch([slow_ping, en_route(31, 1_020), *new_feed], [arrival]) == [
        (5, 2, at(minutes=31), 125, at(minutes=40))
    ]


def test_out_of_order_pings_and_leg_changes_are_applied_in_event_order(
    small_spark, out_dir
):
    process_batch = make_load_monitor(small_spark, out_dir)
    assert process_batch([en_route(20, 126), en_route(50, 139)]) == []
    assert process_batch(changes=[load(1)]) == [
        (2, 2, at(minutes=20), 13, at(minutes=100))
    ]
    assert process_batch([en_route(0, 100)]) == [
        (3, 1, at(minutes=50), 39, at(minutes=80))
    ]
    assert process_batch(
        changes=[load(3, actual_arrival_at=at(minutes=50)), load(2)]
    ) == [(2, 0, None, 26, at(minutes=60))]
    assert process_batch(changes=[load(4, actual_arrival_at=at(minutes=51))]) == [
        (3, 1, at(minutes=50), 39, at(minutes=80))
    ]
    assert process_batch(changes=[load(5, shipment_id="H2")]) == []
