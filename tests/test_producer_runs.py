"""Change feed handling when the producer restarts and reuses dispatch ids and sequence numbers."""

import random

import pytest

from haulwatt.sources.paths import Location
from haulwatt.streaming import producer_runs
from tests.support import (
    at,
    make_df,
    leg_change,
    open_output_table,
    corrupt_files,
    values,
)


def change(hour, change_seq, dispatch_id, **overrides):
    return leg_change(
        dispatch_id,
        change_seq,
        **{"changed_at": at(hours=hour), "received_at": at(hours=hour)} | overrides
    )


def brute_force_run_legs(changes):
    """Compute the expected legs of each run in one pass over the deduplicated changes, in send order."""
    legs, run_number, previous_seq = {}, 0, None
    for sent_at, change_seq, dispatch_id in sorted(
        {(c["changed_at"], c["change_seq"], c["dispatch_id"]) for c in changes}
    ):
        run_number = run_number + (previous_seq is None or change_seq <= previous_seq)
        previous_seq = change_seq
        legs[run_number, dispatch_id] = (run_number, dispatch_id, change_seq, sent_at)
    return sorted(legs.values())


def test_id_reused_across_runs_gives_two_legs_despite_duplicates_and_reordering(
    small_spark, out_dir
):
    arrival = change(
        2, 3, "DSP-1", actual_arrival_at=at(hours=2), received_at=at(days=9)
    )
    first_run = [change(0, 1, "DSP-1"), change(1, 2, "DSP-2"), arrival, arrival]
    second_run = [change(31, 2, "DSP-1", vehicle_id="V9")]
    location = Location(small_spark, out_dir)
    for changes in (second_run, first_run + second_run):
        legs_df = producer_runs.replay_legs_across_runs(
            make_df(small_spark, "leg_changes", changes), location, rows_per_batch=9
        )
    assert values(legs_df, "run_number", "dispatch_id", "change_seq", "vehicle_id") == [
        (1, "DSP-1", 3, "V1"),
        (1, "DSP-2", 2, "V1"),
        (2, "DSP-1", 2, "V9"),
    ]
    report_df = open_output_table(small_spark, out_dir, "run_report").read()
    assert values(report_df, *report_df.columns) == [
        (1, at(), at(hours=2), 2, 1),
        (2, at(hours=31), at(hours=31), 1, 1),
    ]


def make_random_batches(seed):
    rng = random.Random(seed)
    changes = [
        change(7 * (n // 2), n % 9 + rng.choice([0, 0, 0, 1]), rng.choice("abc"))
        for n in range(30)
    ]
    return [rng.choices(changes, k=size) for size in (4, 5, 25)]


BATCHES = {
    "a late change splits a run": [
        [change(0, 1, "a"), change(90, 5, "a"), change(91, 6, "b")],
        [change(50, 9, "c")],
    ],
    "a run grows backwards, then splits": [
        [change(9, 5, "a")],
        [change(0, 1, "a")],
        [change(5, 7, "a")],
    ],
    "random": make_random_batches(1),
    "random again": make_random_batches(2),
}


@pytest.mark.parametrize("case", BATCHES)
def test_any_arrival_order_matches_brute_force(
    small_spark, side_by_side, out_dir, case
):
    def apply_batches(case):
        ledger = producer_runs.RunLedger(Location(small_spark, out_dir) / case)
        for batch in BATCHES[case]:
            ledger.apply(make_df(small_spark, "leg_changes", batch).coalesce(1))
        return values(
            ledger.legs(), "run_number", "dispatch_id", "change_seq", "changed_at"
        )

    assert side_by_side(apply_batches) == brute_force_run_legs(sum(BATCHES[case], []))


def test_changes_ordered_by_custom_timestamp_column_do_not_read_log(
    small_spark, out_dir
):
    ledger = producer_runs.RunLedger(
        Location(small_spark, out_dir), sent_at="received_at"
    )
    for hour in (0, 1):
        ledger.apply(
            make_df(
                small_spark,
                "leg_changes",
                [change(-hour, 2 - hour, "a", received_at=at(hours=hour))],
            )
        )
        corrupt_files(ledger.log.location.path)
    assert values(ledger.legs(), "run_number", "change_seq") == [(1, 2), (2, 1)]
