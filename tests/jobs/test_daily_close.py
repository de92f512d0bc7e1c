from datetime import date

from reelmart import read_published
from reelmart.jobs.daily_close import daily_close_run
from reelmart.plans.catalogue import inventory_gap
from tests.support import by_hand
from tests.support.results import collect_rows
from tests.support.stops import stopped_before_publishing


def compute_expected_metrics(dataset_dir):
    tables = by_hand.read_tables(dataset_dir)
    logs = tables["film_changes"], tables["rental_changes"]
    for day in sorted({row["changed_at"].date() for log in logs for row in log}):
        end_offsets = (
            [n for n, r in enumerate(log, 1) if r["changed_at"].date() <= day]
            for log in logs
        )
        film_changes, rental_changes = (
            log[: max(offsets, default=0)] for log, offsets in zip(logs, end_offsets)
        )
        films, final_ids, _ = by_hand.apply_film_changes(tables, film_changes)
        film_id_by_inventory_id = {
            row["inventory_id"]: final_ids[row["film_id"]]
            for row in tables["inventory"]
        }
        rentals = by_hand.apply_rental_changes(tables, rental_changes)
        late_returned_flags = [
            bool(returned_at)
            for rental in rentals
            if (film := films.get(film_id_by_inventory_id.get(rental["inventory_id"])))
            for rented_at, returned_at in [
                (rental["rental_date"], rental["return_date"])
            ]
            if ((returned_at.date() if returned_at else day) - rented_at.date()).days
            > film["rental_duration"]
        ]
        unstocked = len(films.keys() - film_id_by_inventory_id.values())
        unreturned = sum(rental["return_date"] is None for rental in rentals)
        yield day, len(films), unstocked, len(
            rentals
        ), unreturned, late_returned_flags.count(False), sum(late_returned_flags)


def test_daily_metrics_match_change_log_replay(spark, any_tables):
    assert collect_rows(daily_close_run(spark, any_tables)) == list(
        compute_expected_metrics(any_tables)
    )


def test_incremental_runs_with_interruption_match_full_run(spark, awkward, output):
    expected = list(compute_expected_metrics(awkward))
    cutoff_date = date(1969, 11, 30)
    partial_result = daily_close_run(spark, awkward, output, last_day=cutoff_date)
    assert collect_rows(partial_result) == [
        row for row in expected if row[0] <= cutoff_date
    ]
    with stopped_before_publishing():
        daily_close_run(spark, awkward, output)
    for _ in range(2):
        assert collect_rows(daily_close_run(spark, awkward, output)) == expected

    published = read_published(spark, output)
    [(film_count, _, unstocked)] = collect_rows(
        inventory_gap(spark, published.as_tables(over=awkward))
    )
    assert (film_count, unstocked, published["rental"].count()) == expected[-1][1:4]
    rejected_seqs = collect_rows(published["rental_quarantine"], "seq")
    assert published.number == 2 and len(rejected_seqs) == len(set(rejected_seqs)) > 0
