from datetime import date

from reelmart import open_tables, read_published
from reelmart.jobs.campaign import SEGMENT_ACTIONS, rfm_campaign_run
from tests.support.results import collect_by_key, collect_rows


def test_publishes_targets_per_action_and_rerun_overwrites_same_date(
    spark, sample, output
):
    as_of = date(2006, 3, 1)
    db = open_tables(spark, sample)
    rfm_campaign_run(
        spark, db.replacing(renter=db.renter.where("active")), output, as_of=as_of
    )
    scored = rfm_campaign_run(spark, db, output, as_of=as_of).collect()

    published = read_published(spark, output / "2006-03-01")
    segment_sizes = collect_by_key(
        published["segment_summary"], "rfm_segment", "customers"
    )
    assert (
        sum(segment_sizes.values())
        == len(scored)
        == published["scored_customers"].count()
    )
    for segment, action in SEGMENT_ACTIONS.items():
        targets = sorted(
            collect_rows(published[f"{action}_targets"], "priority", "customer_id")
        )
        expected = [
            (row.priority, row.customer_id)
            for row in scored
            if row.rfm_segment == segment
        ]
        assert targets == sorted(expected)
        assert [priority for priority, _ in targets] == list(
            range(1, segment_sizes[segment] + 1)
        )


def test_past_only_excludes_activity_on_or_after_as_of_date(spark, shop):
    early_customer, late_customer = shop.customers(2)
    shop.rental("1.00", customer_id=early_customer, rental_date="2005-05-31 23:59")
    shop.rental("1.00", customer_id=late_customer, rental_date="2005-06-01")
    scored = rfm_campaign_run(
        spark, shop.write(), as_of=date(2005, 6, 1), past_only=True
    )
    assert collect_rows(scored, "customer_id") == [early_customer]
