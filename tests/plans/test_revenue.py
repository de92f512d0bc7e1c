from decimal import Decimal

from reelmart.plans import revenue
from tests.support.results import collect_by_key, collect_rows


def test_mom_growth_skips_missing_months_and_is_null_after_zero_revenue(spark, shop):
    for month, amount in [
        ("01", "100.00"),
        ("03", "150.00"),
        ("04", "0.00"),
        ("05", "-50.00"),
    ]:
        shop.add("payment", payment_date=f"2005-{month}-01", amount=amount)
    tables = shop.write()
    assert collect_rows(
        revenue.revenue_growth_mom(spark, tables), "month", "mom_growth_pct"
    ) == [
        ("2005-01", None),
        ("2005-03", "50.0"),
        ("2005-04", "-100.0"),
        ("2005-05", None),
    ]
    running_totals = collect_rows(
        revenue.cumulative_revenue(spark, tables), "cumulative_revenue"
    )
    assert running_totals == ["100.00", "250.00", "250.00", "200.00"]
    shares = collect_rows(revenue.monthly_revenue_share(spark, tables), "revenue_pct")
    assert shares == ["50.0", "75.0", "0.0", "-25.0"]


def test_reconciliation_buckets_payments_by_first_unmatched_foreign_key(spark, shop):
    valid_copy_id = shop.copy(store_id=shop.add("store"))
    orphaned_copy_id = shop.copy(store_id=9)
    shop.add("payment", amount="1.00")
    shop.add("payment", amount="2.00", rental_id=99)
    shop.rental("3.00", inventory_id=99)
    shop.rental("4.00", inventory_id=orphaned_copy_id)
    rental_id = shop.rental("6.00", inventory_id=valid_copy_id)
    shop.add("payment", amount="5.00", rental_id=rental_id, customer_id=2)
    assert collect_by_key(
        revenue.revenue_reconciliation(spark, shop.write()), "bucket", "revenue"
    ) == {
        "unlinked": "1.00",
        "unknown_rental": "2.00",
        "unknown_copy": "3.00",
        "unknown_store": "4.00",
        "other_payer": "5.00",
        "matched": "6.00",
    }


def test_reconciliation_buckets_sum_to_total_revenue(spark, sample):
    bucket_totals = collect_rows(
        revenue.revenue_reconciliation(spark, sample), "revenue"
    )
    running_totals = collect_rows(
        revenue.cumulative_revenue(spark, sample), "cumulative_revenue"
    )
    assert sum(map(Decimal, bucket_totals)) == Decimal(running_totals[-1])
