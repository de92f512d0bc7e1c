from datetime import date

from reelmart.plans import customers, dashboard, loyalty
from tests.support.results import collect_by_key, collect_rows


def test_spend_is_attributed_to_renter_or_payer_depending_on_report(spark, shop):
    renter_id, other_payer_id, _ = shop.customers(3)
    rental_id = shop.rental("3.00", customer_id=renter_id)
    shop.add("payment", customer_id=other_payer_id, rental_id=rental_id, amount="1.00")
    shop.add("payment", customer_id=renter_id, amount="2.00")
    tables = shop.write()

    by_renter_df = customers.top_spending_customers(spark, tables)
    assert collect_by_key(
        by_renter_df, "customer_id", "total_rentals", "total_spent"
    ) == {renter_id: (2, "4.00")}
    by_payer_df = customers.customer_rank_in_store(spark, tables)
    assert collect_by_key(by_payer_df, "customer_id", "total_spent") == {
        renter_id: "5.00",
        other_payer_id: "1.00",
    }
    kpis = collect_by_key(dashboard.kpi_dashboard(spark, tables), "metric", "value")
    assert kpis["Avg Revenue per Customer ($)"] == "3.00"
    assert kpis["Avg Rentals per Customer"] == "1.00"


def test_tied_customers_share_a_rank_and_leave_a_gap(spark, shop):
    for store_id, amount in [
        (1, "7.00"),
        (1, "9.00"),
        (2, "1.00"),
        (1, "5.00"),
        (1, "7.00"),
    ]:
        shop.add(
            "payment", customer_id=shop.add("renter", store_id=store_id), amount=amount
        )
    ranked_df = customers.customer_rank_in_store(spark, shop.write())
    ranks = collect_rows(ranked_df, "customer_id", "rank_in_store")
    assert ranks == [(2, 1), (1, 2), (5, 2), (4, 4), (3, 1)]


def test_top_decile_rounds_up_and_breaks_ties_by_id(spark, shop):
    for customer_id in shop.customers(599):
        shop.add("payment", customer_id=customer_id)
    top_decile_df = customers.top_decile_customers(spark, shop.write())
    assert collect_rows(top_decile_df, "customer_id") == list(range(1, 61))


def test_frequency_segments_and_vip_upgrade_candidates(spark, shop):
    for total_rentals, recent_rentals in [
        (9, 0),
        (10, 0),
        (29, 9),
        (30, 4),
        (39, 0),
        (40, 9),
    ]:
        customer_id = shop.add("renter")
        for rental_date in ["2005-11-16 23:59"] * (total_rentals - recent_rentals) + [
            "2005-11-17"
        ] * recent_rentals:
            shop.rental(customer_id=customer_id, rental_date=rental_date)
    tables = shop.write()

    assert collect_rows(customers.rental_frequency_segments(spark, tables)) == [
        ("40+ (VIP)", 1),
        ("30-39 (Loyal)", 2),
        ("20-29 (Regular)", 1),
        ("10-19 (Casual)", 1),
        ("< 10 (Rare)", 1),
    ]
    candidates_df = loyalty.vip_upgrade_candidates(
        spark, tables, as_of=date(2006, 2, 15)
    )
    remaining_to_vip = collect_by_key(
        candidates_df, "rentals", "rentals_to_vip", "days_to_vip"
    )
    assert remaining_to_vip == {30: (10, 225), 39: (1, None)}


def test_cohort_retention_continues_after_inactive_month(spark, shop):
    rental_histories = [
        ["2005-11-30", "2006-01-01", "2006-01-31"],
        ["2005-11-01"],
        ["2005-11-05"],
    ]
    for rental_dates, customer_id in zip(rental_histories, shop.customers(3)):
        for rental_date in rental_dates:
            shop.rental(customer_id=customer_id, rental_date=rental_date)
    assert collect_rows(loyalty.cohort_retention(spark, shop.write())) == [
        ("2005-11", 0, 3, "100.0"),
        ("2005-11", 2, 1, "33.3"),
    ]
