from reelmart import read_published
from reelmart.jobs.promotions import store_promotion_plan
from tests.support.results import collect_rows


def test_plans_campaigns_around_peak_month_across_year_boundary(spark, shop, output):
    shop.add("store")
    spy_copy = shop.copy(shop.film("Spy"))
    drama_copy = shop.copy(shop.film("Drama"))
    active_customer = shop.add("renter", email="fan@example.org")
    inactive_customer = shop.add("renter", active=False)
    for day, inventory_id, customer_id, amount in [
        ("2005-01-01", spy_copy, active_customer, "10.00"),
        ("2005-03-01", drama_copy, inactive_customer, "7.00"),
        ("2005-06-01", drama_copy, inactive_customer, "1.00"),
        ("2005-07-01", drama_copy, inactive_customer, "6.00"),
        ("2004-12-01", spy_copy, inactive_customer, "6.01"),
    ]:
        shop.rental(
            amount, inventory_id=inventory_id, customer_id=customer_id, rental_date=day
        )

    assert sorted(collect_rows(store_promotion_plan(spark, shop.write(), output))) == [
        (1, 3, "off_peak", "7.00", "-1.00", "Spy", 1),
        (1, 6, "off_peak", "1.00", "5.00", "Spy", 1),
        (1, 7, "off_peak", "6.00", "0.00", "Spy", 1),
        (1, 12, "build_up", "6.01", "-0.01", "Drama", 0),
    ]
    audiences = read_published(spark, output)["promotion_audiences"]
    expected = [(month, "fan@example.org") for month in (3, 6, 7)]
    assert sorted(collect_rows(audiences, "month", "email")) == expected
