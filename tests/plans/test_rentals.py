from datetime import date

from reelmart.plans import rentals
from tests.support.results import collect_by_key, collect_rows


def test_lateness_is_measured_in_calendar_days(spark, shop):
    shop.copy(shop.film("Spy", rental_duration=3))
    shop.rental(rental_date="2005-05-01 23:59", return_date="2005-05-05 00:01")
    shop.rental(rental_date="2005-05-01 00:01", return_date="2005-05-04 23:59")
    shop.rental(rental_date="2005-05-01", return_date="2005-09-01", inventory_id=99)
    shop.rental(rental_date="2005-05-01")
    tables = shop.write()
    assert collect_rows(rentals.late_return_rate(spark, tables)) == [(1, "33.3")]
    by_category_df = rentals.late_returns_by_category(spark, tables)
    assert collect_rows(by_category_df) == [("Spy", 2, 1, "50.0", "1.00")]
    assert collect_rows(rentals.rental_duration_by_category(spark, tables)) == [
        ("Spy", "3.5", 3)
    ]


def test_each_late_day_is_charged_at_its_tier_rate(spark, shop):
    shop.copy(shop.film(rental_duration=0))
    for days_late in (0, 3, 4, 7, 9):
        shop.rental(rental_date="2005-05-10", return_date=f"2005-05-{10 + days_late}")
    assert collect_rows(rentals.tiered_late_fees(spark, shop.write())) == [
        (1, 1, "3.00", "3.00"),
        (4, 2, "11.00", "13.50"),
        (8, 1, "9.00", "13.00"),
    ]


def test_unreturned_rentals_includes_rentals_not_yet_due(spark, shop):
    shop.customers(1)
    shop.rental(inventory_id=shop.copy(shop.film()), rental_date="2005-05-01 23:59")
    unreturned_df = rentals.unreturned_rentals(
        spark, shop.write(), as_of=date(2005, 5, 2)
    )
    assert collect_rows(unreturned_df, "days_since_rental") == [1]


def test_overlap_count_includes_all_earlier_open_rentals(spark, shop):
    rental_periods = [
        ("01", "09"),
        ("02", "03"),
        ("03", "01"),
        ("04", None),
        ("04", "04"),
        ("09", "10"),
    ]
    for rental_day, return_day in rental_periods:
        shop.rental(
            rental_date=f"2005-05-{rental_day}",
            return_date=return_day and f"2005-05-{return_day}",
        )
    overlaps_df = rentals.overlapping_rentals(spark, shop.write())
    assert collect_by_key(overlaps_df, "rental_id", "still_out") == {
        2: 1,
        3: 1,
        4: 1,
        5: 2,
        6: 1,
    }
