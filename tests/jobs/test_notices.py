from datetime import date

from reelmart import read_published
from reelmart.jobs.notices import overdue_notices
from tests.support.results import collect_by_key


def test_notices_escalate_and_are_published_per_date(spark, shop, output):
    shop.customers(1)
    shop.copy(shop.film(rental_duration=3, replacement_cost="19.99"))
    for day in (19, 18, 17, 16, 11, 10):
        shop.rental(rental_date=f"2005-05-{day} 23:59")
    tables = shop.write()
    for day in (20, 21, 20):
        overdue_notices(spark, tables, output, as_of=date(2005, 5, day))

    notices = read_published(spark, output / "2005-05-20")["notices"]
    assert collect_by_key(
        notices, "days_overdue", "notice", "late_fee", "replacement_charge"
    ) == {
        -1: ("reminder", "0.00", "0.00"),
        1: ("overdue", "1.00", "0.00"),
        6: ("overdue", "6.00", "0.00"),
        7: ("replace", "7.00", "19.99"),
    }
    assert read_published(spark, output / "2005-05-21")["notices"].count() == 5
