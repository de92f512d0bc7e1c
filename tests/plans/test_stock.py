import pytest

from reelmart.plans import stock
from tests.support.results import collect_by_key, collect_rows


@pytest.fixture
def tables(shop):
    """Copy 1 has two open rentals, 2 was returned, 3 was never rented and 4 is in another store."""
    rented_id = shop.copy()
    returned_id = shop.copy()
    _ = shop.copy()
    _ = shop.copy(store_id=2)
    shop.rental(inventory_id=rented_id, customer_id=7, rental_date="2005-05-02")
    shop.rental(inventory_id=rented_id, customer_id=8, rental_date="2005-05-01")
    shop.rental(
        inventory_id=rented_id, rental_date="2005-06-01", return_date="2005-06-02"
    )
    shop.rental(inventory_id=returned_id, return_date="2005-05-02")
    return shop.write()


def test_held_by_customer_uses_latest_open_rental(spark, tables):
    assert collect_rows(
        stock.inventory_held_by_customer(spark, tables, inventory_id=1)
    ) == [(1, 7, 2)]
    assert collect_rows(
        stock.inventory_held_by_customer(spark, tables, inventory_id=2)
    ) == [(2, None, 0)]


def test_inventory_in_stock_filters_by_inventory_id(spark, tables):
    assert collect_rows(stock.inventory_in_stock(spark, tables, inventory_id=1)) == [
        (1, False)
    ]
    assert collect_rows(stock.inventory_in_stock(spark, tables, inventory_id=0)) == []


def test_film_stock_queries_filter_by_film_and_store(spark, tables):
    in_stock_df = stock.film_in_stock(spark, tables, film_id=1, store_id=1)
    assert collect_by_key(in_stock_df, "inventory_id", "film_count") == {2: 2, 3: 2}
    assert collect_rows(
        stock.film_not_in_stock(spark, tables, film_id=1, store_id=1)
    ) == [(1, 1, 1, 1)]
