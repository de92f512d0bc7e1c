import pytest

from reelmart.plans import catalogue
from tests.support.results import collect_by_key, collect_rows


@pytest.fixture
def tables(shop):
    """Write a small film catalogue.

    It has a popular film in two categories, a never-rented film, two unstocked films
    and a rented copy with an orphaned `film_id`.
    """
    popular_copy_id = shop.copy(shop.film("Drama", "DRAMA", replacement_cost="4.00"))
    for amounts in (["1.00", "1.01"], ["3.00"], []):
        shop.rental(*amounts, inventory_id=popular_copy_id)
    shop.copy(shop.film("Spy"))
    shop.film("Drama")
    shop.film("Spy")
    shop.rental("9.00", inventory_id=shop.copy(film_id=99))
    return shop.write()


def test_multi_category_film_has_full_rental_count_in_each_category(spark, tables):
    films_df = catalogue.most_rented_films(spark, tables)
    assert collect_rows(films_df, "category", "times_rented") == [
        ("DRAMA", 3),
        ("Drama", 3),
    ]


def test_least_rented_films_includes_unrented_and_excludes_unstocked(spark, tables):
    films_df = catalogue.least_rented_films(spark, tables, limit=2)
    assert collect_rows(films_df, "film_id", "times_rented") == [(2, 0), (1, 3)]


def test_category_revenue_counts_payments_and_is_case_sensitive(spark, tables):
    assert collect_rows(catalogue.category_revenue(spark, tables)) == [
        ("DRAMA", 3, "5.01", "1.67"),
        ("Drama", 3, "5.01", "1.67"),
    ]


def test_unstocked_films_are_counted_and_evaluated_by_category_demand(spark, tables):
    assert collect_rows(catalogue.inventory_gap(spark, tables)) == [(4, 2, 2)]
    films_df = catalogue.unstocked_films(spark, tables)
    advice = collect_by_key(films_df, "film_id", "expected_rentals", "advice")
    assert advice == {3: ("3.0", "stock"), 4: ("0.0", "drop")}


def test_film_roi_and_status(spark, tables):
    assert collect_by_key(
        catalogue.film_roi_review(spark, tables), "film_id", "roi_pct", "status"
    ) == {
        1: ("25.3", "rented"),
        2: ("-100.0", "never_rented"),
        3: (None, "unstocked"),
        4: (None, "unstocked"),
    }
