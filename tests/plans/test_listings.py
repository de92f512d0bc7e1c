import pytest

from reelmart.plans import listings
from tests.support.results import collect_by_key


@pytest.fixture
def tables(shop):
    for title, category in [("B", "Spy"), ("A", "Spy"), ("C", "Spy Farce")]:
        film_id = shop.film(category, title=title)
        shop.add(
            "film_actor",
            actor_id=1,
            film_id=film_id,
            first_name="MARY ANN",
            last_name="LEE",
        )
    shop.add("film_actor", actor_id=2, film_id=None)
    for actor_id in range(3, 303):
        shop.add(
            "film_actor",
            actor_id=actor_id,
            film_id=3,
            first_name="al",
            last_name="DOV-ZAN",
        )
    shop.film("Spy", title="Without a cast")
    return shop.write()


def test_filmographies_sort_by_category_name_and_title(spark, tables):
    film_info = collect_by_key(
        listings.actor_info(spark, tables), "actor_id", "film_info"
    )
    assert (film_info[1], film_info[2]) == ("Spy: A, B; Spy Farce: C", None)


def test_actor_list_keeps_duplicate_names_and_is_not_truncated(spark, tables):
    actors_by_film = collect_by_key(listings.film_list(spark, tables), "fid", "actors")
    assert actors_by_film == {
        1: "MARY ANN LEE",
        2: "MARY ANN LEE",
        3: "MARY ANN LEE" + ", al DOV-ZAN" * 300,
    }


def test_actor_names_are_sorted_after_capitalization(spark, tables):
    actors_by_film = collect_by_key(
        listings.nicer_but_slower_film_list(spark, tables), "fid", "actors"
    )
    assert actors_by_film[3] == "Al Dov-zan, " * 300 + "Mary ann Lee"
