from collections import Counter
from datetime import datetime
from fractions import Fraction

from reelmart import open_tables
from reelmart.plans.reallocation import inventory_reallocation
from tests.support.results import collect_by_key, collect_rows


def add_recent_rentals(shop, inventory_id, num_rentals, amount):
    for _ in range(num_rentals):
        shop.rental(
            amount,
            inventory_id=inventory_id,
            rental_date="2006-02-01",
            return_date="2006-02-02",
        )


def test_idle_copies_are_reallocated_by_film_revenue_then_by_category(spark, shop):
    source_store, busy_store, top_revenue_store = (shop.add("store") for _ in range(3))
    popular_film = shop.film("Spy")
    unrented_film = shop.film("Spy")
    idle_popular_copy = shop.copy(popular_film, source_store)
    idle_unrented_copy = shop.copy(unrented_film, source_store)
    for _ in range(3):
        shop.rental(
            inventory_id=shop.copy(popular_film, source_store), rental_date="2005-01-01"
        )
    add_recent_rentals(shop, shop.copy(popular_film, busy_store), 3, "1.00")
    add_recent_rentals(shop, shop.copy(popular_film, top_revenue_store), 3, "1.50")

    transfers_df = inventory_reallocation(spark, shop.write())

    assert collect_by_key(
        transfers_df, "inventory_id", "basis", "to_store_id", "demand_revenue_per_copy"
    ) == {
        idle_popular_copy: ("film", top_revenue_store, "4.50"),
        idle_unrented_copy: ("category", busy_store, "3.00"),
    }


def test_transfers_match_demand_and_do_not_conflict(spark, any_tables, sample):
    db = open_tables(spark, any_tables)
    film_ids = set(collect_rows(db.film, "film_id"))
    store_ids = set(collect_rows(db.store, "store_id"))
    film_store_by_copy = collect_by_key(
        db.inventory, "inventory_id", "film_id", "store_id"
    )
    film_store_by_copy = {
        copy_id: pair
        for copy_id, pair in film_store_by_copy.items()
        if pair[0] in film_ids and pair[1] in store_ids
    }
    window_start = datetime(2005, 11, 17)
    as_of = datetime(2006, 2, 15)
    rentals = collect_rows(db.rental, "inventory_id", "rental_date", "return_date")
    recently_rented = [
        copy_id
        for copy_id, rented_at, _ in rentals
        if window_start <= rented_at < as_of and copy_id in film_store_by_copy
    ]
    checked_out = {
        copy_id
        for copy_id, rented_at, returned_at in rentals
        if rented_at < as_of and (returned_at or as_of) >= as_of
    }
    idle_ids = film_store_by_copy.keys() - checked_out - set(recently_rented)
    idle_film_stores = set(map(film_store_by_copy.get, idle_ids))

    transfers = inventory_reallocation(spark, any_tables).collect()

    transferred_ids = [transfer.inventory_id for transfer in transfers]
    assert (
        len(transferred_ids) == len(set(transferred_ids))
        and set(transferred_ids) <= idle_ids
    )
    assert transferred_ids or any_tables != sample
    for transfer in transfers:
        assert (transfer.film_id, transfer.from_store_id) == film_store_by_copy[
            transfer.inventory_id
        ]
        assert (
            transfer.to_store_id in store_ids - {transfer.from_store_id}
            and transfer.demand_rentals >= 3
        )
        assert (transfer.film_id, transfer.to_store_id) not in idle_film_stores
    sources = {(transfer.film_id, transfer.from_store_id) for transfer in transfers}
    assert not sources & {
        (transfer.film_id, transfer.to_store_id) for transfer in transfers
    }

    copies = Counter(film_store_by_copy.values())
    demand = Counter(map(film_store_by_copy.get, recently_rented))
    copies_by_film, demand_by_film = (
        Counter(film_id for film_id, _ in c.elements()) for c in (copies, demand)
    )
    film_transfers = [transfer for transfer in transfers if transfer.basis == "film"]
    copies.subtract(
        (transfer.film_id, transfer.from_store_id) for transfer in film_transfers
    )
    copies.update(
        (transfer.film_id, transfer.to_store_id) for transfer in film_transfers
    )
    for transfer in film_transfers:
        film_id = transfer.film_id
        copies_per_rental = Fraction(copies_by_film[film_id], demand_by_film[film_id])
        assert (
            copies[film_id, transfer.from_store_id]
            >= copies_per_rental * demand[film_id, transfer.from_store_id]
        )
        assert (
            copies[film_id, transfer.to_store_id]
            <= copies_per_rental * demand[film_id, transfer.to_store_id]
        )


def test_demand_in_second_category_triggers_transfer(spark, shop):
    source_store = shop.add("store")
    busy_store = shop.add("store")
    idle_copy = shop.copy(shop.film("Drama", "Spy"), source_store)
    add_recent_rentals(shop, shop.copy(shop.film("Spy"), busy_store), 3, "1.00")
    transfers_df = inventory_reallocation(spark, shop.write())
    assert collect_rows(transfers_df, "inventory_id", "category", "to_store_id") == [
        (idle_copy, "Spy", busy_store)
    ]
