import math
from collections import defaultdict

import pytest

from reelmart import read_published
from reelmart.models.film_recommendations import film_recommendation_model
from reelmart.models.film_recommendations_sql import FILM_INTERACTIONS
from tests.support.results import run_duckdb_query, collect_rows


def test_recommendations_are_complete_ranked_unseen_and_beat_random_baseline(
    spark, any_tables, sample, output
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_duckdb_query(any_tables, FILM_INTERACTIONS).to_pylist():
        (history if row["in_history"] else holdout)[row["customer_id"]].add(
            row["film_id"]
        )
    films = set().union(*history.values())

    recommendations = defaultdict(list)
    for customer_id, *entry in sorted(
        collect_rows(film_recommendation_model(spark, any_tables, output))
    ):
        recommendations[customer_id].append(entry)

    assert set(recommendations) == {
        customer_id for customer_id, seen in history.items() if seen != films
    }
    hits = baseline_hits = 0
    for customer_id, entries in recommendations.items():
        ranks, recommended_films, scores = zip(*entries)
        candidates = films - history[customer_id]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(candidates & set(recommended_films)) == len(recommended_films)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        hits += len(holdout[customer_id] & set(recommended_films))
        baseline_hits += (
            len(holdout[customer_id] & candidates)
            * len(recommended_films)
            / len(candidates)
        )
    metrics = read_published(spark, output)["quality"].first()
    assert (metrics.hits, metrics.hits_by_chance) == (
        hits,
        pytest.approx(baseline_hits),
    )
    assert hits >= 3 * baseline_hits or any_tables != sample


def test_top_recommendation_differs_by_store(spark, shop):
    shared_film = shop.film()
    store_1_film = shop.film()
    store_2_film = shop.film()
    for store_id, local_film in [(1, store_1_film), (2, store_2_film)]:
        new_customer, regular_customer = shop.customers(2)
        shop.rental(
            customer_id=new_customer, inventory_id=shop.copy(shared_film, store_id)
        )
        shop.rental(
            customer_id=regular_customer, inventory_id=shop.copy(local_film, store_id)
        )
    top_film_df = film_recommendation_model(spark, shop.write(), limit=1)
    assert {(1, store_1_film), (3, store_2_film)} <= set(
        collect_rows(top_film_df, "customer_id", "film_id")
    )


def test_recommendations_are_personalized_within_a_store(spark, shop):
    inventory_groups = [[shop.copy(shop.film()) for _ in range(4)] for _ in range(2)]
    new_customers = shop.customers(2)
    for inventory_ids, new_customer in zip(inventory_groups, new_customers):
        for customer_id in (new_customer, *shop.customers(3)):
            for inventory_id in (
                inventory_ids[:3] if customer_id == new_customer else inventory_ids
            ):
                shop.rental(customer_id=customer_id, inventory_id=inventory_id)
    top_film_df = film_recommendation_model(
        spark, shop.write(), limit=1, taste_groups=2
    )
    assert {(1, 4), (2, 8)} <= set(collect_rows(top_film_df, "customer_id", "film_id"))


def test_recommendations_are_personalized_for_long_tail_customers(spark, shop, output):
    popular_copies, long_tail_copies = (
        [shop.copy(shop.film()) for _ in range(size)] for size in (520, 4)
    )
    new_customer, long_tail_customer, *regular_customers = shop.customers(5)
    rentals_by_customer = {
        new_customer: long_tail_copies[:3],
        long_tail_customer: long_tail_copies,
        **dict.fromkeys(regular_customers, popular_copies),
    }
    for customer_id, inventory_ids in rentals_by_customer.items():
        for inventory_id in inventory_ids:
            shop.rental(customer_id=customer_id, inventory_id=inventory_id)
    top_film_df = film_recommendation_model(
        spark, shop.write(), output, limit=1, taste_groups=2
    )
    taste_weights_df = read_published(spark, output)["chart_weights"].where(
        "chart like 'taste %'"
    )
    assert sorted(collect_rows(taste_weights_df, "customer_id")) == sorted(
        rentals_by_customer
    )
    assert (new_customer, 524) in collect_rows(top_film_df, "customer_id", "film_id")
