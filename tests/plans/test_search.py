from reelmart.plans.search import film_text_search
from tests.support.results import collect_rows


def test_search_respects_query_and_limit(spark, shop):
    shop.film(title="SEA", description="horse")
    shop.film(title="Sea-horse", description="A sea. A SEA!")
    shop.film(title="Seas")
    shop.film(title="horse")
    tables = shop.write()

    def run_search(query, limit=9):
        return collect_rows(
            film_text_search(spark, tables, query=query, limit=limit),
            "film_id",
            "score",
        )

    assert run_search("horse, sea sea") == [(2, 4), (1, 2), (4, 1)]
    assert run_search("sea", limit=1) == [(2, 3)]
    assert run_search("seahorse") == []
