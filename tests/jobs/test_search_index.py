from reelmart.jobs.search_index import film_search_index, search_index
from tests.support.results import collect_rows


def test_indexing_and_search_normalize_case_and_accents(spark, shop, output):
    shop.film(title="Café-CAFE", description="café x²😀한")
    shop.film(title="Øl's café", description=None)
    shop.film(title="", description="")
    assert sorted(collect_rows(film_search_index(spark, shop.write(), output))) == [
        ("cafe", 1, 2, 1, 2),
        ("cafe", 2, 1, 0, 2),
        ("s", 2, 1, 0, 1),
        ("x", 1, 0, 1, 1),
        ("øl", 2, 1, 0, 1),
        ("한", 1, 0, 1, 1),
    ]
    assert collect_rows(search_index(spark, output, "CAFÈ, ØL")) == [
        (1, 1, 3),
        (2, 2, 2),
    ]
    assert collect_rows(search_index(spark, output, "?")) == []
