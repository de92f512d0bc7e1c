from reelmart import read_published
from reelmart.jobs.film_changes import cascade_key_update, conform_table
from tests.support.results import collect_by_key, collect_rows


def test_quarantines_unparseable_records_with_raw_text(spark, shop, output):
    truncated_json = '{"length": 9'  # Synthetic malformed input.
    for payload in ('{"length": "90"}', truncated_json):
        shop.add("film_changes", op="insert", new_fields=payload)
    films = conform_table(spark, shop.write(), output)
    assert collect_rows(films, "seq", "length", "rating") == [(1, 90, "G")]
    assert collect_rows(
        read_published(spark, output)["quarantine"], "new_fields", "reasons"
    ) == [(truncated_json, ["new_fields: not a JSON object"])]


def test_cascade_publishes_full_child_tables_with_final_ids(spark, shop, output):
    for film_id in (shop.film("Spy"), shop.film("Spy"), shop.film("Spy")):
        shop.copy(film_id)
        shop.add("film_actor", film_id=film_id)
    shop.add("film_actor", film_id=None)
    for old_id, new_id in [(1, 9), (2, 1), (9, 2)]:
        shop.add("film_changes", op="update", old_film_id=old_id, new_film_id=new_id)

    assert cascade_key_update(spark, shop.write(), output).count() == 6

    published = read_published(spark, output)
    assert collect_by_key(published["inventory"], "inventory_id", "film_id") == {
        1: 2,
        2: 1,
        3: 3,
    }
    assert collect_by_key(published["film_actor"], "actor_id", "film_id") == {
        1: 2,
        2: 1,
        3: 3,
        4: None,
    }
    assert sorted(collect_rows(published["film_category"], "film_id")) == [1, 2, 3]
