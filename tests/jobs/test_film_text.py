import pytest

from reelmart.jobs.film_text import film_text_sync, film_text_update
from tests.support.results import collect_by_key, collect_rows


@pytest.mark.parametrize(("null_safe", "description"), [(False, None), (True, "New")])
def test_description_change_from_null_syncs_only_when_null_safe(
    spark, shop, null_safe, description
):
    shop.film(title="A")
    row_images = {
        "old_film_id": 1,
        "new_film_id": 1,
        "old_title": "A",
        "new_title": "A",
    }
    shop.add("film_changes", op="update", new_description="New", **row_images)
    synced = film_text_sync(spark, shop.write(), null_safe=null_safe)
    assert collect_rows(synced) == [(1, "A", description)]


def test_freed_id_is_reusable_and_previous_version_stays_readable(spark, shop, output):
    previous_df = film_text_sync(spark, shop.write(), output)
    shop.add("film_changes", op="insert", new_film_id=1, new_title="First")
    shop.add(
        "film_changes", op="update", old_film_id=1, new_film_id=2, new_title="First"
    )
    shop.add("film_changes", op="insert", new_film_id=1, new_title="Second")
    shop.add("film_changes", op="delete", old_film_id=2)
    assert collect_rows(film_text_sync(spark, shop.write(), output)) == [
        (1, "Second", None)
    ]
    assert collect_rows(previous_df) == []


@pytest.mark.parametrize(
    ("updates", "expected"),
    [
        ([(7, 8, "Ghost"), (8, 8, "Ghost 2"), (7, 1, "Ghost 3")], {1: "A", 2: "B"}),
        ([(1, 5, "C"), (5, 6, "D"), (6, 6, "E"), (5, 5, "Too late")], {6: "E", 2: "B"}),
        ([(1, 5, "C"), (1, 1, "Gone"), (2, 1, "D")], {5: "C", 1: "D"}),
        ([(2, 2, "C"), (1, 2, "D")], {2: "D"}),
    ],
    ids=["missing row", "chain", "reused id", "taken id"],
)
def test_update_applies_only_to_row_matching_old_id(spark, shop, updates, expected):
    shop.film(title="A")
    shop.film(title="B")
    for old_id, new_id, title in updates:
        row_images = {
            "old_film_id": old_id,
            "new_film_id": new_id,
            "old_title": "",
            "new_title": title,
        }
        shop.add("film_changes", op="update", **row_images)
    assert (
        collect_by_key(film_text_update(spark, shop.write()), "film_id", "title")
        == expected
    )
