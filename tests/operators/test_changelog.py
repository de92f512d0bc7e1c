from reelmart.operators.changelog import (
    IS_DELETED,
    latest_per_key,
    merge_with_last_update,
    apply_changes,
)
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_by_key

SCHEMA = "id int, text string, last_update int"
BASE_ROWS = [(1, "a", 0), (2, None, 0), (3, "c", 0), (4, "d", 0)]
CHANGES = [
    (2, None, 9, False),
    (3, None, 9, False),
    (4, "d", 9, True),
    (5, None, 9, False),
]


def create_input_dfs(spark):
    changes_df = create_literal_df(
        spark, [*CHANGES, (6, None, 9, True)], f"{SCHEMA}, {IS_DELETED} boolean"
    )
    return create_literal_df(spark, BASE_ROWS, SCHEMA), changes_df


def test_latest_per_key_handles_nulls_and_duplicates(spark):
    changelog_df = create_literal_df(
        spark, [(1, None, 7), (1, "old", 3), (1, None, 7), (2, "b", -1)], SCHEMA
    )
    assert collect_by_key(
        latest_per_key(changelog_df, ["id"], "last_update"), "id", "text"
    ) == {1: None, 2: "b"}


def test_apply_changes_upserts_and_deletes(spark):
    assert collect_by_key(
        apply_changes(*create_input_dfs(spark), ["id"]), "id", "last_update"
    ) == {1: 0, 2: 9, 3: 9, 5: 9}


def test_merge_sets_last_update_only_on_changed_rows(spark):
    merged_df = merge_with_last_update(*create_input_dfs(spark), ["id"])
    assert collect_by_key(merged_df, "id", "text", "last_update", "action") == {
        1: ("a", 0, "unchanged"),
        2: (None, 0, "unchanged"),
        3: (None, 9, "updated"),
        5: (None, 9, "inserted"),
    }
