import pytest

from reelmart.operators import keys
from reelmart.operators.frames import create_literal_df
from reelmart.sources.normalized import FOREIGN_KEYS
from reelmart.sources.spec import get_referencing_keys
from tests.support.results import collect_by_key


@pytest.fixture
def tables(spark):
    films = [(1, 1, 2), (2, 2, None), (3, 3, 1)]
    return {
        "film": create_literal_df(
            spark, films, "film_id int, language_id int, original_language_id int"
        ),
        "payment": create_literal_df(
            spark, [(1, 1), (2, 2), (3, None)], "payment_id int, rental_id int"
        ),
    }


@pytest.mark.parametrize(
    ("in_use", "first"), [([], 1), ([[-5], [None]], -4), ([[2**40]], 2**40 + 1)]
)
def test_surrogate_keys_are_consecutive_after_max_existing_key(
    spread_out, in_use, first
):
    df = spread_out.range(500, 0, -5).toDF("seq")
    existing_keys_df = create_literal_df(spread_out, in_use, "id bigint")
    id_by_seq = collect_by_key(
        keys.with_surrogate_keys(df, "id", ["seq"], [existing_keys_df]), "seq", "id"
    )
    assert id_by_seq == dict(zip(range(5, 505, 5), range(first, first + 100)))


def test_key_update_cascades_to_all_foreign_key_columns(spark, tables):
    key_changes_df = create_literal_df(
        spark, [(1, 2), (2, 1)], "old_key int, new_key int"
    )
    updated_tables = keys.cascade_update(
        tables, get_referencing_keys(FOREIGN_KEYS, "language"), key_changes_df
    )
    assert list(updated_tables) == ["film"]
    assert collect_by_key(updated_tables["film"], *tables["film"].columns) == {
        1: (2, 1),
        2: (1, None),
        3: (3, 2),
    }


def test_child_rows_block_delete_unless_foreign_key_is_set_null(spark, tables):
    delete_keys_df = create_literal_df(spark, [[1], [1], [4], [None]], "id int")

    def collect_blocking_counts(parent_table):
        counts_df = keys.count_blocking_children(
            tables, get_referencing_keys(FOREIGN_KEYS, parent_table), delete_keys_df
        )
        return collect_by_key(counts_df, "parent_key", "child_rows", "blocked")

    assert collect_blocking_counts("language") == {1: (2, True), 4: (0, False)}
    assert collect_blocking_counts("rental") == {1: (0, False), 4: (0, False)}


def test_set_null_on_delete_preserves_child_rows(spark, tables):
    deleted_df = create_literal_df(spark, [[1]], "rental_id int")
    updated_df = keys.set_null_on_delete(tables["payment"], "rental_id", deleted_df)
    assert collect_by_key(updated_df, *updated_df.columns) == {
        1: (None, True),
        2: (2, False),
        3: (None, False),
    }


def test_get_referencing_keys_raises_for_unreferenced_table():
    with pytest.raises(ValueError, match="payment"):
        get_referencing_keys(FOREIGN_KEYS, "payment")
