import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators import skew
from reelmart.operators.frames import create_literal_df
from tests.support.results import assert_same_rows


def test_find_hot_keys_returns_only_skewed_keys(lopsided):
    assert skew.find_hot_keys(lopsided, "team") == ["big"]
    assert skew.find_hot_keys(lopsided, "key") == []


@pytest.mark.parametrize("hot", [[], ["big"], ["a", "absent"]], ids=str)
def test_preceding_sum_is_independent_of_hot_keys(lopsided, hot):
    preceding_window = (
        Window.partitionBy("team")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        skew.with_preceding_sum_per_key(lopsided, "n", "value", ["key"], "team", hot),
        lopsided.withColumn("n", F.zeroifnull(F.sum("value").over(preceding_window))),
    )


def test_group_size_matches_window_count_for_salted_and_unsalted_groups(lopsided):
    expected_col = F.count("*").over(Window.partitionBy("team", "score"))
    salted_df = skew.with_group_size(lopsided, "n", ["team", "score"])
    assert_same_rows(salted_df, lopsided.withColumn("n", expected_col))


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_partitions_and_matches_unsalted_join(
    spread_out, lopsided, how
):
    teams_df = create_literal_df(
        spread_out, [("big", 1), ("big", 2), ("a", 3)], "team string, n int"
    )
    salted_df = skew.salted_join(lopsided, teams_df, ["team"], "key", how)
    assert_same_rows(salted_df, lopsided.join(teams_df, "team", how))
    assert how == "left_anti" or largest_partition_fraction(salted_df) < 0.3


def test_null_join_keys_do_not_skew_left_join(spread_out, lopsided):
    names_df = create_literal_df(
        spread_out, [(n, "x") for n in range(500)], "value long, name string"
    )
    joined_df = skew.left_join_nullable_key(lopsided, names_df, "value")
    assert_same_rows(joined_df, lopsided.join(names_df, "value", "left"))
    assert largest_partition_fraction(joined_df) < 0.3
