"""Compare range-partitioned window functions with Spark's built-ins, which use one task per group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators import windows
from tests.support.results import assert_same_rows, collect_rows

parametrize_group = pytest.mark.parametrize(
    "group", [[], ["team"], ["team", "score"]], ids=str
)


def preceding_rows_window(partition_cols):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def test_range_partition_distributes_skewed_group_evenly(lopsided):
    partitioned_df = windows.range_partition(lopsided, ["team", "score", "key"])
    sizes = collect_rows(
        partitioned_df.groupBy(windows.RANGE_PARTITION_ID).count(), "count"
    )
    assert len(sizes) == 8 and max(sizes) < 900 / 6


@parametrize_group
def test_row_number(lopsided, group):
    order_by = [F.desc("value"), "key"]
    expected_col = (
        F.row_number()
        .over(Window.partitionBy(*group).orderBy(*order_by))
        .cast("bigint")
    )
    actual_df = windows.with_row_number(lopsided, "n", order_by, group)
    assert_same_rows(actual_df, lopsided.withColumn("n", expected_col))


@pytest.mark.parametrize("group", [[], ["team"]], ids=str)
def test_rank_with_ties_across_partitions(lopsided, group):
    expected_col = (
        F.rank()
        .over(Window.partitionBy(*group).orderBy(F.desc("score")))
        .cast("bigint")
    )
    actual_df = windows.with_rank(lopsided, "n", "score", "key", group)
    assert_same_rows(actual_df, lopsided.withColumn("n", expected_col))


@parametrize_group
def test_preceding_sum(lopsided, group):
    expected_col = F.zeroifnull(F.sum("value").over(preceding_rows_window(group)))
    actual_df = windows.with_preceding_sum(lopsided, "n", "value", ["key"], group)
    assert_same_rows(actual_df, lopsided.withColumn("n", expected_col))


@parametrize_group
def test_preceding_min(lopsided, group):
    expected_col = F.min("value").over(preceding_rows_window(group))
    actual_df = windows.with_preceding_min(lopsided, "n", "value", ["key"], group)
    assert_same_rows(actual_df, lopsided.withColumn("n", expected_col))
