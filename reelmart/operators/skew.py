"""Skew-aware joins and windows for tables with many small groups and possibly a few hot keys.

Only hot keys are split across tasks. All other keys use a regular join or window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.frames import grand_total, union_all
from reelmart.operators.windows import (
    Order,
    aggregate_over_preceding,
    with_preceding_sum,
)

HASH_BUCKETS_PER_TASK = 64
# Keys with fewer rows than this are cheap for one task, regardless of their share of the table.
MIN_HOT_KEY_ROWS = 256
SALT = "_salt"
# Salts are hash-partitioned, so several per task are needed for an even distribution.
SALTS_PER_TASK = 4


def build_hot_key_predicate(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more rows than an average partition, or None if none exist.

    Rows are counted per hash bucket, which keeps the shuffle small at any key cardinality and
    yields fewer hot buckets than partitions. The few keys that share a hot key's bucket also match.
    """
    num_partitions = _num_shuffle_partitions(df)
    bucket = F.pmod(
        F.xxhash64(*key_cols), F.lit(num_partitions * HASH_BUCKETS_PER_TASK)
    )
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(sum(bucket_sizes.values()) / num_partitions, MIN_HOT_KEY_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys in `skewed_df`.

    Hot-key rows are spread across partitions by a hash of the `salt_by` column, and matching rows
    in `other_df` are replicated for each salt. The join keys of `skewed_df` are read twice, so
    they should be cheap to read.
    """
    salted_df, replicated_df, salted_keys = salt_join_inputs(
        skewed_df,
        other_df,
        join_keys,
        salt_by,
        build_hot_key_predicate(skewed_df, join_keys),
    )
    return salted_df.join(replicated_df, salted_keys, how).drop(SALT)


def salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    is_hot: Column | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both inputs and the join keys for a salted join, given a hot-key predicate."""
    if is_hot is None:
        return skewed_df, other_df, list(join_keys)
    salted_df = skewed_df.withColumn(SALT, salt_column(skewed_df, salt_by, is_hot))
    replicated_df = other_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), _salt_bucket_count(skewed_df, is_hot) - 1))
    )
    return salted_df, replicated_df, [*join_keys, SALT]


def salt_column(df: DataFrame, salt_by: str, is_hot: Column) -> Column:
    """Return a salt hashed from the `salt_by` column for hot-key rows, and 0 for all other rows."""
    return F.pmod(F.hash(salt_by), _salt_bucket_count(df, is_hot))


def left_join_nullable_key(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join with null-key rows bypassing the join, as they would all land in one partition."""
    has_key = F.col(join_key).isNotNull()
    return union_all(
        [
            left_df.where(has_key).join(right_df, join_key, "left"),
            left_df.where(~has_key),
        ]
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Collect keys with more rows than an average partition; these are fewer than the partitions."""
    return [row[key] for row in _hot_group_sizes(df, [key]).collect()]


def with_preceding_sum_per_key(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Order,
    key: str,
    hot_keys: list,
) -> DataFrame:
    """Compute the same result as `with_preceding_sum`, range-partitioning only the `hot_keys`."""
    is_hot = F.col(key).isin(hot_keys)
    preceding_sum = F.zeroifnull(
        aggregate_over_preceding(F.sum(value_col), order_by, [key])
    )
    non_hot_df = df.where(~is_hot).withColumn(output_col, preceding_sum)
    if not hot_keys:
        return non_hot_df
    return non_hot_df.unionByName(
        with_preceding_sum(df.where(is_hot), output_col, value_col, order_by, [key])
    )


def with_group_size(
    df: DataFrame, output_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add a column with the number of rows that share each row's key.

    The sizes of the few hot groups are broadcast so that their rows can be salted. All other
    groups are counted with a window.
    """
    hot_sizes = _hot_group_sizes(df, key_cols).select(
        F.struct(*key_cols).alias("_hot_key"), "_size"
    )
    # Hash the row's content so the salt is deterministic across task retries.
    salt = F.when(F.col("_size").isNotNull(), F.xxhash64(*df.columns))
    window_count = F.count("*").over(Window.partitionBy(*key_cols, salt))
    return df.join(
        F.broadcast(hot_sizes), F.struct(*key_cols) == F.col("_hot_key"), "left"
    ).select(*df.columns, F.coalesce("_size", window_count).alias(output_col))


def _hot_group_sizes(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return sizes of the fewer than n groups with over 1/n of the rows, for n shuffle partitions."""
    group_sizes = df.groupBy(*key_cols).agg(F.count("*").alias("_size"))
    return group_sizes.where(
        F.col("_size") > grand_total(group_sizes, "_size") / _num_shuffle_partitions(df)
    )


def _salt_bucket_count(df: DataFrame, is_hot: Column) -> Column:
    return F.when(is_hot, SALTS_PER_TASK * _num_shuffle_partitions(df)).otherwise(1)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
