"""Exact ordered window functions that stay parallel when one group holds most of the rows.

Spark evaluates each window partition in a single task, which does not scale to groups such as
"all customers" or "all customers of the largest store". These functions first split the rows into
balanced, sorted range partitions. The window then runs per range partition, and a group that spans
several of them combines its result with the aggregate carried over from the earlier ones.

`order_by` must have no ties within a group, and `group_by` columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.sources.scratch import materialize

RANGE_PARTITION_ID = "_slice"
Order = Sequence[ColumnOrName]


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows into roughly equal range partitions and add a `RANGE_PARTITION_ID` column.

    Spark resamples the boundaries on each evaluation, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(RANGE_PARTITION_ID, F.spark_partition_id())


def with_row_number(
    df: DataFrame, output_col: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group."""
    if not group_by:
        return _with_global_row_number(df, output_col, order_by)
    return with_preceding_sum(df, output_col, F.lit(1), order_by, group_by).withColumn(
        output_col, F.col(output_col) + 1
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    score_col: str,
    unique_key: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's rows by `score_col` descending; ties share a rank and leave a gap.

    `unique_key` allows rows with a very common score to be spread across partitions.
    """
    order_by = [F.desc(score_col), unique_key]
    partitioned_df = materialize(range_partition(df, [*group_by, *order_by]))
    counted_df = _with_preceding_aggregate(
        partitioned_df, "_ahead", F.sum, _null_safe_add, F.lit(1), order_by, group_by
    )
    counted_df = _with_preceding_aggregate(
        counted_df,
        "_tied",
        F.sum,
        _null_safe_add,
        F.lit(1),
        [unique_key],
        [*group_by, score_col],
    )
    return counted_df.select(
        *df.columns, (F.col("_ahead") - F.col("_tied") + 1).alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value` over the preceding rows in each group; 0 for the first row."""
    partitioned_df = materialize(range_partition(df, [*group_by, *order_by]))
    return _with_preceding_aggregate(
        partitioned_df, output_col, F.sum, _null_safe_add, value, order_by, group_by
    ).drop(RANGE_PARTITION_ID)


def with_preceding_min(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the minimum non-null `value` over the preceding rows in each group, or null if none."""
    partitioned_df = materialize(range_partition(df, [*group_by, *order_by]))
    return _with_preceding_aggregate(
        partitioned_df, output_col, F.min, F.least, value, order_by, group_by
    ).drop(RANGE_PARTITION_ID)


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum non-null `value` over the preceding rows in each group, or null if none."""
    partitioned_df = materialize(range_partition(df, [*group_by, *order_by]))
    return _with_preceding_aggregate(
        partitioned_df, output_col, F.max, F.greatest, value, order_by, group_by
    ).drop(RANGE_PARTITION_ID)


def aggregate_over_preceding(
    agg_expr: Column, order_by: Order, group_by: Sequence[str]
) -> Column:
    """Evaluate `agg_expr` over the preceding rows of each group, which must fit in one task."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _with_global_row_number(
    df: DataFrame, output_col: str, order_by: Order
) -> DataFrame:
    """Number all rows without a global window by offsetting each partition's consecutive ids."""
    partitioned_df = materialize(
        range_partition(df, order_by).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    preceding_count = F.zeroifnull(
        aggregate_over_preceding(F.sum("_rows"), [RANGE_PARTITION_ID], [])
    )
    offsets = (
        partitioned_df.groupBy(RANGE_PARTITION_ID)
        .agg(F.min(output_col).alias("_first"), F.count("*").alias("_rows"))
        .select(
            RANGE_PARTITION_ID, (preceding_count + 1 - F.col("_first")).alias("_shift")
        )
    )
    joined_df = partitioned_df.join(F.broadcast(offsets), RANGE_PARTITION_ID)
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        RANGE_PARTITION_ID, "_shift"
    )


def _with_preceding_aggregate(
    partitioned_df: DataFrame,
    output_col: str,
    agg_func: Callable[[ColumnOrName], Column],
    combine_func: Callable[[Column, Column], Column],
    value: ColumnOrName,
    order_by: Order,
    group_by: Sequence[str],
) -> DataFrame:
    partition_cols = [RANGE_PARTITION_ID, *group_by]
    # Only a partition's first group can start in an earlier one, so at most one row per partition.
    carryover_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(agg_func(value).alias(output_col))
        .withColumn(
            output_col,
            aggregate_over_preceding(
                agg_func(output_col), [RANGE_PARTITION_ID], group_by
            ),
        )
        .where(F.col(output_col).isNotNull())
    )
    local_agg = aggregate_over_preceding(agg_func(value), order_by, partition_cols)
    return partitioned_df.join(
        F.broadcast(carryover_df), partition_cols, "left"
    ).select(
        *partitioned_df.columns,
        combine_func(F.col(output_col), local_agg).alias(output_col)
    )


def _null_safe_add(carried: Column, within: Column) -> Column:
    return F.zeroifnull(carried) + F.zeroifnull(within)
