"""Top-k selection per group, without a cross join of groups and items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.operators.skew import SALT, salt_join_inputs

# Ranks up to this multiple of k are looked up for a large share of users, making them hot keys.
DENSE_RANK_PREFIX_FACTOR = 4


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in a `position` column.

    For `k` up to 1000, Spark applies the group limit before the shuffle, so large groups stay cheap.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def top_k_unseen_items(
    rankings: DataFrame,
    users: DataFrame,
    seen_items: DataFrame,
    *,
    reader: str,
    chart: str,
    item: str,
    k: int,
) -> DataFrame:
    """Return the `k` top-ranked unseen items for each user and each ranking they follow.

    `reader`, `chart` and `item` name the user, ranking and item key columns. `rankings` has one
    row per ranking and item, with the rank in `place` numbered from 1 without gaps, and should be
    materialized. `users` has one row per user and ranking, with `seen_count` an upper bound on
    the number of that ranking's items they have seen. `seen_items` has distinct user-item pairs.
    The result has the columns of `users` (except `seen_count`) and `rankings`, plus `position`.

    The result is exact no matter how many items a user has seen, because it is derived from the
    first `k` gaps between their seen ranks. The cost therefore scales with the size of
    `seen_items`, not with users times items.
    """
    user_cols = [name for name in users.columns if name != "seen_count"]
    seen_ranks = (
        seen_items.select(reader, item)
        .join(users, reader)
        .join(rankings.select(chart, item, "place"), [chart, item])
        .where(F.col("place") < F.col("seen_count") + k)
    )
    unseen_ranks = _first_unused_ranks(users.select(*user_cols), seen_ranks, k)
    # Nearly every user joins to the top ranks, so salt those by user to avoid skew.
    is_top_rank = F.col("place") <= DENSE_RANK_PREFIX_FACTOR * k
    unseen_ranks, rankings, join_keys = salt_join_inputs(
        unseen_ranks, rankings, [chart, "place"], reader, is_top_rank
    )
    return unseen_ranks.join(rankings, join_keys).drop(SALT)


def _first_unused_ranks(groups: DataFrame, used_ranks: DataFrame, k: int) -> DataFrame:
    """Return each group's `k` lowest ranks, from 1, that are not a `place` in its `used_ranks`."""
    group_cols, rank = groups.columns, F.col("place")
    # A gap opens (+1) at rank 1 and after each used rank, and closes (-1) at a used rank.
    deltas = F.explode(F.create_map(rank, F.lit(-1), rank + 1, F.lit(1))).alias(
        "place", "step"
    )
    gap_boundaries = (
        used_ranks.select(*group_cols, deltas)
        .unionByName(groups.withColumns({"place": F.lit(1), "step": F.lit(1)}))
        .groupBy(*group_cols, "place")
        .agg(F.sum("step").alias("step"))
        .where(F.col("step") != 0)
    )
    gap_end = F.least(
        F.lead(rank).over(Window.partitionBy(*group_cols).orderBy(rank)), rank + k
    )
    unused_ranks = (
        top_k_per_group(gap_boundaries, group_cols, [rank], 2 * k)
        .withColumn("gap_end", gap_end)
        .where(F.col("step") > 0)
        .select(
            *group_cols,
            F.explode(F.sequence(rank, F.col("gap_end") - 1)).alias("place"),
        )
    )
    return top_k_per_group(unused_ranks, group_cols, [rank], k)
