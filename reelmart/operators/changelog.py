"""Apply keyed upserts and deletes to a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.sources.scratch import materialize

# Name of the boolean column that marks a change as a delete.
IS_DELETED = "_removed"


def latest_per_key(
    changes_df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the highest `order_col` for each key.

    Uses an aggregate rather than a window, so partial aggregation reduces hot keys before the
    shuffle. Redelivered rows need no separate deduplication.
    """
    value_cols = [name for name in changes_df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), order_col).alias("latest")
    return changes_df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply one change per key to `target_df`: upsert the row, or delete it if `IS_DELETED`.

    The target is joined only to the changed keys, so it is not shuffled when there are few.
    """
    unchanged_df = target_df.join(
        changes_df.select(*key_cols), list(key_cols), "left_anti"
    ).select(*target_df.columns)
    return unchanged_df.unionByName(
        changes_df.where(~F.col(IS_DELETED)).select(*target_df.columns)
    )


def merge_with_last_update(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Merge one change per key into `target_df`, setting `last_update` only where a value changes.

    `changes_df` has the target's columns, with the new timestamp in `last_update`, and optionally
    `IS_DELETED`. The result has an extra `action` column: inserted, updated or unchanged. Values
    are compared with null-safe equality, so the merge is idempotent.
    """
    value_cols = [
        name for name in target_df.columns if name not in (*key_cols, "last_update")
    ]
    is_deleted = F.col(IS_DELETED) if IS_DELETED in changes_df.columns else F.lit(False)
    matched_df = target_df.join(
        changes_df.select(*key_cols), list(key_cols), "left_semi"
    )
    old_values = F.col("_old")
    effective_changes_df = materialize(
        changes_df.withColumn(IS_DELETED, is_deleted)
        .join(
            matched_df.select(*key_cols, F.struct(*value_cols).alias("_old")),
            list(key_cols),
            "left",
        )
        .where(F.col(IS_DELETED) | ~old_values.eqNullSafe(F.struct(*value_cols)))
        .withColumn(
            "action", F.when(old_values.isNull(), "inserted").otherwise("updated")
        )
        .select(*target_df.columns, "action", IS_DELETED)
    )
    return apply_changes(
        target_df.withColumn("action", F.lit("unchanged")),
        effective_changes_df,
        key_cols,
    )
