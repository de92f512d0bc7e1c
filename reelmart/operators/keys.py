"""Surrogate key generation and foreign key actions, implemented as whole-table operations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.frames import union_all
from reelmart.operators.skew import left_join_nullable_key
from reelmart.operators.windows import Order, with_row_number
from reelmart.sources.spec import ForeignKey


def with_surrogate_keys(
    df: DataFrame, key: str, order_by: Order, existing_tables: Iterable[DataFrame]
) -> DataFrame:
    """Fill `key` with consecutive ids in `order_by` order, after the max id in `existing_tables`."""
    max_id = (
        union_all(table.select(key) for table in existing_tables)
        .agg(F.max(key))
        .scalar()
    )
    return (
        with_row_number(df.drop(key), key, order_by)
        .withColumn(key, F.col(key) + F.coalesce(max_id, F.lit(0)))
        .select(*dict.fromkeys([*df.columns, key]))
    )


def remap_keys(df: DataFrame, key_col: str, key_map: DataFrame) -> DataFrame:
    """Replace values of `key_col` using the `old_key` to `new_key` mapping in `key_map`."""
    return (
        left_join_nullable_key(
            df, key_map.withColumnRenamed("old_key", key_col), key_col
        )
        .withColumn(key_col, F.coalesce("new_key", key_col))
        .select(*df.columns)
    )


def cascade_update(
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[ForeignKey],
    key_map: DataFrame,
) -> dict[str, DataFrame]:
    """Cascade one parent table's key changes through `foreign_keys` and return the child tables."""
    child_tables = {}
    for fk in foreign_keys:
        child_df = child_tables.get(fk.child, tables[fk.child])
        child_tables[fk.child] = remap_keys(child_df, fk.column, key_map)
    return child_tables


def set_null_on_delete(
    child_df: DataFrame, foreign_key: str, deleted_keys: DataFrame
) -> DataFrame:
    """Set the foreign key to null in rows whose parent was deleted, and flag them as `detached`.

    `deleted_keys` must contain distinct keys, in a column named after the foreign key.
    """
    return (
        left_join_nullable_key(
            child_df,
            deleted_keys.select(foreign_key, F.lit(1).alias("detached")),
            foreign_key,
        )
        .select(*child_df.columns, F.col("detached").isNotNull().alias("detached"))
        .withColumn(foreign_key, F.when(~F.col("detached"), F.col(foreign_key)))
    )


def count_blocking_children(
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[ForeignKey],
    keys_to_delete: DataFrame,
) -> DataFrame:
    """Count the child rows that block deleting each key in the single-column `keys_to_delete`.

    Returns `parent_key`, `child_rows` and `blocked`. Uses a union and aggregation instead of a
    join, so each task shuffles only one row for a parent with many children. Foreign keys with
    ON DELETE SET NULL never block a delete.
    """
    child_keys = (
        tables[fk.child].select(F.col(fk.column).alias("parent_key"))
        for fk in foreign_keys
        if not fk.cleared_on_delete
    )
    delete_requests = (
        keys_to_delete.toDF("parent_key").dropna().withColumn("requested", F.lit(True))
    )
    return (
        union_all([delete_requests, *child_keys])
        .groupBy("parent_key")
        .agg(
            F.count_if(F.isnull("requested")).alias("child_rows"),
            F.max("requested").alias("due"),
        )
        .where("due")
        .select("parent_key", "child_rows", (F.col("child_rows") > 0).alias("blocked"))
    )
