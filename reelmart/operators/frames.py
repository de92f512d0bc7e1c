"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def grand_total(df: DataFrame, col_name: str) -> Column:
    """Return the sum of a column over the whole DataFrame as a scalar subquery."""
    return df.agg(F.sum(col_name)).scalar()


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows whose columns equal the given values. Filters set to None are ignored."""
    for name, value in filters.items():
        if value is not None:
            df = df.where(F.col(name) == value)
    return df


def constant_array(items: list, item_type: str) -> Column:
    """Build an array literal from one JSON string, so the query plan stays small at any length."""
    return F.from_json(F.lit(json.dumps(items)), f"array<{item_type}>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(constant_array(records, schema.simpleString()))
    )
