"""Helpers to limit an operator's disk and memory usage and avoid column name collisions."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.scratch import new_scratch_path, short_lived_scratch

# Delete shuffle files as soon as a write finishes instead of waiting for garbage collection, and
# cap Arrow batches sent to Python at a few megabytes instead of 10,000 documents.
LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


@contextmanager
def frugal_settings(
    spark: SparkSession, settings: Mapping[str, str] = LOW_FOOTPRINT_SETTINGS
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark)
        with short_lived_scratch(spark), frugal_settings(spark):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that collides with no column of `df`, ignoring case."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name
