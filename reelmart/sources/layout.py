"""Bucketing and partitioning layouts that enable shuffle-free joins and file pruning.

Spark reads bucketing metadata only from its catalog, so each bucketed folder is registered as an
external table. Dropping the table never affects the files.
"""

from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.dates import truncate_to_month
from reelmart.sources.schema import PAYMENT, RENTAL

# A single task groups, sorts and joins a whole bucket, using a few hundred bytes of memory per row.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 4
# The largest power of two within Spark's default bucket limit.
MAX_BUCKETS = 1 << 16

_catalog_lock = Lock()


@dataclass(frozen=True)
class BucketLayout:
    """A table layout that is bucketed and sorted by `key`.

    If `month_column` is set, the table is also partitioned by the month of the `dated_by` column.
    """

    key: str
    buckets: int
    month_column: str | None = None
    dated_by: str | None = None

    def with_month(self, rows: DataFrame) -> DataFrame:
        """Add the month partition column, if the layout has one."""
        if self.month_column is None:
            return rows
        return rows.withColumn(self.month_column, truncate_to_month(self.dated_by))

    def write(self, rows: DataFrame, path: str) -> None:
        """Write the output of `with_month` to a new folder, splitting skewed buckets over tasks."""
        writer = rows.hint("rebalance", self.buckets, F.col(self.key)).write
        if self.month_column:
            writer = writer.partitionBy(self.month_column)
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(_table_name(path), "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table saved by `write`, in this application or an earlier one."""
        table_name = _table_name(path)
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({self.month_column})" if self.month_column else ""
        )
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _catalog_lock:
            if not spark.catalog.tableExists(table_name):
                spark.sql(
                    f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause}"
                    f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
                    f" LOCATION '{escaped_path}'"
                )
                if partition_clause:
                    spark.catalog.recoverPartitions(table_name)
        return spark.table(table_name)


def choose_bucket_count(*dfs: DataFrame) -> int:
    """Choose a power-of-two bucket count so a task can join one bucket of each table in memory."""
    max_row_count = max(df.count() for df in dfs)
    return min(
        max(MIN_BUCKETS, 1 << (max_row_count // ROWS_PER_BUCKET).bit_length()),
        MAX_BUCKETS,
    )


def transaction_layouts(num_buckets: int) -> dict[str, BucketLayout]:
    """Return month-partitioned layouts that let `rental` and `payment` join without a shuffle."""
    return {
        spec.name: BucketLayout(
            "rental_id", num_buckets, spec.month_column, spec.dated_by
        )
        for spec in (RENTAL, PAYMENT)
    }


def _table_name(path: str) -> str:
    return f"reelmart_{sha256(path.encode()).hexdigest()[:24]}"
