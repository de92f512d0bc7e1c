"""Streaming aggregations of payments and checkouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import sum_columns
from reelmart.functions.dates import hour_start
from reelmart.plans import facts
from reelmart.plans.revenue import format_monthly_revenue
from reelmart.sources.publishing import DraftVersion, Output, OutputFolder
from reelmart.sources.tables import Source, open_tables
from reelmart.streaming.sink import PublishingSink
from reelmart.streaming.state import merge_increments

MONTHLY_REVENUE_SCHEMA = "month string, transactions bigint, revenue decimal(18,2), avg_transaction decimal(18,2)"
HOURLY_DEMAND_SCHEMA = "store_id bigint, hour_start timestamp_ntz, rentals bigint"


def monthly_revenue_stream(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the `monthly_revenue` table in sync with the batch report as payments arrive.

    The state is only one row per month, so this uses Spark's built-in streaming aggregation.
    """
    payments = open_tables(spark, source).stream("payment", files_per_batch)
    sink = PublishingSink(
        OutputFolder(spark, output),
        lambda batch_df, draft: draft.put("monthly_revenue", batch_df),
    )
    version = sink.run(
        format_monthly_revenue(facts.aggregate_payments_by_month(payments)),
        interval,
        "complete",
    )
    return version.get("monthly_revenue", MONTHLY_REVENUE_SCHEMA).orderBy("month")


def store_hourly_demand_stream(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `hourly_demand`: checkout counts by clock hour and the store that owns the copy.

    Inventory is joined inside each micro-batch rather than on the stream, because Spark can only
    apply skew join optimization there when one `inventory_id` is a hot key.
    """
    db = open_tables(spark, source)
    key_columns = ["store_id", "hour_start"]

    def merge_checkout_counts(batch_df: DataFrame, draft: DraftVersion) -> None:
        counts = (
            batch_df.select(
                "inventory_id", hour_start("rental_date").alias("hour_start")
            )
            .join(facts.copies(db), "inventory_id")
            .groupBy(*key_columns)
            .agg(F.count("*").alias("rentals"))
        )
        merge_increments(
            draft, "hourly_demand", counts, key_columns, sum_columns("rentals")
        )

    checkouts = db.stream("rental", files_per_batch).select(
        "inventory_id", "rental_date"
    )
    sink = PublishingSink(OutputFolder(spark, output), merge_checkout_counts)
    return sink.run(checkouts, interval).get("hourly_demand", HOURLY_DEMAND_SCHEMA)
