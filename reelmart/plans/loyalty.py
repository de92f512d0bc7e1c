"""Customer loyalty reports: VIP upgrade candidates and cohort retention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import (
    format_month,
    truncate_to_month,
    timestamp_ntz_literal,
)
from reelmart.functions.money import percent, divide_rounded
from reelmart.plans import facts
from reelmart.plans.customers import LOYALTY_BANDS
from reelmart.policy import SNAPSHOT_DATE
from reelmart.sources.tables import Source, open_tables


def vip_upgrade_candidates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    recent_days: int = 90
) -> DataFrame:
    """Return customers one loyalty band below VIP, with the rentals and days needed to reach it.

    `days_to_vip` extrapolates the rental rate over the `recent_days` before `as_of`. It is null for
    customers with no rentals in that period, who are win-back rather than upgrade targets.
    """
    db = facts.filter_transactions_before(open_tables(spark, source), as_of)
    (vip_threshold, _), (candidate_threshold, _), *_ = LOYALTY_BANDS
    is_recent = F.col("rental_date") >= timestamp_ntz_literal(
        as_of - timedelta(recent_days)
    )
    rentals_to_vip = vip_threshold - F.col("rentals")
    return (
        db.rental.groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"), F.count_if(is_recent).alias("recent_rentals")
        )
        .where(F.col("rentals").between(candidate_threshold, vip_threshold - 1))
        .join(facts.customers(db), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "email",
            "store_id",
            "rentals",
            "recent_rentals",
            rentals_to_vip.alias("rentals_to_vip"),
            divide_rounded(rentals_to_vip * recent_days, "recent_rentals").alias(
                "days_to_vip"
            ),
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention by first-rental cohort, for customers with a customer record."""
    db = open_tables(spark, source)
    # Both windows have at most one row per month in each partition, regardless of data volume.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        db.rental.select("customer_id", truncate_to_month("rental_date").alias("month"))
        .distinct()
        .join(db.renter, "customer_id", "left_semi")
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("customers"))
        .select(
            format_month("cohort").alias("cohort"),
            F.months_between("month", "cohort").cast("int").alias("months_later"),
            "customers",
            percent("customers", cohort_size).alias("retained_pct"),
        )
        .orderBy("cohort", "months_later")
    )
