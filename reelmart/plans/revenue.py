"""Revenue breakdowns and monthly trends. All reports include refunds."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.columns import first_matching_label, sum_columns
from reelmart.functions.dates import format_month, truncate_to_month
from reelmart.functions.money import from_cents, mean_amount, percent
from reelmart.operators.frames import grand_total
from reelmart.operators.skew import left_join_nullable_key
from reelmart.plans import facts
from reelmart.sources.tables import Source, Tables, open_tables


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment count, total and average for each month with payments."""
    return format_monthly_revenue(
        facts.takings_per_month(open_tables(spark, source))
    ).orderBy("month")


def format_monthly_revenue(monthly_totals: DataFrame) -> DataFrame:
    """Convert monthly `payments` and `cents` to the monthly revenue report schema."""
    return monthly_totals.select(
        "month",
        F.col("payments").alias("transactions"),
        from_cents("cents").alias("revenue"),
        mean_amount("cents", "payments").alias("avg_transaction"),
    )


def cumulative_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's revenue and the all-time running total."""
    return (
        facts.takings_per_month(open_tables(spark, source))
        .select(
            "month",
            from_cents("cents").alias("monthly_revenue"),
            from_cents(F.sum("cents").over(_month_window())).alias(
                "cumulative_revenue"
            ),
        )
        .orderBy("month")
    )


def revenue_growth_mom(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-over-month revenue growth, skipping months with no payments."""
    return (
        facts.takings_per_month(open_tables(spark, source))
        .withColumn("before", F.lag("cents").over(_month_window()))
        .select(
            "month",
            from_cents("cents").alias("revenue"),
            from_cents("before").alias("prev_month_revenue"),
            percent(F.col("cents") - F.col("before"), "before").alias("mom_growth_pct"),
        )
        .orderBy("month")
    )


def monthly_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's share of total revenue, as a measure of seasonality."""
    monthly_totals = facts.takings_per_month(open_tables(spark, source))
    return monthly_totals.select(
        "month",
        from_cents("cents").alias("revenue"),
        percent("cents", grand_total(monthly_totals, "cents")).alias("revenue_pct"),
    ).orderBy("month")


def store_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per store that owns the rented copy, highest first."""
    return (
        store_sales(open_tables(spark, source))
        .select(
            "store_id",
            "city",
            "country",
            F.col("payments").alias("transactions"),
            from_cents("cents").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "store_id")
    )


def store_sales(db: Tables) -> DataFrame:
    """Aggregate `payments` and `cents` by the copy's store, adding its location and manager."""
    stores = db.store.join(db.address, "address_id").select(
        "store_id", "manager_staff_id", "city", "country"
    )
    return facts.aggregate_sales_by(db, "store_id").join(stores, "store_id")


def rating_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per age rating of the rented film, highest first."""
    db = open_tables(spark, source)
    return (
        facts.aggregate_sales_by(db, "film_id")
        .join(db.film, "film_id")
        .groupBy("rating")
        .agg(*sum_columns("payments", "cents"))
        .select(
            "rating",
            F.col("payments").alias("transactions"),
            from_cents("cents").alias("total_revenue"),
            mean_amount("cents", "payments").alias("avg_payment"),
        )
        .orderBy(F.desc("total_revenue"), "rating")
    )


def top_revenue_films(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top films by revenue. `times_rented` counts payments, not rentals."""
    db = open_tables(spark, source)
    return (
        facts.aggregate_sales_by(db, "film_id")
        .join(db.film.select("film_id", "title", "rental_rate"), "film_id")
        .orderBy(F.desc("cents"), "film_id")
        .limit(limit)
        .select(
            "film_id",
            "title",
            "rental_rate",
            F.col("payments").alias("times_rented"),
            from_cents("cents").alias("total_revenue"),
        )
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile total monthly revenue with revenue by store and by customer.

    Each payment is assigned to one bucket: the first null or unmatched foreign key on the join path
    to its store, otherwise `other_payer` if the payer is not the renter, otherwise `matched`.
    """
    db = open_tables(spark, source)
    stores = db.store.select("store_id", F.lit(True).alias("store_known"))
    copies = facts.copies(db).join(stores, "store_id", "left")
    rentals = db.rental.select(
        "rental_id", "inventory_id", F.col("customer_id").alias("renter_id")
    )
    bucket = first_matching_label(
        [
            (F.isnull("rental_id"), "unlinked"),
            (F.isnull("inventory_id"), "unknown_rental"),
            (F.isnull("store_id"), "unknown_copy"),
            (F.isnull("store_known"), "unknown_store"),
            (F.col("other_payer"), "other_payer"),
        ],
        "matched",
    )
    # Salt null join keys with payment_id to avoid skew. Accidental matches are harmless, since
    # the bucket of a payment with no inventory_id does not depend on this join.
    salted_key = F.coalesce("inventory_id", "payment_id")
    payments = db.payment.withColumn("month", truncate_to_month("payment_date"))
    return (
        left_join_nullable_key(payments, rentals, "rental_id")
        .withColumn("other_payer", F.col("customer_id") != F.col("renter_id"))
        .join(
            copies.withColumnRenamed("inventory_id", "copy"),
            salted_key == F.col("copy"),
            "left",
        )
        .groupBy("month", bucket.alias("bucket"))
        .agg(*facts.payment_totals())
        .select(
            format_month("month").alias("month"),
            "bucket",
            "payments",
            from_cents("cents").alias("revenue"),
        )
    )


def _month_window() -> WindowSpec:
    """Return a window ordered by month. With one row per month, a single partition is enough."""
    return Window.orderBy("month")
