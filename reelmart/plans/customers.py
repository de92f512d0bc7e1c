"""Customer segmentation and spend reports.

Spend is attributed in two ways. `top_spending_customers` attributes a payment to the customer on
the referenced rental. The other reports attribute it to the payer, so they include payments
without a rental.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import bucketize, sum_columns
from reelmart.functions.money import from_cents, percent
from reelmart.functions.text import full_name
from reelmart.operators.frames import grand_total
from reelmart.operators.tiles import with_ntiles
from reelmart.operators.windows import with_rank
from reelmart.plans import facts
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

# Loyalty bands as (minimum rental count, label) pairs.
LOYALTY_BANDS = (
    (40, "40+ (VIP)"),
    (30, "30-39 (Loyal)"),
    (20, "20-29 (Regular)"),
    (10, "10-19 (Casual)"),
)
LOWEST_LOYALTY_BAND = "< 10 (Rare)"


def top_spending_customers(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top customers by rental revenue. `total_rentals` counts payments."""
    db = open_tables(spark, source)
    return (
        facts.paid_rentals(db)
        .groupBy("customer_id")
        .agg(*sum_columns("payments", "cents"))
        .join(facts.customers(db), "customer_id")
        .orderBy(F.desc("cents"), "customer_id")
        .limit(limit)
        .select(
            "customer_id",
            "customer_name",
            "email",
            F.col("payments").alias("total_rentals"),
            from_cents("cents").alias("total_spent"),
        )
    )


def never_rented_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who signed up but never rented, as targets for an introductory offer."""
    db = open_tables(spark, source)
    return db.renter.join(
        facts.rentals_per_customer(db), "customer_id", "left_anti"
    ).select("customer_id", full_name().alias("customer_name"), "email", "create_date")


def customers_by_country(
    spark: SparkSession, source: Source, *, limit: int = 15
) -> DataFrame:
    """Return the top countries by customer count, grouped by country name."""
    db = open_tables(spark, source)
    return (
        db.renter.groupBy("address_id")
        .agg(F.count("*").alias("total_customers"))
        .join(db.address, "address_id")
        .groupBy("country")
        .agg(*sum_columns("total_customers"))
        .orderBy(F.desc("total_customers"), "country")
        .limit(limit)
    )


def customer_status_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of active and inactive accounts."""
    status = F.when(F.col("active"), "Active").otherwise("Inactive")
    customers = open_tables(spark, source).renter
    counts = customers.groupBy(status.alias("status")).agg(
        F.count("*").alias("customers")
    )
    return counts.withColumn(
        "pct", percent("customers", grand_total(counts, "customers"))
    )


def rental_frequency_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per loyalty band, highest band first, excluding those with no rentals."""
    return (
        facts.rentals_per_customer(open_tables(spark, source))
        .groupBy(
            bucketize("rentals", LOYALTY_BANDS, LOWEST_LOYALTY_BAND).alias("segment")
        )
        .agg(F.count("*").alias("customers"), F.max("rentals").alias("most_rentals"))
        .orderBy(F.desc("most_rentals"))
        .drop("most_rentals")
    )


def customer_rank_in_store(spark: SparkSession, source: Source) -> DataFrame:
    """Rank paying customers by spend within their home store; ties share a rank."""
    customer_spend = _customer_spend(open_tables(spark, source)).drop("email")
    return (
        with_rank(customer_spend, "rank_in_store", "cents", "customer_id", ["store_id"])
        .select(
            "customer_id",
            "customer_name",
            "store_id",
            from_cents("cents").alias("total_spent"),
            "rank_in_store",
        )
        .orderBy("store_id", "rank_in_store", "customer_id")
    )


def top_decile_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10% of paying customers by spend, rounding the row count up."""
    customer_spend = materialize(_customer_spend(open_tables(spark, source)))
    return (
        with_ntiles(customer_spend, 10, {"decile": -F.col("cents")}, "customer_id")
        .where(F.col("decile") == 1)
        .select(
            "customer_id",
            "customer_name",
            "email",
            from_cents("cents").alias("total_spent"),
            F.lit("Top 10%").alias("segment"),
        )
        .orderBy(F.desc("total_spent"), "customer_id")
    )


def revenue_concentration(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return a single row with the top spenders' share of total revenue and of all accounts."""
    db = open_tables(spark, source)
    total_cents = grand_total(facts.spend_per_payer(db), "cents")
    total_customers = db.renter.agg(F.count("*")).scalar()
    return (
        _customer_spend(db)
        .orderBy(F.desc("cents"), "customer_id")
        .limit(limit)
        .agg(F.count("*").alias("top_customers"), *sum_columns("cents"))
        .select(
            "top_customers",
            from_cents("cents").alias("top_revenue"),
            percent("cents", total_cents).alias("revenue_pct"),
            percent("top_customers", total_customers).alias("customer_pct"),
        )
    )


def _customer_spend(db: Tables) -> DataFrame:
    """Return total spend in `cents` for each payer with a matching customer record."""
    return (
        facts.spend_per_payer(db)
        .drop("payments")
        .join(facts.customers(db), "customer_id")
    )
