"""Plan each store's seasonal promotions: campaign months, categories and target audiences."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import first_matching_label, sum_columns
from reelmart.functions.dates import truncate_to_day
from reelmart.functions.money import (
    from_cents,
    divide_rounded,
    to_cents,
    to_wide_decimal,
)
from reelmart.plans import facts
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

# Campaigns run this many months before and after a store's peak.
SHOULDER_MONTHS = 2


def store_promotion_plan(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return one row per store and calendar month with a campaign, aggregated across all years.

    The peak month has the highest revenue per trading day. The two months before it are `build_up`.
    The two after it are `off_peak`, as is any other month with a `shortfall`: revenue below its
    pro rata share by trading days. `category` is the category with the largest shortfall that
    month, and `audience` counts the store's active customers who have ever rented from it.
    Publishes `promotion_calendar` and `promotion_audiences`.
    """
    db = open_tables(spark, source)
    promotions = materialize(_build_promotions(db))
    draft = OutputFolder(spark, output).draft()
    audiences = draft.put("promotion_audiences", _build_audiences(db, promotions))
    audience_sizes = audiences.groupBy("store_id", "month").agg(
        F.count("*").alias("audience")
    )
    calendar = promotions.join(audience_sizes, ["store_id", "month"], "left").fillna(
        0, ["audience"]
    )
    draft.put("promotion_calendar", calendar)
    return draft.publish()["promotion_calendar"]


def _build_promotions(db: Tables) -> DataFrame:
    day = truncate_to_day("payment_date").alias("day")
    cents = to_cents("amount").alias("cents")
    sales = materialize(
        db.payment.select("rental_id", day, cents)
        .join(db.rental.select("rental_id", "inventory_id"), "rental_id")
        .join(facts.copies(db).join(db.store, "store_id", "left_semi"), "inventory_id")
        .select("store_id", "film_id", "day", F.month("day").alias("month"), "cents")
    )
    days_by_month = dict(sales.groupBy("month").agg(F.count_distinct("day")).collect())
    film_sales = sales.groupBy("store_id", "film_id", "month").agg(
        *sum_columns("cents")
    )
    category_sales = film_sales.join(facts.category_names(db), "film_id")
    weakest_categories = (
        _aggregate_monthly_revenue(
            category_sales, ["store_id", "category"], days_by_month
        )
        .groupBy("store_id", "month")
        .agg(F.min(F.struct(-F.col("gap"), "category"))["category"].alias("category"))
    )
    cents_per_day = to_wide_decimal("cents") / F.col("days").cast("decimal(18,0)")
    peak_month = F.min_by("month", F.struct(-cents_per_day, "month")).over(
        Window.partitionBy("store_id")
    )
    campaign = first_matching_label(
        [
            (F.col("since_peak") >= 12 - SHOULDER_MONTHS, "build_up"),
            (
                F.col("since_peak").between(1, SHOULDER_MONTHS) | (F.col("gap") > 0),
                "off_peak",
            ),
        ]
    )
    return (
        _aggregate_monthly_revenue(sales, ["store_id"], days_by_month)
        .withColumn("since_peak", F.pmod(F.col("month") - peak_month, F.lit(12)))
        .select(
            "store_id",
            "month",
            campaign.alias("campaign"),
            from_cents("cents").alias("revenue"),
            from_cents(divide_rounded("gap", F.lit(sum(days_by_month.values())))).alias(
                "shortfall"
            ),
        )
        .where(F.col("campaign").isNotNull())
        .join(weakest_categories, ["store_id", "month"], "left")
    )


def _aggregate_monthly_revenue(
    sales: DataFrame, group_cols: list[str], days_by_month: dict[int, int]
) -> DataFrame:
    """Sum `cents` per group and trading month; `gap` is the shortfall times total trading days."""

    def build_month_struct(month: int) -> Column:
        cents = F.sum(F.when(F.col("month") == month, F.col("cents")).otherwise(0))
        trading_days = F.lit(days_by_month.get(month, 0)).alias("days")
        return F.struct(F.lit(month).alias("month"), trading_days, cents.alias("cents"))

    gap = to_wide_decimal("total") * F.col("days") - to_wide_decimal("cents") * sum(
        days_by_month.values()
    )
    return (
        sales.groupBy(*group_cols)
        .agg(
            F.sum("cents").alias("total"),
            F.array(*map(build_month_struct, range(1, 13))).alias("year"),
        )
        .select(*group_cols, "total", F.inline("year"))
        .where(F.col("days") > 0)
        .withColumn("gap", gap)
    )


def _build_audiences(db: Tables, promotions: DataFrame) -> DataFrame:
    inventory_categories = (
        facts.copies(db)
        .join(db.film_category, "film_id")
        .select("inventory_id", "category")
    )
    rented_categories = (
        db.rental.join(inventory_categories, "inventory_id")
        .select("customer_id", "category")
        .distinct()
    )
    return (
        rented_categories.join(db.renter.where("active"), "customer_id")
        .join(promotions, ["store_id", "category"])
        .select("store_id", "month", "category", "customer_id", "email")
    )
