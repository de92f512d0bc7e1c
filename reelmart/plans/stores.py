"""Store and staff performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import sum_columns
from reelmart.functions.dates import (
    format_month,
    truncate_to_month,
    weekday_name,
    weekday_index,
)
from reelmart.functions.money import from_cents, mean_amount, percent, to_wide_decimal
from reelmart.functions.text import full_name
from reelmart.operators.frames import union_all
from reelmart.operators.top_k import top_k_per_group
from reelmart.plans import facts
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

# A sketch of 2^14 buckets takes at most 16 KiB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def staff_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals processed per employee, highest first. Employees with none are excluded."""
    db = open_tables(spark, source)
    return (
        db.rental.groupBy("staff_id")
        .agg(F.count("*").alias("rentals_processed"))
        .join(db.staff, "staff_id")
        .select(
            "staff_id", full_name().alias("staff_name"), "store_id", "rentals_processed"
        )
        .orderBy(F.desc("rentals_processed"), "staff_id")
    )


def staff_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per employee, highest first, including payments not linked to a rental."""
    return (
        _payment_totals_per_staff(open_tables(spark, source))
        .select(
            "staff_id",
            full_name().alias("staff_name"),
            F.col("payments").alias("payments_collected"),
            from_cents("cents").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "staff_id")
    )


def store_inventory_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Count the copies each store owns per category, including those rented out."""
    db = open_tables(spark, source)
    return (
        db.inventory.groupBy("film_id", "store_id")
        .agg(F.count("*").alias("copies_in_stock"))
        .join(facts.catalogued_categories(db), "film_id")
        .groupBy("store_id", "category")
        .agg(*sum_columns("copies_in_stock"))
        .join(db.store, "store_id", "left_semi")
        .orderBy("store_id", F.desc("copies_in_stock"), "category")
    )


def store_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer, inventory and rental counts per store, with three revenue attributions.

    Revenue is attributed separately to the store that owns the copy, the customer's home store,
    and the store of the employee who processed the payment.
    """
    db = open_tables(spark, source)
    copy_metrics_df = facts.copy_activity(db).select(
        "store_id",
        F.lit(1).alias("copies"),
        "rentals",
        "open_rentals",
        F.col("cents").alias("copy_revenue"),
    )
    customer_metrics_df = db.renter.join(
        facts.spend_per_payer(db), "customer_id", "left"
    ).select(
        "store_id",
        F.lit(1).alias("home_customers"),
        F.col("cents").alias("customer_revenue"),
    )
    staff_metrics_df = _payment_totals_per_staff(db).select(
        "store_id", F.col("cents").alias("staff_revenue")
    )
    count_columns = ["home_customers", "copies", "rentals", "open_rentals"]
    revenue_columns = ["copy_revenue", "customer_revenue", "staff_revenue"]
    store_metrics_df = (
        union_all([copy_metrics_df, customer_metrics_df, staff_metrics_df])
        .groupBy("store_id")
        .agg(*sum_columns(*count_columns, *revenue_columns))
    )
    return (
        db.store.select("store_id")
        .join(store_metrics_df, "store_id", "left")
        .fillna(0, count_columns + revenue_columns)
        .withColumns({name: from_cents(name) for name in revenue_columns})
    )


def category_stock_vs_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare inventory with demand per store and category.

    A category is `understocked` if its revenue per copy exceeds the store's mean.
    """
    db = open_tables(spark, source)
    store_film_totals_df = materialize(
        facts.copy_activity(db)
        .groupBy("store_id", "film_id")
        .agg(F.count("*").alias("copies"), *sum_columns("rentals", "cents"))
    )
    store_totals_df = store_film_totals_df.groupBy("store_id").agg(
        F.sum("copies").alias("store_copies"), F.sum("cents").alias("store_cents")
    )
    is_above_mean = to_wide_decimal("cents") * to_wide_decimal(
        "store_copies"
    ) > to_wide_decimal("store_cents") * to_wide_decimal("copies")
    return (
        store_film_totals_df.join(facts.category_names(db), "film_id")
        .groupBy("store_id", "category")
        .agg(*sum_columns("copies", "rentals", "cents"))
        .join(store_totals_df, "store_id")
        .select(
            "store_id",
            "category",
            "copies",
            "rentals",
            from_cents("cents").alias("revenue"),
            mean_amount("cents", "copies").alias("revenue_per_copy"),
            is_above_mean.alias("understocked"),
        )
    )


def store_peak_hours(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return each store's busiest hours of the week and their rental share, for shift planning.

    Rentals are attributed to the store that owns the copy. Ties go to the earlier hour of the week.
    """
    db = open_tables(spark, source)
    hour_of_week_columns = [
        weekday_index("rental_date").alias("weekday"),
        F.hour("rental_date").alias("hour_of_day"),
    ]
    # Each window partition has at most 168 rows, one per hour of the week.
    hourly_rentals_df = (
        db.rental.select("inventory_id", *hour_of_week_columns)
        .join(facts.copies(db), "inventory_id")
        .groupBy("store_id", "weekday", "hour_of_day")
        .agg(F.count("*").alias("rentals"))
        .withColumn(
            "all_rentals", F.sum("rentals").over(Window.partitionBy("store_id"))
        )
    )
    sort_order = [F.desc("rentals"), "weekday", "hour_of_day"]
    return top_k_per_group(hourly_rentals_df, ["store_id"], sort_order, limit).select(
        "store_id",
        "position",
        weekday_name("weekday").alias("day_of_week"),
        "hour_of_day",
        "rentals",
        percent("rentals", "all_rentals").alias("rentals_pct"),
    )


def active_customers_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals and approximate distinct customers per store and month, with rollup totals.

    `level` is store_month, store, month or all. Rentals are attributed to the store that owns the
    copy. One HyperLogLog sketch is built per store and month, and the totals merge those sketches,
    so the rentals are read once and never shuffled by customer.
    """
    db = open_tables(spark, source)
    level = F.get(
        F.lit(["store_month", "store", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        db.rental.select(
            "inventory_id",
            "customer_id",
            truncate_to_month("rental_date").alias("month"),
        )
        .join(facts.copies(db), "inventory_id")
        .groupBy("store_id", "month")
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .cube("store_id", "month")
        .agg(
            level.alias("level"),
            *sum_columns("rentals"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select(
            "level",
            "store_id",
            format_month("month").alias("month"),
            "rentals",
            "customers",
        )
    )


def _payment_totals_per_staff(db: Tables) -> DataFrame:
    return (
        db.payment.groupBy("staff_id")
        .agg(*facts.payment_totals())
        .join(db.staff, "staff_id")
    )
