"""Reports on rental volume, rental duration, late returns and open rentals.

Durations are measured in calendar days. A return is late only if its duration is strictly greater
than the film's `rental_duration`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import bucketize, sum_columns
from reelmart.functions.dates import days_until, weekday_name, weekday_index
from reelmart.functions.money import from_cents, percent, ratio
from reelmart.operators.skew import find_hot_keys, with_preceding_sum_per_key
from reelmart.plans import facts
from reelmart.policy import LATE_FEE_CENTS_PER_DAY, SNAPSHOT_DATE
from reelmart.sources.tables import Source, Tables, open_tables, shared

# Proposed late fee schedule, as (first late day of the tier, cents per day).
LATE_FEE_TIERS = ((1, 100), (4, 150), (8, 200))


def rentals_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals per day of the week, busiest first."""
    return (
        open_tables(spark, source)
        .rental.groupBy(weekday_index("rental_date").alias("weekday"))
        .agg(F.count("*").alias("total_rentals"))
        .select(weekday_name("weekday").alias("day_of_week"), "total_rentals")
        .orderBy(F.desc("total_rentals"), "day_of_week")
    )


def rentals_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals per hour of the day."""
    return (
        open_tables(spark, source)
        .rental.groupBy(F.hour("rental_date").alias("hour_of_day"))
        .agg(F.count("*").alias("total_rentals"))
        .orderBy("hour_of_day")
    )


def rental_duration_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average days kept per category and allowed duration, longest first."""
    db = open_tables(spark, source)
    return (
        _returns_per_film(db)
        .join(db.film_category, "film_id")
        .groupBy("category", "rental_duration")
        .agg(*sum_columns("days_kept", "returned_rentals"))
        .select(
            "category",
            ratio("days_kept", "returned_rentals", 1).alias("avg_days_kept"),
            F.col("rental_duration").alias("allowed_days"),
        )
        .orderBy(F.desc("avg_days_kept"), "category", "allowed_days")
    )


def late_return_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the late return count and its percentage of all returns.

    Rentals with an unknown film are never counted as late.
    """
    db = open_tables(spark, source)
    late_returns = F.count_if(F.col("days_kept") > F.col("rental_duration"))
    return (
        _returned_rentals(db)
        .join(facts.inventory_with_film(db, "rental_duration"), "inventory_id", "left")
        .agg(
            late_returns.alias("late_returns"),
            percent(late_returns, F.count("*")).alias("late_pct"),
        )
    )


def late_returns_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the late return rate and accrued late fees, paid or unpaid, per category."""
    db = open_tables(spark, source)
    return (
        _returns_per_film(db)
        .join(db.film_category, "film_id")
        .groupBy("category")
        .agg(*sum_columns("returned_rentals", "late_returns", "days_late"))
        .select(
            "category",
            "returned_rentals",
            "late_returns",
            percent("late_returns", "returned_rentals").alias("late_pct"),
            from_cents(F.col("days_late") * LATE_FEE_CENTS_PER_DAY).alias("late_fees"),
        )
    )


def tiered_late_fees(spark: SparkSession, source: Source) -> DataFrame:
    """Compare fees for historical late returns under `LATE_FEE_TIERS` and the flat rate.

    Late returns are grouped by the highest tier they reached. Rates are marginal: each late day
    is charged at the rate of the tier it falls in.
    """
    db = open_tables(spark, source)
    days_late = F.col("days_late")
    late_returns = F.col("late_returns")
    fee_cents, previous_rate = F.lit(0), 0
    for first_day, rate in LATE_FEE_TIERS:
        fee_cents += F.greatest(days_late - first_day + 1, F.lit(0)) * (
            rate - previous_rate
        )
        previous_rate = rate
    tier = bucketize(
        days_late, [(first_day, first_day) for first_day, _ in reversed(LATE_FEE_TIERS)]
    )
    return (
        _returned_rentals(db)
        .join(facts.inventory_with_film(db, "rental_duration"), "inventory_id")
        .groupBy(facts.days_late().alias("days_late"))
        .agg(F.count("*").alias("late_returns"))
        .where(days_late > 0)
        .groupBy(tier.alias("from_day"))
        .agg(
            *sum_columns("late_returns"),
            from_cents(F.sum(late_returns * days_late) * LATE_FEE_CENTS_PER_DAY).alias(
                "flat_fees"
            ),
            from_cents(F.sum(late_returns * fee_cents)).alias("tiered_fees"),
        )
        .orderBy("from_day")
    )


def unreturned_rentals(
    spark: SparkSession, source: Source, *, as_of: date = SNAPSHOT_DATE, limit: int = 20
) -> DataFrame:
    """Return the oldest open rentals, overdue or not, with customer contact details."""
    db = open_tables(spark, source)
    return (
        facts.open_rentals(db)
        .join(facts.copies(db).drop("store_id"), "inventory_id")
        .join(db.film, "film_id")
        .join(facts.customers(db), "customer_id")
        .select(
            "rental_id",
            F.col("customer_name").alias("customer"),
            "email",
            "title",
            "rental_date",
            "rental_duration",
            days_until("rental_date", as_of).alias("days_since_rental"),
        )
        .orderBy(F.desc("days_since_rental"), "rental_id")
        .limit(limit)
    )


def overlapping_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Find checkouts of a copy that was already rented out, with the number of open rentals.

    Overlaps make stock and current-renter lookups unreliable. To avoid a self-join, this computes
    a running sum of each copy's checkouts (+1) and returns (-1) in time order, with returns sorted
    before checkouts at the same timestamp. A rental returned at or before its own checkout time
    never counts as open.
    """
    has_positive_duration = F.coalesce(
        F.col("return_date") > F.col("rental_date"), F.lit(True)
    )
    checkout_event = _stock_event(
        "rental_date", True, has_positive_duration.cast("int")
    )
    return_event = _stock_event(
        "return_date", False, -has_positive_duration.cast("int")
    )
    rentals = open_tables(spark, source).rental
    events = rentals.select(
        "rental_id",
        "inventory_id",
        "customer_id",
        F.inline(F.array(checkout_event, return_event)),
    ).where(F.col("time").isNotNull())
    order_cols = ["time", "is_checkout", "rental_id"]
    hot_keys = find_hot_keys(rentals, "inventory_id")
    return (
        with_preceding_sum_per_key(
            events, "still_out", "change", order_cols, "inventory_id", hot_keys
        )
        .where(F.col("is_checkout") & (F.col("still_out") > 0))
        .withColumnRenamed("time", "rental_date")
        .select("rental_id", "inventory_id", "customer_id", "rental_date", "still_out")
    )


def _stock_event(time_col: str, is_checkout: bool, delta: Column) -> Column:
    return F.struct(
        F.col(time_col).alias("time"),
        F.lit(is_checkout).alias("is_checkout"),
        delta.alias("change"),
    )


def _returned_rentals(db: Tables) -> DataFrame:
    returned = db.rental.where(F.col("return_date").isNotNull())
    return returned.select("inventory_id", facts.days_kept().alias("days_kept"))


@shared
def _returns_per_film(db: Tables) -> DataFrame:
    days_late = facts.days_late()
    return (
        _returned_rentals(db)
        .join(facts.inventory_with_film(db, "rental_duration"), "inventory_id")
        .groupBy("film_id", "rental_duration")
        .agg(
            F.count("*").alias("returned_rentals"),
            F.count_if(days_late > 0).alias("late_returns"),
            F.sum(days_late).alias("days_late"),
            F.sum("days_kept").alias("days_kept"),
        )
    )
