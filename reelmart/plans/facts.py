"""Intermediate tables shared by most reports.

The join path is payment, rental, inventory, film, category. Measures are pre-aggregated by the
join key at each step, so both sides have one row per key and hot keys, such as a walk-in account
or a popular film, cannot cause skew. Names and titles are joined only after aggregation has
reduced the row count.

Reports that need film attributes on each rental join `copies` or `inventory_with_film` instead.
Neither ends in an aggregation, so Spark can split a skewed `inventory_id` across many tasks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, sum_columns
from reelmart.functions.dates import (
    truncate_to_day,
    days_between,
    format_month,
    truncate_to_month,
)
from reelmart.functions.money import sum_cents, to_cents
from reelmart.functions.text import full_name
from reelmart.policy import LOST_AFTER_DURATIONS
from reelmart.sources.tables import Tables, shared


def payment_totals(amount: ColumnOrName = "amount") -> list[Column]:
    """Return aggregate expressions for the payment count (`payments`) and total (`cents`)."""
    return [F.count(amount).alias("payments"), sum_cents(amount).alias("cents")]


def rental_counts() -> list[Column]:
    """Return aggregate expressions counting all `rentals` and unreturned `open_rentals`."""
    is_open = F.isnull("return_date")
    return [F.count("*").alias("rentals"), F.count_if(is_open).alias("open_rentals")]


def days_kept() -> Column:
    """Return the calendar days between checkout and return, or null for an open rental."""
    return days_between("rental_date", "return_date")


def days_late() -> Column:
    """Return `days_kept` in excess of `rental_duration`, or 0 for an on-time or open rental."""
    return F.greatest(
        F.col("days_kept").cast("bigint") - F.col("rental_duration"), F.lit(0)
    )


def replacement_cents(days_overdue: Column) -> Column:
    """Return `replacement_cost` in cents if `days_overdue` exceeds the loss threshold, else 0."""
    is_lost = days_overdue > LOST_AFTER_DURATIONS * F.col("rental_duration").cast(
        "bigint"
    )
    return is_lost.cast("int") * to_cents("replacement_cost")


def filter_transactions_before(db: Tables, cutoff: date) -> Tables:
    """Return the tables with rentals and payments filtered to dates before `cutoff`."""
    return db.replacing(
        rental=db.dated("rental", end=cutoff), payment=db.dated("payment", end=cutoff)
    )


def customers(db: Tables) -> DataFrame:
    """Return each customer's `customer_id`, `customer_name`, `email` and home `store_id`."""
    return db.renter.select(
        "customer_id", full_name().alias("customer_name"), "email", "store_id"
    )


def category_names(db: Tables) -> DataFrame:
    """Return each film's category names, deduplicated because category IDs may share a name."""
    return db.film_category.select("film_id", "category").distinct()


def catalogued_categories(db: Tables) -> DataFrame:
    """Return `film_id` and `category` for category assignments with a matching film record."""
    return db.film_category.select("film_id", "category").join(
        db.film, "film_id", "left_semi"
    )


def copies(db: Tables) -> DataFrame:
    """Return `inventory_id`, `film_id` and the owning `store_id` for each physical copy."""
    return db.inventory.select("inventory_id", "film_id", "store_id")


def inventory_with_film(db: Tables, *film_columns: str) -> DataFrame:
    """Inner join inventory to the film table, adding the given `film_columns`."""
    return copies(db).join(db.film.select("film_id", *film_columns), "film_id")


def open_rentals(db: Tables) -> DataFrame:
    """Return rentals with a null `return_date`."""
    return db.rental.where(F.isnull("return_date")).select(
        "rental_id", "rental_date", "inventory_id", "customer_id"
    )


def payment_totals_per_rental(db: Tables) -> DataFrame:
    """Return `payments` and `cents` per non-null `rental_id` in the payment table."""
    return _group_payments_by_rental(db).agg(*payment_totals())


@shared
def paid_rentals(db: Tables) -> DataFrame:
    """Return rentals with at least one payment from any payer, with `payments` and `cents`."""
    return (
        _rentals_with_day(db)
        .join(payment_totals_per_rental(db), "rental_id")
        .drop("rental_id")
    )


def paid_rentals_as_of(db: Tables, as_of_dates: Sequence[date]) -> DataFrame:
    """Return snapshots of `paid_rentals` at the start of each `as_of` date, using a single join."""

    def build_snapshot(as_of: date) -> Column:
        amount = F.when(truncate_to_day("payment_date") < as_of, F.col("amount"))
        return F.struct(F.lit(as_of).alias("as_of"), *payment_totals(amount))

    db = filter_transactions_before(db, max(as_of_dates))
    snapshots = F.array(*map(build_snapshot, sorted(set(as_of_dates)))).alias(
        "standings"
    )
    return (
        _rentals_with_day(db)
        .join(_group_payments_by_rental(db).agg(snapshots), "rental_id")
        .select("customer_id", "rental_day", F.inline("standings"))
        .where((F.col("payments") > 0) & (F.col("rental_day") < F.col("as_of")))
    )


@shared
def copy_sales(db: Tables) -> DataFrame:
    """Return `payments` and `cents` for each copy with at least one paid rental."""
    sales = (
        paid_rentals(db).groupBy("inventory_id").agg(*sum_columns("payments", "cents"))
    )
    return sales.join(copies(db), "inventory_id")


def aggregate_sales_by(db: Tables, group_key: str) -> DataFrame:
    """Sum `payments` and `cents` by `group_key`: the rented copy's `film_id` or `store_id`."""
    return copy_sales(db).groupBy(group_key).agg(*sum_columns("payments", "cents"))


@shared
def copy_activity(db: Tables) -> DataFrame:
    """Return `rentals`, `open_rentals` and revenue in `cents` per copy; 0 if never rented."""
    activity = (
        db.rental.join(payment_totals_per_rental(db), "rental_id", "left")
        .groupBy("inventory_id")
        .agg(*rental_counts(), *sum_columns("cents"))
    )
    return (
        copies(db)
        .join(activity, "inventory_id", "left")
        .fillna(0, ["rentals", "open_rentals", "cents"])
    )


@shared
def rentals_per_film(db: Tables) -> DataFrame:
    """Return `times_rented` per stocked `film_id`; 0 if its copies were never rented."""
    rentals_per_copy = db.rental.groupBy("inventory_id").agg(
        F.count("*").alias("times_rented")
    )
    inventory_rentals = copies(db).join(rentals_per_copy, "inventory_id", "left")
    return inventory_rentals.groupBy("film_id").agg(*sum_columns("times_rented"))


@shared
def rentals_per_customer(db: Tables) -> DataFrame:
    """Count `rentals` and `open_rentals` per `customer_id`, even without a customer record."""
    return db.rental.groupBy("customer_id").agg(*rental_counts())


@shared
def spend_per_payer(db: Tables) -> DataFrame:
    """Return `payments` and `cents` per paying `customer_id`, including non-rental payments."""
    return db.payment.groupBy("customer_id").agg(*payment_totals())


def aggregate_payments_by_month(payments: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame into `payments` and `cents` per `month`."""
    monthly_totals = payments.groupBy(
        truncate_to_month("payment_date").alias("month")
    ).agg(*payment_totals())
    return monthly_totals.withColumn("month", format_month("month"))


@shared
def takings_per_month(db: Tables) -> DataFrame:
    """Return `payments` and `cents` per `month`. Output size is bounded by the number of months."""
    return aggregate_payments_by_month(db.payment)


def _rentals_with_day(db: Tables) -> DataFrame:
    """Return rentals with a `rental_day` date, which is much cheaper to shuffle than a timestamp."""
    rental_day = truncate_to_day("rental_date").alias("rental_day")
    return db.rental.select("rental_id", "inventory_id", "customer_id", rental_day)


def _group_payments_by_rental(db: Tables) -> GroupedData:
    return db.payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
