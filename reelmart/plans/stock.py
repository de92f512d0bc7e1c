"""Inventory availability reports: which copies are in stock and who is renting the rest.

A copy is rented out if any of its rentals has no return date. Each report covers all copies by
default and accepts optional ID filters, which Spark pushes down into the scans.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.frames import filter_by_values
from reelmart.operators.skew import with_group_size
from reelmart.plans import facts
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables


def film_in_stock(
    spark: SparkSession,
    source: Source,
    *,
    film_id: int | None = None,
    store_id: int | None = None
) -> DataFrame:
    """Return in-stock copies, with their count per film and store as `film_count`."""
    return _copies_with_film_count(
        open_tables(spark, source), "left_anti", film_id, store_id
    )


def film_not_in_stock(
    spark: SparkSession,
    source: Source,
    *,
    film_id: int | None = None,
    store_id: int | None = None
) -> DataFrame:
    """Return rented-out copies, with their count per film and store as `film_count`."""
    return _copies_with_film_count(
        open_tables(spark, source), "left_semi", film_id, store_id
    )


def inventory_in_stock(
    spark: SparkSession, source: Source, *, inventory_id: int | None = None
) -> DataFrame:
    """Return whether each copy is in stock. A copy that was never rented is in stock."""
    return _get_inventory_status(open_tables(spark, source), inventory_id).select(
        "inventory_id", "in_stock"
    )


def inventory_held_by_customer(
    spark: SparkSession, source: Source, *, inventory_id: int | None = None
) -> DataFrame:
    """Return each copy's current renter, if any, and its number of open rentals."""
    return _get_inventory_status(open_tables(spark, source), inventory_id).drop(
        "in_stock"
    )


def copy_status(copies_df: DataFrame, open_rentals_df: DataFrame) -> DataFrame:
    """Add `in_stock`, the current renter's `customer_id` and `open_rentals` to each copy.

    If a copy has several open rentals, the latest one determines the renter, with ties broken by
    the highest rental ID. A null rental date sorts as the earliest.
    """
    latest_rental = F.max(F.struct("rental_date", "rental_id", "customer_id"))
    current_renters_df = open_rentals_df.groupBy("inventory_id").agg(
        latest_rental["customer_id"].alias("customer_id"),
        F.count("*").alias("open_rentals"),
    )
    return copies_df.join(current_renters_df, "inventory_id", "left").select(
        *copies_df.columns,
        F.isnull("open_rentals").alias("in_stock"),
        "customer_id",
        F.zeroifnull("open_rentals").alias("open_rentals"),
    )


def _get_inventory_status(db: Tables, inventory_id: int | None) -> DataFrame:
    copies_df = filter_by_values(
        db.inventory.select("inventory_id"), inventory_id=inventory_id
    )
    return copy_status(copies_df, facts.open_rentals(db))


def _copies_with_film_count(
    db: Tables, join_type: str, film_id: int | None, store_id: int | None
) -> DataFrame:
    rented_out_df = facts.open_rentals(db).select("inventory_id").distinct()
    copies_df = filter_by_values(facts.copies(db), film_id=film_id, store_id=store_id)
    filtered_df = copies_df.join(rented_out_df, "inventory_id", join_type).select(
        "film_id", "store_id", "inventory_id"
    )
    return with_group_size(
        materialize(filtered_df), "film_count", ["film_id", "store_id"]
    )
