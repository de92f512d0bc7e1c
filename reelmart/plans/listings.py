"""Directory and listing reports, exposed as SQL views in an installed database.

The cast and filmography listings concatenate each group into a single string, so a film's cast or
an actor's titles must fit in one row. Only the names are collected in these aggregations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import from_cents
from reelmart.functions.text import capitalize_first, full_name, concat_sorted
from reelmart.operators.skew import left_join_nullable_key
from reelmart.plans import facts
from reelmart.plans.catalogue import category_revenue
from reelmart.plans.revenue import store_sales
from reelmart.sources.tables import Source, Tables, open_tables


def customer_list(spark: SparkSession, source: Source) -> DataFrame:
    """List customers with a matching address. `notes` is `active` or empty; `sid` is the store."""
    db = open_tables(spark, source)
    notes = F.when(F.col("active"), "active").otherwise("")
    return _build_contact_list(db, db.renter, "customer_id", notes.alias("notes"))


def staff_list(spark: SparkSession, source: Source) -> DataFrame:
    """List employees with a matching address. `sid` is the store that employs them."""
    db = open_tables(spark, source)
    return _build_contact_list(db, db.staff, "staff_id")


def film_list(spark: SparkSession, source: Source) -> DataFrame:
    """List each film once per category with its sorted cast, excluding films missing either."""
    return _build_film_list(open_tables(spark, source), full_name())


def nicer_but_slower_film_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return `film_list` with only the first letter of each first and last name in uppercase."""
    actor_name = full_name(
        capitalize_first("first_name"), capitalize_first("last_name")
    )
    return _build_film_list(open_tables(spark, source), actor_name)


def sales_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's inventory revenue, location and manager, ordered by country and city."""
    db = open_tables(spark, source)
    managers = db.staff.select(
        F.col("staff_id").alias("manager_staff_id"), full_name().alias("manager")
    )
    return (
        store_sales(db)
        .join(managers, "manager_staff_id")
        .orderBy("country", "city", "store_id")
        .select(
            "store_id",
            F.concat("city", F.lit(","), "country").alias("store"),
            "manager",
            from_cents("cents").alias("total_sales"),
        )
    )


def sales_by_film_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per category, highest first. A film counts in full in each of its categories."""
    revenue = category_revenue(spark, source)
    return revenue.select("category", F.col("total_revenue").alias("total_sales"))


def actor_info(spark: SparkSession, source: Source) -> DataFrame:
    """Return each actor's filmography, e.g. `Spy: A, B; Western: C`; null if none is categorised."""
    db = open_tables(spark, source)
    actor_columns = ["actor_id", "first_name", "last_name"]
    titles = db.film_category.join(db.film, "film_id").select(
        "film_id", "category_id", "category", "title"
    )
    # Sort by category first: sorting by the formatted text would put `Spy Farce` before `Spy`.
    entry = F.struct(
        "category", F.concat("category", F.lit(": "), "titles").alias("text")
    )
    entries = F.sort_array(F.collect_set(F.when(F.col("category").isNotNull(), entry)))
    return (
        left_join_nullable_key(db.film_actor, titles, "film_id")
        .groupBy(*actor_columns, "category_id", "category")
        .agg(concat_sorted("title").alias("titles"))
        .groupBy(*actor_columns)
        .agg(
            F.nullif(F.array_join(entries["text"], "; "), F.lit("")).alias("film_info")
        )
    )


def _build_contact_list(
    db: Tables, contacts: DataFrame, id_column: str, *extra_columns: Column
) -> DataFrame:
    return contacts.join(db.address, "address_id").select(
        F.col(id_column).alias("id"),
        full_name().alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        *extra_columns,
        F.col("store_id").alias("sid"),
    )


def _build_film_list(db: Tables, actor_name: Column) -> DataFrame:
    actors_per_film = (
        db.film_actor.select("film_id", actor_name.alias("name"))
        .groupBy("film_id")
        .agg(concat_sorted("name").alias("actors"))
    )
    return (
        actors_per_film.join(db.film, "film_id")
        .join(facts.category_names(db), "film_id")
        .select(
            F.col("film_id").alias("fid"),
            "title",
            "description",
            "category",
            F.col("rental_rate").alias("price"),
            "length",
            "rating",
            "actors",
        )
    )
