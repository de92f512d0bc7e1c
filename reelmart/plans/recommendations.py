"""Film recommendations based on popularity within each customer's favourite category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import sum_columns
from reelmart.operators.top_k import top_k_unseen_items, top_k_per_group
from reelmart.operators.windows import with_row_number
from reelmart.plans import facts
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, open_tables


def genre_recommendations(
    spark: SparkSession, source: Source, *, limit: int = 3
) -> DataFrame:
    """Return the top films in each customer's favourite category that they have not yet rented.

    Films are ranked by rental count. The favourite category is the one the customer rented most,
    with ties broken by name. Rentals with an unknown customer, copy or film are excluded.
    """
    db = open_tables(spark, source)
    rental_counts = materialize(
        db.rental.join(facts.inventory_with_film(db), "inventory_id")
        .groupBy("customer_id", "film_id")
        .agg(F.count("*").alias("rentals"))
        .join(db.renter, "customer_id", "left_semi")
    )
    popularity = (
        rental_counts.groupBy("film_id")
        .agg(F.sum("rentals").alias("times_rented"))
        .join(facts.category_names(db), "film_id")
    )
    ranked_films = materialize(
        with_row_number(
            popularity, "place", [F.desc("times_rented"), "film_id"], ["category"]
        )
    )
    category_counts = (
        rental_counts.join(ranked_films, "film_id")
        .groupBy("customer_id", "category")
        .agg(*sum_columns("rentals"), F.count("*").alias("seen_count"))
    )
    favourites = top_k_per_group(
        category_counts, ["customer_id"], [F.desc("rentals"), "category"], 1
    )
    customers = materialize(favourites.select("customer_id", "category", "seen_count"))
    return top_k_unseen_items(
        ranked_films,
        customers,
        rental_counts,
        reader="customer_id",
        chart="category",
        item="film_id",
        k=limit,
    ).select("customer_id", "position", "category", "film_id", "times_rented")
