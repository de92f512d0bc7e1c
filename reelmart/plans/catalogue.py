"""Film catalogue reports: pricing, rental demand, inventory coverage and ROI."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import first_matching_label, sum_columns
from reelmart.functions.money import (
    from_cents,
    mean_amount,
    percent,
    divide_rounded,
    sum_cents,
    to_cents,
)
from reelmart.operators.frames import grand_total
from reelmart.plans import facts
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables


def film_price_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the film count and catalogue share per rental price, cheapest first."""
    films = open_tables(spark, source).film
    tiers = films.groupBy(F.col("rental_rate").alias("price")).agg(
        F.count("*").alias("total_films")
    )
    share = percent("total_films", grand_total(tiers, "total_films"))
    return tiers.withColumn("pct", share).orderBy("price")


def film_rating_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the film count, average price and average length per rating, including null."""
    avg_length = divide_rounded(F.sum("length"), F.count("length"))
    return (
        open_tables(spark, source)
        .film.groupBy("rating")
        .agg(
            F.count("*").alias("total_films"),
            mean_amount(sum_cents("rental_rate"), F.count("*")).alias(
                "avg_rental_price"
            ),
            avg_length.cast("int").alias("avg_length_mins"),
        )
        .orderBy(F.desc("total_films"), "rating")
    )


def most_rented_films(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the most rented films, one row per film and category with the film's total count."""
    return (
        _stocked_films(open_tables(spark, source))
        .where(F.col("times_rented") > 0)
        .select("film_id", "title", "category", "rating", "rental_rate", "times_rented")
        .orderBy(F.desc("times_rented"), "film_id", "category")
        .limit(limit)
    )


def least_rented_films(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return removal candidates: the stocked films with the fewest rentals, including zero."""
    return (
        _stocked_films(open_tables(spark, source))
        .select("film_id", "title", "category", "rental_rate", "times_rented")
        .orderBy("times_rented", "film_id", "category")
        .limit(limit)
    )


def film_rank_in_category(
    spark: SparkSession, source: Source, *, limit: int = 30
) -> DataFrame:
    """Rank films by rental count within each category and return the first `limit` rows overall.

    Rows are ordered by category name, then rank. Ranking after the limit is safe because every
    film that outranks a retained film is also retained.
    """
    category_window = Window.partitionBy("category").orderBy(F.desc("times_rented"))
    return (
        _stocked_films(open_tables(spark, source))
        .where(F.col("times_rented") > 0)
        .select("category", "film_id", "title", "times_rented")
        .orderBy("category", F.desc("times_rented"), "film_id")
        .limit(limit)
        .withColumn("rank_in_category", F.rank().over(category_window).cast("bigint"))
        .orderBy("category", "rank_in_category", "film_id")
    )


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category name, highest first.

    A film's full revenue is attributed to each of its categories, so the rows can sum to more than
    total revenue. `total_rentals` and the average use the payment count, so a rental with two
    payments counts twice.
    """
    db = open_tables(spark, source)
    return (
        facts.aggregate_sales_by(db, "film_id")
        .join(facts.catalogued_categories(db), "film_id")
        .groupBy("category")
        .agg(*sum_columns("payments", "cents"))
        .select(
            "category",
            F.col("payments").alias("total_rentals"),
            from_cents("cents").alias("total_revenue"),
            mean_amount("cents", "payments").alias("avg_revenue_per_rental"),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


def inventory_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the total, stocked and unstocked film counts."""
    db = open_tables(spark, source)
    stocked_ids = (
        db.inventory.select("film_id").distinct().withColumn("stocked", F.lit(True))
    )
    return db.film.join(stocked_ids, "film_id", "left").agg(
        F.count("*").alias("total_films"),
        F.count("stocked").alias("films_in_inventory"),
        F.count_if(F.isnull("stocked")).alias("films_not_stocked"),
    )


def unstocked_films(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unstocked films counted by `inventory_gap`, with a stocking recommendation.

    `expected_rentals` is the mean rental count of stocked films in the film's best-performing
    category. `advice` is `stock` if that is at least the mean of all stocked films, `drop` if it is
    lower, and `review` if the film has no category with stocked films. Both means are geometric,
    computed as `expm1(avg(log1p(x)))`, to limit the influence of outliers.
    """
    db = open_tables(spark, source)
    films = db.film.select("film_id", "title").join(
        facts.rentals_per_film(db), "film_id", "left"
    )
    films = materialize(films)
    geomean_rentals = F.expm1(F.avg(F.log1p("times_rented"))).cast("decimal(18,1)")
    film_categories = films.join(facts.category_names(db), "film_id", "left")
    category_means = film_categories.groupBy("category").agg(
        geomean_rentals.alias("expected_rentals")
    )
    should_stock = F.col("expected_rentals") >= films.agg(geomean_rentals).scalar()
    advice = first_matching_label(
        [(should_stock, "stock"), (~should_stock, "drop")], "review"
    )
    return (
        film_categories.where(F.isnull("times_rented"))
        .join(category_means, "category", "left")
        .groupBy("film_id", "title")
        .agg(F.max("expected_rentals").alias("expected_rentals"))
        .withColumn("advice", advice)
    )


def film_roi_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return each film's revenue, inventory cost and ROI to support stocking decisions."""
    db = open_tables(spark, source)
    film_activity = (
        facts.copy_activity(db)
        .groupBy("film_id")
        .agg(F.count("*").alias("copies"), *sum_columns("rentals", "cents"))
    )
    cost_cents = F.col("copies") * to_cents("replacement_cost")
    status = first_matching_label(
        [(F.col("copies") == 0, "unstocked"), (F.col("rentals") == 0, "never_rented")],
        "rented",
    )
    return (
        db.film.join(film_activity, "film_id", "left")
        .fillna(0, ["copies", "rentals", "cents"])
        .select(
            "film_id",
            "title",
            "copies",
            "rentals",
            from_cents("cents").alias("revenue"),
            from_cents(cost_cents).alias("stock_cost"),
            percent(F.col("cents") - cost_cents, cost_cents).alias("roi_pct"),
            status.alias("status"),
        )
    )


def _stocked_films(db: Tables) -> DataFrame:
    """Return one row per stocked film and category name, with the film's `times_rented`."""
    films = db.film.select("film_id", "title", "rating", "rental_rate")
    film_rentals = facts.rentals_per_film(db).join(films, "film_id")
    # Deduplicate after the join to reuse its partitioning by film_id.
    return film_rentals.join(
        db.film_category.select("film_id", "category"), "film_id"
    ).distinct()
