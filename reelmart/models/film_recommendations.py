"""Personalized film recommendations based on rental history by customer and store.

Each customer is linked to three popularity rankings (charts): one for their most-used store, one
for the whole chain, and one for their taste cluster. Rental history determines each film's share
of a chart, the taste clusters, and each customer's store and chain weights. A film's score is its
maximum weighted share. The top films are therefore among the top unseen films of the three charts,
which gives an exact top-k without a cross join of customers and films.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.columns import sum_columns
from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.operators.skew import build_hot_key_predicate, salt_join_inputs
from reelmart.operators.top_k import top_k_unseen_items, top_k_per_group
from reelmart.operators.windows import aggregate_over_preceding, with_row_number
from reelmart.plans import facts
from reelmart.session import map_concurrently
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, open_tables

GLOBAL_CHART = "chain"

NUM_TASTE_CLUSTERS = 16
TASTE_WEIGHT = 0.6
# Films are hashed into this many buckets, so the vector size is independent of the catalogue.
TASTE_VECTOR_SIZE = 8192


def film_recommendation_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoff: date = date(2005, 12, 1),
    limit: int = 10,
    taste_groups: int = NUM_TASTE_CLUSTERS,
) -> DataFrame:
    """Recommend the top unseen films for each customer who rented before the cutoff.

    Publishes `recommendations`, the model as `charts` and `chart_weights`, and `quality`, which
    compares the number of recommended films that customers later rented with a random baseline.
    """
    db = open_tables(spark, source)
    pre_cutoff_store = F.when(
        F.col("rental_date") < timestamp_ntz_literal(cutoff), F.col("store_id")
    )
    # Deduplicate by customer and film so that a shared account cannot dominate the charts.
    # `store_id` is null for films that the customer first rented on or after the cutoff.
    interactions_df = materialize(
        db.rental.join(facts.inventory_with_film(db), "inventory_id")
        .groupBy("customer_id", "film_id")
        .agg(F.min(pre_cutoff_store).alias("store_id"))
        .join(db.renter, "customer_id", "left_semi")
    )
    history = interactions_df.where(F.col("store_id").isNotNull())
    tastes = _cluster_by_taste(history, taste_groups)
    draft = OutputFolder(spark, output).draft()
    builders = {
        "charts": _build_popularity_charts,
        "chart_weights": _compute_chart_weights,
    }
    charts_df, weights_df = map_concurrently(
        spark, lambda name: draft.put(name, builders[name](history, tastes)), builders
    )
    recommendations_df = draft.put(
        "recommendations", _recommend(charts_df, weights_df, history, limit)
    )
    draft.put(
        "quality",
        _evaluate_recommendations(
            recommendations_df, interactions_df, charts_df, limit
        ),
    )
    return draft.publish(cutoff=cutoff.isoformat())["recommendations"]


def _store_chart_name() -> Column:
    return F.concat(F.lit("store "), F.col("store_id").cast("string"))


def _cluster_by_taste(history: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each customer in `history` a `taste_chart`, using k-means with cosine distance."""
    vectors_df = materialize(_build_taste_vectors(history))
    if vectors_df.isEmpty():
        return vectors_df.select("customer_id", F.lit("").alias("taste_chart"))
    model = KMeans(k=num_clusters, maxIter=8, distanceMeasure="cosine", seed=0).fit(
        vectors_df
    )
    chart_name = F.concat(F.lit("taste "), F.col("prediction").cast("string")).alias(
        "taste_chart"
    )
    return materialize(model.transform(vectors_df).select("customer_id", chart_name))


def _build_taste_vectors(history: DataFrame) -> DataFrame:
    """Build each customer's `features`: a sparse vector of film counts per hash bucket."""
    bucket = F.pmod(F.hash("film_id"), F.lit(TASTE_VECTOR_SIZE)).alias("slot")
    # Aggregating first caps the collected list at the number of buckets, even for shared accounts.
    profiles_df = (
        history.groupBy("customer_id", bucket)
        .agg(F.count("*").cast("double").alias("choices"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "choices"))).alias("slots"))
    )
    sparse_vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(TASTE_VECTOR_SIZE).alias("size"),
        F.col("slots.slot").alias("indices"),
        F.col("slots.choices").alias("values"),
    )
    # Spark has no built-in function to create a sparse vector; a JSON round trip stays in the JVM.
    serialized = F.to_json(F.struct(sparse_vector.alias("features")))
    parsed = F.from_json(serialized, StructType().add("features", VectorUDT()))
    return profiles_df.select("customer_id", parsed["features"].alias("features"))


def _build_popularity_charts(history: DataFrame, tastes: DataFrame) -> DataFrame:
    """Return each film's rank (`place`) and `share` of interactions within each chart."""
    chart_names = F.array_compact(
        F.array(F.lit(GLOBAL_CHART), _store_chart_name(), "taste_chart")
    )
    counts_df = materialize(
        history.join(tastes, "customer_id", "left")
        .withColumn("chart", F.explode(chart_names))
        .groupBy("chart", "film_id")
        .agg(F.count("*").alias("choices"))
    )
    # Rows are numbered globally; the window that computes the offsets has only one row per chart.
    totals_df = (
        counts_df.groupBy("chart")
        .agg(F.sum("choices").alias("all_choices"), F.count("*").alias("films"))
        .withColumn(
            "start",
            F.zeroifnull(aggregate_over_preceding(F.sum("films"), ["chart"], [])),
        )
    )
    ranked_df = with_row_number(
        counts_df, "number", ["chart", F.desc("choices"), "film_id"]
    )
    is_hot_key = build_hot_key_predicate(counts_df, ["chart"])
    ranked_df, totals_df, join_key = salt_join_inputs(
        ranked_df, materialize(totals_df), ["chart"], "film_id", is_hot_key
    )
    return (
        ranked_df.join(totals_df, join_key)
        .withColumn("place", F.col("number") - F.col("start"))
        .withColumn("share", F.col("choices") / F.col("all_choices"))
        .select("chart", "film_id", "place", "share")
    )


def _compute_chart_weights(history: DataFrame, tastes: DataFrame) -> DataFrame:
    """Return each customer's `weight` for their store, chain and taste charts."""
    top_store = F.max(F.struct("choices", "store_id"))
    customers_df = (
        history.groupBy("customer_id", "store_id")
        .agg(F.count("*").alias("choices"))
        .groupBy("customer_id")
        .agg(top_store.alias("usual"), F.sum("choices").alias("seen_count"))
        .select("customer_id", "seen_count", "usual.*")
    )
    # Smooth with one pseudo-count so that a short history cannot give the chain chart zero weight.
    store_weight = F.col("choices") / (F.col("seen_count") + 1)
    base_weights = F.create_map(
        _store_chart_name(), store_weight, F.lit(GLOBAL_CHART), 1 - store_weight
    )
    all_weights = F.map_concat(
        base_weights, F.create_map("taste_chart", F.lit(TASTE_WEIGHT))
    )
    chart_weights = F.explode(
        F.when(F.isnull("taste_chart"), base_weights).otherwise(all_weights)
    )
    return customers_df.join(tastes, "customer_id", "left").select(
        "customer_id", "seen_count", chart_weights.alias("chart", "weight")
    )


def _recommend(
    charts_df: DataFrame, weights_df: DataFrame, history: DataFrame, limit: int
) -> DataFrame:
    candidates_df = top_k_unseen_items(
        charts_df,
        weights_df,
        history,
        reader="customer_id",
        chart="chart",
        item="film_id",
        k=limit,
    )
    # A customer has at most 3 * `limit` candidates, so the aggregation and top-k share one shuffle.
    scores_df = (
        candidates_df.repartition("customer_id")
        .groupBy("customer_id", "film_id")
        .agg(F.max(F.col("weight") * F.col("share")).alias("score"))
    )
    top_k_df = top_k_per_group(
        scores_df, ["customer_id"], [F.desc("score"), "film_id"], limit
    )
    return top_k_df.select("customer_id", "position", "film_id", "score")


def _evaluate_recommendations(
    recommendations_df: DataFrame,
    interactions_df: DataFrame,
    charts_df: DataFrame,
    limit: int,
) -> DataFrame:
    """Return one row with `customers`, `hits` and the random baseline `hits_by_chance`."""
    is_holdout = F.isnull("store_id")
    global_chart_df = charts_df.where(F.col("chart") == GLOBAL_CHART)
    num_candidates = global_chart_df.agg(F.count("*")).scalar() - F.col("seen")
    hits_df = recommendations_df.join(
        interactions_df.where(is_holdout), ["customer_id", "film_id"], "left_semi"
    )
    random_hit_rate = F.least(F.lit(1.0), F.try_divide(F.lit(limit), num_candidates))
    return (
        interactions_df.join(global_chart_df, "film_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count_if(~is_holdout).alias("seen"), F.count_if(is_holdout).alias("new"))
        .where(F.col("seen") > 0)
        .withColumn("hits_by_chance", F.col("new") * random_hit_rate)
        .agg(F.count("*").alias("customers"), *sum_columns("hits_by_chance"))
        .withColumn("hits", hits_df.agg(F.count("*")).scalar())
    )
