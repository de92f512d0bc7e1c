"""Customer segmentation by k-means on recency, frequency and spend (RFM), not by fixed rules."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import from_cents, mean_amount
from reelmart.plans.rfm import materialize_rfm_measures
from reelmart.policy import SNAPSHOT_DATE
from reelmart.session import map_concurrently
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, open_tables

# k-means converges to a local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)

# Cell width in standard deviations. Customers in the same cell are fitted as one weighted point,
# so the input that k-means iterates over barely grows with the number of customers.
GRID_CELL_WIDTH = 0.05

FEATURE_COLUMNS = ["scaled_recency", "scaled_frequency", "scaled_monetary"]


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = SNAPSHOT_DATE,
    groups: int = 6,
) -> DataFrame:
    """Return each customer's RFM measures and `cluster`, numbered by descending mean spend.

    Runs k-means on recency, log frequency and log spend, each standardized to mean 0 and
    variance 1. Publishes `customers`, and `centres` with each cluster's centroid and size.
    """
    features_df = _scale_features(
        materialize_rfm_measures(open_tables(spark, source), as_of)
    )
    clustered_df = _renumber_clusters_by_spend(_assign_clusters(features_df, groups))
    tables = {
        "customers": clustered_df.select(
            "customer_id",
            "recency_days",
            "frequency",
            from_cents("cents").alias("monetary"),
            "cluster",
        ),
        "centres": clustered_df.groupBy("cluster").agg(
            F.count("*").alias("customers"),
            *(
                F.avg(name).alias(name)
                for name in (*FEATURE_COLUMNS, "recency_days", "frequency")
            ),
            mean_amount(F.sum("cents"), F.count("*")).alias("monetary"),
        ),
    }
    return OutputFolder(spark, output).publish(tables, as_of=as_of.isoformat())[
        "customers"
    ]


def _scale_features(rfm_df: DataFrame) -> DataFrame:
    spend = F.greatest("cents", F.lit(0)) / 100
    raw_cols = (
        F.col("recency_days").cast("double"),
        F.log1p("frequency"),
        F.log1p(spend),
    )
    moments = rfm_df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in raw_cols)
    ).first()

    def standardize(col: Column, mean: float | None, stddev: float | None) -> Column:
        return (col - mean) / stddev if stddev else F.lit(0.0)

    return rfm_df.withColumns(
        {
            name: standardize(col, *stats)
            for name, col, stats in zip(FEATURE_COLUMNS, raw_cols, moments)
        }
    )


def _assign_clusters(features_df: DataFrame, num_clusters: int) -> DataFrame:
    """Fit k-means on the non-empty grid cells and assign each customer to the nearest centroid."""
    cells_df = materialize(
        features_df.groupBy(
            *(F.floor(F.col(name) / GRID_CELL_WIDTH) for name in FEATURE_COLUMNS)
        )
        .agg(
            *(F.avg(name).alias(name) for name in FEATURE_COLUMNS),
            F.count("*").alias("customers"),
        )
        .select(*FEATURE_COLUMNS, "customers")
    )
    if cells_df.isEmpty():
        return features_df.withColumn("group", F.lit(0))
    assemble = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform
    train_df = assemble(cells_df)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        tol=0.01,
        solver="row",
        weightCol="customers",
        predictionCol="group",
    )
    estimators = [kmeans.copy({kmeans.seed: seed}) for seed in SEEDS]
    models = map_concurrently(
        features_df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        assemble(features_df)
    )


def _renumber_clusters_by_spend(clustered_df: DataFrame) -> DataFrame:
    mean_spend = clustered_df.groupBy("group").agg(F.avg("cents")).collect()
    ranked_ids = [
        cluster_id
        for cluster_id, _ in sorted(mean_spend, key=lambda row: (-row[1], row[0]))
    ]
    rank = F.array_position(F.lit(ranked_ids).cast("array<int>"), F.col("group"))
    return clustered_df.withColumn("cluster", rank.cast("int"))
