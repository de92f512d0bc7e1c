"""Model evaluation metrics for holdout data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.windows import with_preceding_sum


def compute_ranking_metrics(
    scored_df: DataFrame, score: Column, label: Column
) -> DataFrame:
    """Return one row with the `examples` and `positives` counts and the exact ROC `auc`.

    `auc` is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. It is null unless both classes occur.
    """
    counts_df = scored_df.groupBy(score.alias("step")).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    counts_df = with_preceding_sum(counts_df, "lower_negatives", "negatives", ["step"])
    negatives_outranked = F.col("lower_negatives") + F.col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return counts_df.withColumn("wins", F.col("positives") * negatives_outranked).agg(
        F.zeroifnull(F.sum("positives") + F.sum("negatives")).alias("examples"),
        F.zeroifnull(F.sum("positives")).alias("positives"),
        F.try_divide(F.sum("wins"), num_pairs).alias("auc"),
    )
