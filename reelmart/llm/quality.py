"""Filter documents by quality using two fixed rules and an isolation forest on text statistics."""

from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.documents import document_key, add_document_key
from reelmart.llm.isolation import IsolationForest
from reelmart.llm.text_statistics import TextStatistics, text_statistics
from reelmart.llm.workers import apply_text_udf
from reelmart.llm.workspace import keeps_only_result
from reelmart.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_TRAINING_ROWS = 20_000
# Smooth ratios as if each text had this much extra plain prose, to reduce noise on short texts.
PRIOR_WORDS, PRIOR_CHARS = 20, 120
# Ratios that differ by less than this are nearly indistinguishable to the forest.
RATIO_RESOLUTION = 0.01
SCORE_DECIMALS = 4

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in TextStatistics._fields)


@keeps_only_result
def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    cost_of_losing_good: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `document` key, `TextStatistics`, `base_failed`, `anomaly_score` and `kept`.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or if
    over 20% of its words are in repeated windows. Other texts are kept unless their anomaly score
    exceeds the threshold.

    `labels` maps a subset of `doc_id`s to a `quality` of 1 (good) or 0 (bad). Nulls are ignored and
    conflicting labels resolve to 0. The forest is trained on a seeded sample of at most
    `max_training_rows` good documents. The threshold minimizes misclassification cost over the
    labelled documents: keeping a bad one costs 1 and dropping a good one costs
    `cost_of_losing_good`. Scores are null with fewer than two good documents, and nothing exceeds
    the threshold if there are no bad ones.
    """
    statistics = apply_text_udf(
        docs.sparkSession, text_statistics, _STATISTICS_SCHEMA, F.col("text")
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    stats_df = docs.select(
        document_key().alias("document"), statistics.alias("statistics")
    )
    stats_df = materialize(
        stats_df.select("document", "statistics.*").withColumn(
            "base_failed", base_failed
        )
    )
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good")).dropna()
    )
    passing_df = stats_df.where(~F.col("base_failed")).withColumn(
        "doc_id", F.col("document.doc_id")
    )
    labelled_df = materialize(passing_df.join(doc_labels_df, "doc_id"))

    score = _fit_anomaly_score(labelled_df.where("is_good"), max_training_rows, seed)
    threshold = _calibrate_threshold(labelled_df, score, cost_of_losing_good)
    is_anomalous = F.coalesce(F.col("anomaly_score") > threshold, F.lit(False))
    scored_df = stats_df.withColumn("anomaly_score", score)
    return scored_df.withColumn("kept", ~F.col("base_failed") & ~is_anomalous)


def filter_by_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that pass `judge_quality` with `options`, preserving all columns."""
    rejected_df = (
        judge_quality(docs, labels, **options).where(~F.col("kept")).select("document")
    )
    return (
        add_document_key(docs)
        .join(rejected_df, "document", "left_anti")
        .select("row.*")
    )


def _ratio_features() -> list[Column]:
    """Return the statistics normalized by text size, so short and long texts are comparable."""
    smoothed_chars = F.col("word_chars") + PRIOR_CHARS
    smoothed_words = F.col("n_words") + PRIOR_WORDS
    per_char_columns = "n_symbols", "n_capitals", "n_punctuation", "n_exclamations"
    per_word_columns = "n_lines", "n_dup_lines", "n_repeat_words"
    return [
        smoothed_words / smoothed_chars,
        *(F.col(name) / smoothed_chars for name in per_char_columns),
        *(F.col(name) / smoothed_words for name in per_word_columns),
    ]


def _fit_anomaly_score(good_df: DataFrame, max_rows: int, seed: int) -> Column:
    sample_df = (
        good_df.orderBy(F.xxhash64(F.lit(seed), "document"))
        .select(*_ratio_features())
        .limit(max_rows)
    )
    feature_matrix = np.array(sample_df.collect())
    if len(feature_matrix) < 2:
        return F.lit(None).cast("double")
    forest = IsolationForest.fit(feature_matrix, RATIO_RESOLUTION, seed=seed)

    @F.arrow_udf("double")
    def anomaly_score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(features.flatten().to_numpy().reshape(len(features), -1))
        )

    return F.round(anomaly_score(F.array(*_ratio_features())), SCORE_DECIMALS)


def _calibrate_threshold(
    labelled_df: DataFrame, score: Column, cost_of_losing_good: float
) -> float:
    """Return the midpoint between the lowest-cost cutoff score and the next higher score.

    Scores are between 0 and 1 and rounded to four decimals, which bounds the number of rows
    collected to the driver.
    """
    gain = F.sum(F.when(F.col("is_good"), cost_of_losing_good).otherwise(-1.0))
    gain_rows = (
        labelled_df.select(score.alias("score"), "is_good")
        .groupBy("score")
        .agg(gain)
        .collect()
    )
    score_gains = sorted(tuple(row) for row in gain_rows if row.score is not None)
    scores = [0.0, *(value for value, _ in score_gains), inf]
    cumulative_gain = np.cumsum([0, *(amount for _, amount in score_gains)])
    cutoff_index = np.flatnonzero(cumulative_gain == cumulative_gain.max())[-1]
    return (scores[cutoff_index] + scores[cutoff_index + 1]) / 2
