"""Predict at checkout whether a rental will be returned late."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.models.linear import LinearModel, fit_probability
from reelmart.models.quality import compute_ranking_metrics
from reelmart.plans import facts
from reelmart.sources.publishing import Output, OutputFolder, Version
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

# Smooth with ten pseudo-counts per customer so that a few returns cannot produce extreme odds.
PRIOR_RETURN_COUNTS = {"late_returns": 2.5, "punctual_returns": 7.5}


def late_return_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoff: date = date(2005, 12, 1)
) -> DataFrame:
    """Return `late_risk` and the `late` label for returned rentals made on or after the cutoff.

    The features are the allowed rental duration and the customer's return history. Training uses
    only rentals checked out and returned before the cutoff. Publishes `scores` and `quality`, and
    the model as `weights` and `customer_records`, which `score_checkouts` applies to new rentals.
    """
    returns_df = _return_outcomes(open_tables(spark, source))
    is_before_cutoff = F.col("rental_date") < timestamp_ntz_literal(cutoff)
    outcomes_df = materialize(
        returns_df.where(
            is_before_cutoff & (F.col("return_date") < timestamp_ntz_literal(cutoff))
        )
        .groupBy("customer_id", "rental_duration", "late")
        .agg(F.count("*").alias("weight"))
    )
    draft = OutputFolder(spark, output).draft()
    return_counts_df = draft.put(
        "customer_records", _customer_return_counts(outcomes_df)
    )
    train_df = materialize(_build_training_examples(outcomes_df, return_counts_df))
    model = fit_probability(train_df, list(_feature_columns()), F.col("late"))
    scored_df = _with_late_risk(
        returns_df.where(~is_before_cutoff), model, return_counts_df
    )
    scores_df = draft.put("scores", scored_df.select("rental_id", "late_risk", "late"))
    metrics_df = compute_ranking_metrics(scores_df, F.col("late_risk"), F.col("late"))
    draft.put_all({"weights": model.to_table(spark), "quality": metrics_df})
    return draft.publish(cutoff=cutoff.isoformat())["scores"]


def score_checkouts(checkouts_df: DataFrame, model_version: Version) -> DataFrame:
    """Add `late_risk` to a table or stream with `customer_id` and the film's `rental_duration`."""
    model = LinearModel.from_table(model_version["weights"])
    return _with_late_risk(checkouts_df, model, model_version["customer_records"])


def _return_outcomes(db: Tables) -> DataFrame:
    return (
        db.rental.where(F.col("return_date").isNotNull())
        .withColumn("days_kept", facts.days_kept())
        .join(facts.inventory_with_film(db, "rental_duration"), "inventory_id")
        .withColumn("late", F.col("days_kept") > F.col("rental_duration"))
    )


def _customer_return_counts(outcomes_df: DataFrame) -> DataFrame:
    late_flag = F.col("late").cast("int")
    return outcomes_df.groupBy("customer_id").agg(
        F.sum(F.col("weight") * late_flag).alias("late_returns"),
        F.sum(F.col("weight") * (1 - late_flag)).alias("punctual_returns"),
    )


def _build_training_examples(
    outcomes_df: DataFrame, return_counts_df: DataFrame
) -> DataFrame:
    """Aggregate identical examples into weighted rows, keeping the training set small at scale.

    Customer counts are leave-one-out to avoid label leakage: the outcome is unknown at checkout.
    """
    late_flag = F.col("late").cast("int")
    return (
        outcomes_df.join(return_counts_df, "customer_id")
        .groupBy(
            "rental_duration",
            "late",
            (F.col("late_returns") - late_flag).alias("late_returns"),
            (F.col("punctual_returns") - (1 - late_flag)).alias("punctual_returns"),
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumns(_feature_columns())
    )


def _feature_columns() -> dict[str, Column]:
    late, punctual = (
        F.zeroifnull(name) + prior for name, prior in PRIOR_RETURN_COUNTS.items()
    )
    return {
        "days_allowed": F.log1p(F.greatest("rental_duration", F.lit(0))),
        "late_odds": F.log(late / punctual),
    }


def _with_late_risk(
    checkouts_df: DataFrame, model: LinearModel, return_counts_df: DataFrame
) -> DataFrame:
    return (
        checkouts_df.join(return_counts_df, "customer_id", "left")
        .withColumns(_feature_columns())
        .select(*checkouts_df.columns, model.probability().alias("late_risk"))
    )
