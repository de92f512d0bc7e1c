"""Predict each customer's spend next month; the ML counterpart of the rule-based forecast."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import truncate_to_day, truncate_to_month, month_start
from reelmart.functions.money import from_cents, to_cents
from reelmart.models.linear import fit_probability, fit_value
from reelmart.models.quality import compute_ranking_metrics
from reelmart.session import map_concurrently
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

# Exponential decay time constant: a payment's weight falls to 1/e after this many days.
DECAY_DAYS = 45

# Cap the exponent so that predictions stay finite for any weights.
MAX_LOG_SPEND = 40.0

FEATURES = [
    "idle",
    "tenure",
    "payments",
    "daily_spend",
    "faded_payments",
    "faded_spend",
]


def next_month_spend_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    month: date = date(2006, 1, 1)
) -> DataFrame:
    """Return `predicted_spend` and `actual_spend` in `month` for customers with earlier payments.

    This is a two-part (hurdle) model: the probability of any spend times the conditional amount.
    Both parts are trained on all earlier months. Publishes `scores`, the weights of both parts, and
    `quality`, which compares the error with a baseline that predicts the previous month's mean.
    """
    target_month = month_start(month)
    examples_df = materialize(_build_examples(open_tables(spark, source), target_month))
    train_df = examples_df.where(F.col("month") < target_month)
    has_spend = F.col("actual_spend") > 0
    fit_tasks = [
        lambda: fit_probability(train_df, FEATURES, has_spend),
        lambda: fit_value(train_df.where(has_spend), FEATURES, F.log("actual_spend")),
    ]
    classifier, regressor = map_concurrently(spark, lambda fit: fit(), fit_tasks)
    predicted = classifier.probability() * F.exp(
        F.least(regressor.score(), F.lit(MAX_LOG_SPEND))
    )
    scored_df = examples_df.where(F.col("month") == target_month).withColumn(
        "predicted_spend", predicted
    )
    tables = {
        "scores": scored_df.select("customer_id", "predicted_spend", "actual_spend"),
        "chance_weights": classifier.to_table(spark),
        "amount_weights": regressor.to_table(spark),
        "quality": _evaluate_predictions(scored_df),
    }
    return OutputFolder(spark, output).publish(tables, month=target_month.isoformat())[
        "scores"
    ]


def _build_examples(db: Tables, target_month: date) -> DataFrame:
    """Build features and labels per customer and month, from their second month to the target."""
    month = F.col("month")
    prior_months = F.col("earlier")

    def array_sum(entries: Column, get_value: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            entries, F.lit(0.0), lambda acc, entry: acc + get_value(entry)
        )

    def decayed_sum(name: str) -> Column:
        return array_sum(
            prior_months,
            lambda entry: entry[name] * _decay_factor(entry["month"], month),
        )

    def get_spend(spend_month: Column) -> Column:
        month_entry = F.get(
            F.filter("history", lambda entry: entry["month"] == spend_month), 0
        )
        return from_cents(F.zeroifnull(month_entry["cents"]))

    start_month = F.add_months(F.array_min("history.month"), 1)
    months = F.sequence(start_month, F.lit(target_month), F.expr("INTERVAL 1 MONTH"))
    tenure = F.datediff(month, F.array_min(prior_months["first_day"]))
    features = {
        "idle": F.datediff(month, F.array_max(prior_months["last_day"])),
        "tenure": tenure,
        "payments": array_sum(prior_months, lambda entry: entry["payments"]),
        "daily_spend": array_sum(prior_months, lambda entry: entry["cents"])
        / (tenure + DECAY_DAYS),
        "faded_payments": decayed_sum("faded_payments"),
        "faded_spend": decayed_sum("faded_spend"),
    }
    return (
        _monthly_histories(db, target_month)
        .where(start_month <= target_month)
        .withColumn("month", F.explode(months))
        .withColumn(
            "earlier", F.filter("history", lambda entry: entry["month"] < month)
        )
        .select(
            "customer_id",
            "month",
            *(
                F.log1p(F.greatest(features[name], F.lit(0))).alias(name)
                for name in FEATURES
            ),
            get_spend(F.add_months(month, -1)).alias("previous_spend"),
            get_spend(month).alias("actual_spend"),
        )
    )


def _monthly_histories(db: Tables, target_month: date) -> DataFrame:
    """Return each known customer's `history` of monthly payment totals, decayed to month start."""
    day = truncate_to_day("payment_date")
    cents = to_cents("amount")
    decay = _decay_factor(day, truncate_to_month("payment_date"))
    monthly_df = (
        db.dated("payment", end=month_start(target_month, 1))
        .groupBy("customer_id", truncate_to_month("payment_date").alias("month"))
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("payments"),
            F.sum(cents).alias("cents"),
            F.sum(decay).alias("faded_payments"),
            F.sum(decay * cents / 100).alias("faded_spend"),
        )
    )
    history = F.sort_array(F.collect_list(F.struct(*monthly_df.columns[1:]))).alias(
        "history"
    )
    return (
        monthly_df.groupBy("customer_id")
        .agg(history)
        .join(db.renter, "customer_id", "left_semi")
    )


def _decay_factor(start: Column, end: Column) -> Column:
    return F.exp(-F.datediff(end, start) / DECAY_DAYS)


def _evaluate_predictions(scored_df: DataFrame) -> DataFrame:
    predicted = F.col("predicted_spend")
    actual = F.col("actual_spend").cast("double")
    baseline = scored_df.agg(F.avg(F.col("previous_spend").cast("double"))).scalar()
    return compute_ranking_metrics(scored_df, predicted, actual > 0).withColumns(
        {
            "mean_abs_error": scored_df.agg(F.avg(F.abs(predicted - actual))).scalar(),
            "baseline_error": scored_df.agg(F.avg(F.abs(baseline - actual))).scalar(),
        }
    )
