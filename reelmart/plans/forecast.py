"""Heuristic forecast of each customer's spend next month.

The baseline is the customer's rentals per active month times their average payment. The prediction
scales it by a multiplier that increases with the RFM scores; see `rfm` for the scoring direction.
"""

from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import bucketize, sum_columns
from reelmart.functions.dates import month_start
from reelmart.functions.money import from_cents, mean_amount, ratio, divide_rounded
from reelmart.operators.frames import union_all
from reelmart.plans import facts
from reelmart.plans.rfm import Scoring, tiled_customers, with_segment
from reelmart.policy import SNAPSHOT_DATE
from reelmart.sources.tables import Source, Tables, open_tables

# Forecast multiplier in percent: a base value plus a weighted sum of the RFM scores.
BASE_FORECAST_PERCENT = 80
PERCENT_PER_POINT = {"r_score": 8, "f_score": 6, "m_score": 6}

# Spend potential bands as (minimum predicted amount, label) pairs.
POTENTIAL_BANDS = ((45, "High Potential"), (30, "Medium Potential"))
LOWEST_POTENTIAL_BAND = "Low Potential"


def spend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    scoring: Scoring = "as_written",
    limit: int = 50,
) -> DataFrame:
    """Return the customers with the highest predicted spend next month."""
    return (
        forecast_customers(open_tables(spark, source), as_of, scoring)
        .orderBy(F.desc("predicted_cents"), "customer_id")
        .limit(limit)
        .select(
            "customer_id",
            "customer_name",
            "email",
            "store_id",
            "recency_days",
            "frequency",
            from_cents("cents").alias("monetary"),
            ratio("frequency", "active_months", 2).alias("avg_monthly_rentals"),
            "baseline_monthly_value",
            "predicted_next_month_value",
            "spend_potential",
        )
    )


def spend_forecast_all(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    scoring: Scoring = "as_written",
) -> DataFrame:
    """Return baseline and prediction per customer with a paid rental, highest prediction first."""
    return (
        forecast_customers(open_tables(spark, source), as_of, scoring)
        .select(
            "customer_id",
            "customer_name",
            "baseline_monthly_value",
            "predicted_next_month_value",
        )
        .orderBy(F.desc("predicted_next_month_value"), "customer_id")
    )


def spend_forecast_backtest(
    spark: SparkSession, source: Source, *, month: date = date(2006, 1, 1)
) -> DataFrame:
    """Forecast a past month from earlier transactions and compare it with actual revenue.

    Returns one row per scoring direction and spend potential band. The actual value is the sum of
    that month's payments for any of the customer's rentals.
    """
    db = open_tables(spark, source)
    start = month_start(month)
    end = month_start(month, 1)
    history_db = facts.filter_transactions_before(db, start)
    predictions = union_all(
        forecast_customers(history_db, start, scoring).select(
            F.lit(scoring).alias("scoring"),
            "customer_id",
            "spend_potential",
            "predicted_cents",
        )
        for scoring in get_args(Scoring)
    )
    holdout_db = db.replacing(payment=db.dated("payment", start=start, end=end))
    actuals = (
        facts.paid_rentals(holdout_db).groupBy("customer_id").agg(*sum_columns("cents"))
    )
    abs_error = F.abs(F.col("predicted_cents") - F.col("cents"))
    return (
        predictions.join(actuals, "customer_id", "left")
        .fillna(0, "cents")
        .groupBy("scoring", "spend_potential")
        .agg(
            F.count("*").alias("customers"),
            from_cents(F.sum("predicted_cents")).alias("predicted_total"),
            from_cents(F.sum("cents")).alias("actual_total"),
            mean_amount(F.sum(abs_error), F.count("*")).alias("mean_abs_error"),
        )
    )


def forecast_customers(db: Tables, as_of: date, scoring: Scoring) -> DataFrame:
    """Return scored and segmented customers with baseline, prediction and `spend_potential`."""
    return with_forecast(
        with_segment(tiled_customers(db, as_of, with_months=True), scoring)
    )


def with_forecast(scored_customers: DataFrame) -> DataFrame:
    """Add forecast columns to RFM-scored customers.

    The average payment is rounded to the nearest cent before use. The monthly rental rate is not
    rounded: each result is computed with a single division of integers.
    """
    lifetime_cents = F.col("frequency") * divide_rounded("cents", "payments")
    multiplier_pct = BASE_FORECAST_PERCENT + sum(
        F.col(score) * weight for score, weight in PERCENT_PER_POINT.items()
    )
    predicted_cents = divide_rounded(
        lifetime_cents * multiplier_pct, F.col("active_months") * 100
    )
    return (
        scored_customers.withColumn("predicted_cents", predicted_cents)
        .withColumns(
            {
                "baseline_monthly_value": mean_amount(lifetime_cents, "active_months"),
                "predicted_next_month_value": from_cents("predicted_cents"),
            }
        )
        .withColumn(
            "spend_potential",
            bucketize(
                "predicted_next_month_value", POTENTIAL_BANDS, LOWEST_POTENTIAL_BAND
            ),
        )
    )
