"""Churn prediction for recently active customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import days_between
from reelmart.models.linear import fit_probability
from reelmart.models.quality import compute_ranking_metrics
from reelmart.policy import SNAPSHOT_DATE
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

# A customer is active if they rented in the RECENT_DAYS before the cutoff, and has churned if they
# have no rental in the CHURN_DAYS starting at the cutoff.
RECENT_DAYS = 180
CHURN_DAYS = 90

FEATURES = [
    "idle",
    "idle_share",
    "tenure",
    "rentals",
    "last_30",
    "last_90",
    "missed_rentals",
]


def churn_risk_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoff: date = SNAPSHOT_DATE - timedelta(CHURN_DAYS),
) -> DataFrame:
    """Return each active customer's `churn_risk` at the cutoff and their actual `churned` label.

    The model is trained on examples from one churn period earlier, so all training labels are
    known by the cutoff. Publishes `scores`, `weights` and `quality`.
    """
    train_cutoff = cutoff - timedelta(CHURN_DAYS)
    examples = materialize(
        _build_examples(open_tables(spark, source), [train_cutoff, cutoff])
    )
    churned = F.col("churned")
    model = fit_probability(
        examples.where(F.col("cutoff") == train_cutoff), FEATURES, churned
    )
    scores = examples.where(F.col("cutoff") == cutoff).select(
        "customer_id", model.probability().alias("churn_risk"), churned
    )
    tables = {
        "scores": scores,
        "weights": model.to_table(spark),
        "quality": compute_ranking_metrics(scores, F.col("churn_risk"), churned),
    }
    return OutputFolder(spark, output).publish(tables, cutoff=cutoff.isoformat())[
        "scores"
    ]


def _build_examples(db: Tables, cutoffs: list[date]) -> DataFrame:
    """Build features and labels per active customer and cutoff in a single scan of the rentals."""
    age_days = days_between("rental_date", "cutoff")
    past_age_days = F.when(age_days > 0, age_days)
    history = (
        db.rental.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(past_age_days).alias("idle"),
            F.max(past_age_days).alias("tenure"),
            F.count(past_age_days).alias("rentals"),
            F.count_if(past_age_days <= 30).alias("last_30"),
            F.count_if(past_age_days <= 90).alias("last_90"),
            (F.count_if(age_days.between(1 - CHURN_DAYS, 0)) == 0).alias("churned"),
        )
        .where(F.col("idle") <= RECENT_DAYS)
        .join(db.renter, "customer_id", "left_semi")
    )
    # Expected number of rentals since the last one, based on the customer's historical rate.
    missed_rentals = (
        F.col("idle") * F.col("rentals") / (F.col("tenure") - F.col("idle") + 30)
    )
    count_features = [name for name in FEATURES if name != "idle_share"]
    return history.withColumns(
        {"missed_rentals": missed_rentals, "idle_share": F.col("idle") / RECENT_DAYS}
    ).withColumns({name: F.log1p(name) for name in count_features})
