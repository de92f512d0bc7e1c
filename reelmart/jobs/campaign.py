"""Marketing target lists of customers to retain, upgrade or recover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import first_matching_label
from reelmart.functions.money import from_cents, to_cents
from reelmart.operators.windows import with_row_number
from reelmart.plans.facts import filter_transactions_before
from reelmart.plans.forecast import forecast_customers
from reelmart.plans.rfm import SCORE_COLUMNS
from reelmart.policy import SNAPSHOT_DATE
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.tables import Source, Tables, open_tables

# Marketing action per RFM segment. Unlisted segments get no campaign.
SEGMENT_ACTIONS = {
    "Champions": "retain",
    "Loyal Customers": "upgrade",
    "At Risk": "recover",
}


def rfm_campaign_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = SNAPSHOT_DATE,
    past_only: bool = False,
) -> DataFrame:
    """Score (5 is best), segment and forecast every customer, and assign a marketing action.

    Publishes `scored_customers`, a target list per action and `segment_summary` to a folder named
    after the date. Rerunning for a date replaces only that date's output. With `past_only`,
    transactions on or after `as_of` are excluded, as required for a backdated campaign.
    """
    db = open_tables(spark, source)
    if past_only:
        db = filter_transactions_before(db, as_of)
    draft = OutputFolder(spark, output).subfolder(as_of.isoformat()).draft()
    scored_df = draft.put("scored_customers", score_customers(db, as_of))
    target_tables = {
        f"{action}_targets": scored_df.where(F.col("action") == action).select(
            "priority", "customer_id", "store_id", "email", "predicted_next_month_value"
        )
        for action in SEGMENT_ACTIONS.values()
    }
    summary_df = scored_df.groupBy("rfm_segment", "action").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("email") != "").alias("with_email"),
        from_cents(F.sum(to_cents("predicted_next_month_value"))).alias(
            "predicted_value"
        ),
    )
    draft.put_all({**target_tables, "segment_summary": summary_df})
    return draft.publish(as_of=as_of.isoformat())["scored_customers"]


def score_customers(db: Tables, as_of: date) -> DataFrame:
    """Return scored customers with an `action` and a per-segment `priority` by predicted value."""
    forecasts_df = forecast_customers(db, as_of, "best_high")
    order_by = [F.desc("predicted_cents"), "customer_id"]
    action = first_matching_label(
        (F.col("rfm_segment") == name, label) for name, label in SEGMENT_ACTIONS.items()
    )
    return with_row_number(forecasts_df, "priority", order_by, ["rfm_segment"]).select(
        "customer_id",
        "store_id",
        "email",
        *SCORE_COLUMNS,
        "rfm_segment",
        "predicted_next_month_value",
        "spend_potential",
        action.alias("action"),
        "priority",
    )
