"""Tests for the three scoring models: holdout metrics, data leakage and edge-case input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart import open_tables, read_published
from reelmart.models.churn import churn_risk_model
from reelmart.models.churn_sql import CHURN_OUTCOMES
from reelmart.models.late_returns import late_return_model, score_checkouts
from reelmart.models.late_returns_sql import LATE_OUTCOMES
from reelmart.models.next_month_spend import next_month_spend_model
from reelmart.models.next_month_spend_sql import SPEND_OUTCOMES
from reelmart.operators.frames import create_literal_df
from tests.support.results import (
    assert_same_rows,
    run_duckdb_query,
    collect_by_key,
    collect_rows,
)

# Maps each model to its score column, the reference SQL for its other columns, and its cutoff date.
MODELS = {
    churn_risk_model: ("churn_risk", CHURN_OUTCOMES, "2005-11-17"),
    late_return_model: ("late_risk", LATE_OUTCOMES, "2005-12-01"),
    next_month_spend_model: ("predicted_spend", SPEND_OUTCOMES, "2006-01-01"),
}


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    output_dirs = {model: tmp_path_factory.mktemp(model.__name__) for model in MODELS}
    for model, output_dir in output_dirs.items():
        model(spark, sample, output_dir)
    return {
        model: read_published(spark, output_dir)
        for model, output_dir in output_dirs.items()
    }


@pytest.mark.parametrize(
    ("model", "bar"),
    [(churn_risk_model, 0.8), (late_return_model, 0.68), (next_month_spend_model, 0.8)],
)
def test_holdout_auc_meets_threshold_and_matches_reported_auc(trained, model, bar):
    _, scores, outcomes = np.array(
        collect_rows(trained[model]["scores"]), dtype=float
    ).T
    comparisons = np.sign(
        np.subtract.outer(scores[outcomes > 0], scores[outcomes <= 0])
    )
    auc = (comparisons.mean() + 1) / 2
    assert auc >= bar
    assert trained[model]["quality"].first().auc == pytest.approx(auc, abs=0.002)


def test_predicted_spend_beats_last_month_mean_baseline(trained):
    published = trained[next_month_spend_model]
    _, predicted, actual = np.array(collect_rows(published["scores"]), dtype=float).T
    metrics = published["quality"].first()
    assert metrics.mean_abs_error == pytest.approx(np.abs(predicted - actual).mean())
    assert metrics.mean_abs_error < metrics.baseline_error


@pytest.mark.parametrize("model", MODELS)
def test_post_cutoff_data_does_not_leak_into_scores(spark, sample, trained, model):
    score_col, _, cutoff = MODELS[model]
    db = open_tables(spark, sample)

    def shift_post_cutoff_dates(df, timestamp_col, days):
        delay = F.when(F.col(timestamp_col) >= cutoff, days).otherwise(0)
        return df.withColumn(
            timestamp_col, F.col(timestamp_col) + F.make_dt_interval(delay)
        )

    modified_db = db.replacing(
        rental=shift_post_cutoff_dates(
            shift_post_cutoff_dates(db.rental, "rental_date", 400), "return_date", 800
        ),
        payment=shift_post_cutoff_dates(db.payment, "payment_date", 400),
        renter=db.renter.withColumn("active", ~F.col("active")),
    )
    scores_df = model(spark, modified_db)
    original_df = trained[model]["scores"]
    key_col, _, label_col = scores_df.columns
    assert collect_by_key(scores_df, key_col, label_col) != collect_by_key(
        original_df, key_col, label_col
    )
    assert collect_by_key(scores_df, key_col, score_col) == pytest.approx(
        collect_by_key(original_df, key_col, score_col), rel=1e-6
    )


@pytest.mark.parametrize("model", MODELS)
def test_scored_rows_match_reference_sql_and_have_finite_scores(
    spark, any_tables, model
):
    score_col, outcomes_sql, _ = MODELS[model]
    scored_df = model(spark, any_tables)
    assert_same_rows(
        scored_df.drop(score_col), run_duckdb_query(any_tables, outcomes_sql)
    )
    upper_bound = 1 if score_col.endswith("risk") else 1e30
    assert all(
        0 <= value <= upper_bound for value in collect_rows(scored_df, score_col)
    )


def test_published_model_scores_new_checkouts(spark, trained):
    published = trained[late_return_model]
    history_df = published["customer_records"]
    late_customer_id = (
        history_df.orderBy(F.col("punctual_returns") - F.col("late_returns"))
        .first()
        .customer_id
    )
    checkouts = [
        ("tardy", late_customer_id, 3),
        ("stranger", -1, 3),
        ("generous", -1, 7),
    ]
    checkouts_df = create_literal_df(
        spark, checkouts, "who string, customer_id bigint, rental_duration int"
    )
    risk = collect_by_key(score_checkouts(checkouts_df, published), "who", "late_risk")
    assert 1 > risk["tardy"] > risk["stranger"] > risk["generous"] > 0
