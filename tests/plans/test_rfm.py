from bisect import bisect_left, bisect_right

import pytest

from reelmart.operators.frames import create_literal_df
from reelmart.plans import forecast, rfm
from tests.support.results import collect_by_key, collect_rows


@pytest.fixture
def ladder(shop):
    """Write five customers with strictly improving RFM metrics and two payments per rental."""
    for customer_id in shop.customers(5):
        for day in range(1, customer_id + 1):
            shop.rental(
                "1.00", "2.00", customer_id=customer_id, rental_date=f"2006-02-0{day}"
            )
    return shop.write()


@pytest.mark.parametrize(
    ("scoring", "best", "worst"),
    [
        ("as_written", ("111", "Hibernating"), ("555", "Champions")),
        ("best_high", ("555", "Champions"), ("111", "Hibernating")),
    ],
)
def test_scoring_mode_sets_score_direction(spark, ladder, scoring, best, worst):
    scored_df = rfm.rfm_segments(spark, ladder, scoring=scoring)
    labels = collect_by_key(scored_df, "customer_id", "rfm_code", "rfm_segment")
    assert (labels[5], labels[1]) == (best, worst)
    assert collect_rows(scored_df, "recency_days", "frequency", "monetary")[0] == (
        10,
        5,
        "15.00",
    )


def test_unknown_scoring_mode_raises(spark):
    with pytest.raises(ValueError, match="scoring"):
        rfm.with_segment(spark.range(1), "upside_down")


def test_quartile_summary_uses_payment_count_as_frequency(spark, ladder):
    summary = collect_by_key(
        rfm.rfm_quartile_summary(spark, ladder), "segment", "avg_rentals"
    )
    assert (summary["Lost Customers"], summary["Champions"]) == ("9.0", "2.0")


def test_forecast_rounds_mean_payment_but_not_monthly_rate(spark):
    scored_df = create_literal_df(
        spark,
        [
            (10, 11, 5486, 3, 2, 3, 4),
            (25, 25, 2500, 1, 5, 5, 5),
            (1, 1, 2999, 1, 1, 1, 1),
        ],
        "frequency bigint, payments bigint, cents bigint, active_months bigint,"
        " r_score int, f_score int, m_score int",
    )
    columns = [
        "baseline_monthly_value",
        "predicted_next_month_value",
        "spend_potential",
    ]
    assert collect_rows(forecast.with_forecast(scored_df), *columns) == [
        ("16.63", "22.95", "Low Potential"),
        ("25.00", "45.00", "High Potential"),
        ("29.99", "29.99", "Low Potential"),
    ]


def test_approximate_scores_are_within_one_percent_of_exact_quintiles(
    spark, any_tables
):
    scored_rows = rfm.rfm_scores_approx(spark, any_tables).collect()
    tolerance = 0.01 * len(scored_rows) + 1
    measures = [("recency_days", 1), ("frequency", -1), ("monetary", -1)]
    for score_col, (measure_col, sign) in zip(rfm.SCORE_COLUMNS, measures):
        values = sorted(sign * row[measure_col] for row in scored_rows)
        pairs = sorted(
            {(sign * row[measure_col], row[score_col]) for row in scored_rows}
        )
        assert len(pairs) == len(set(values))
        assert [quintile for _, quintile in pairs] == sorted(
            quintile for _, quintile in pairs
        )
        for value, quintile in pairs:
            assert bisect_left(values, value) <= len(values) * quintile / 5 + tolerance
            assert (
                bisect_right(values, value)
                >= len(values) * (quintile - 1) / 5 - tolerance
            )
