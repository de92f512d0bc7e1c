"""DuckDB reference queries for the `forecast` reports."""

from reelmart.plans.facts_sql import REVENUE, money, rounded_quotient
from reelmart.plans.rfm_sql import rfm_segments_subquery

_FORECAST_MULTIPLIER = "(0.80 + 0.08 * r_score + 0.06 * f_score + 0.06 * m_score)"


def forecast_subquery(segments_sql: str) -> str:
    """Build a subquery that adds forecast columns to a subquery of segmented customers."""
    return f"""(
        select *, {rounded_quotient("frequency", "months", 2)} as avg_monthly_rentals,
            {rounded_quotient("frequency * ticket", "months", 2)} as baseline_monthly_value,
            {rounded_quotient(f"frequency * ticket * ({_FORECAST_MULTIPLIER} * 100)::int", "months * 100", 2)}
                as predicted_next_month_value,
            if(
                predicted_next_month_value >= 45,
                'High Potential',
                if(predicted_next_month_value >= 30, 'Medium Potential', 'Low Potential')
            ) as spend_potential
        from {segments_sql}
    )"""


SPEND_FORECAST = f"""
select customer_id, customer_name, email, store_id, recency_days, frequency, monetary,
    avg_monthly_rentals, baseline_monthly_value, predicted_next_month_value, spend_potential
from {forecast_subquery(rfm_segments_subquery())} order by predicted_next_month_value desc, customer_id limit 50
"""

SPEND_FORECAST_ALL = f"""
select customer_id, customer_name, baseline_monthly_value, predicted_next_month_value
from {forecast_subquery(rfm_segments_subquery())} order by predicted_next_month_value desc, customer_id
"""

SPEND_FORECAST_BACKTEST = f"""
with predictions as (
    select 'as_written' as scoring, * from {forecast_subquery(rfm_segments_subquery("2006-01-01", past_only=True))}
    union all
    select 'best_high', * from {forecast_subquery(rfm_segments_subquery("2006-01-01", best_high=True, past_only=True))}
), compared as (
    select scoring, spend_potential, predicted_next_month_value as predicted, (
        select {REVENUE} from payment join rental using (rental_id)
        where rental.customer_id = predictions.customer_id
            and strftime(payment_date, '%Y-%m') = '2006-01'
    ) as actual
    from predictions
)
select scoring, spend_potential, count(*) as customers,
    {money("sum(predicted)")} as predicted_total, {money("sum(actual)")} as actual_total,
    {rounded_quotient("sum(abs(predicted - actual))", "count(*)", 2)} as mean_abs_error
from compared group by all
"""
