"""DuckDB SQL equivalents of the `rfm` reports."""

from reelmart.plans.facts_sql import (
    MEAN_PAYMENT,
    FULL_NAME,
    REVENUE,
    money,
    rounded_quotient,
)

# Segment rules for the quintile and quartile models, keyed by ntile count. The first match wins.
_SEGMENT_RULES = {
    5: {
        "Champions": "r_score >= 4 and f_score >= 4 and m_score >= 4",
        "Loyal Customers": "r_score >= 3 and f_score >= 4 and m_score >= 3",
        "Potential Loyalists": "r_score >= 4 and f_score in (2, 3)",
        "At Risk": "r_score <= 2 and f_score >= 3 and m_score >= 3",
        "Hibernating": "r_score <= 2 and f_score <= 2 and m_score <= 2",
    },
    4: {
        "Champions": "r_score = 4 and f_score = 4 and m_score = 4",
        "Loyal Customers": "r_score >= 3 and f_score >= 3 and m_score >= 3",
        "Potential Loyalists": "r_score >= 3 and f_score <= 2",
        "At Risk": "r_score <= 2 and f_score >= 3 and m_score >= 3",
        "Lost Customers": "r_score = 1 and f_score = 1",
    },
}


def rfm_segments_subquery(
    as_of: str = "2006-02-15",
    *,
    tiles: int = 5,
    best_high: bool = False,
    past_only: bool = False,
) -> str:
    """Build a subquery that returns each customer's RFM measures, scores and segment."""
    frequency_expr = "count(distinct rental_id)" if tiles == 5 else "count(*)"
    date_filter = (
        f"greatest(rental_date, payment_date) < date '{as_of}'" if past_only else "true"
    )
    score_expr = f"{tiles + 1} - ntile({tiles})" if best_high else f"ntile({tiles})"
    when_clauses = " ".join(
        f"when {rule} then '{name}'" for name, rule in _SEGMENT_RULES[tiles].items()
    )
    return f"""(
        select *, concat(r_score, f_score, m_score) as rfm_code,
            case {when_clauses} else 'Needs Attention' end as rfm_segment
        from (
            select *, {FULL_NAME} as customer_name,
                ({score_expr} over (order by recency_days, customer_id))::int as r_score,
                ({score_expr} over (order by -frequency, customer_id))::int as f_score,
                ({score_expr} over (order by -monetary, customer_id))::int as m_score
            from (
                select rental.customer_id, {frequency_expr} as frequency, {REVENUE} as monetary,
                    min(date '{as_of}' - rental_date::date)::int as recency_days,
                    count(distinct date_trunc('month', rental_date)) as months,
                    {MEAN_PAYMENT} as ticket
                from payment join rental using (rental_id) where {date_filter} group by all
            ) join renter using (customer_id)
        )
    )"""


RFM_SEGMENTS = f"""
select customer_id, customer_name, email, store_id, recency_days, frequency, monetary,
    r_score, f_score, m_score, rfm_code, rfm_segment
from {rfm_segments_subquery()} order by monetary desc, frequency desc, customer_id
"""

RFM_SEGMENT_SUMMARY = f"""
select rfm_segment, count(*) as customer_count,
    {rounded_quotient("sum(recency_days)", "count(*)", 1)} as avg_recency_days,
    {rounded_quotient("sum(frequency)", "count(*)", 1)} as avg_rentals,
    {rounded_quotient("sum(monetary)", "count(*)", 2)} as avg_spend,
    {money("sum(monetary)")} as segment_revenue
from {rfm_segments_subquery()} group by all order by segment_revenue desc, rfm_segment
"""

RFM_QUARTILE_SUMMARY = f"""
select rfm_segment as segment, count(*) as customer_count,
    {rounded_quotient("sum(recency_days)", "count(*)", 0)}::int as avg_recency_days,
    {rounded_quotient("sum(frequency)", "count(*)", 1)} as avg_rentals,
    {rounded_quotient("sum(monetary)", "count(*)", 2)} as avg_spend,
    {money("sum(monetary)")} as total_revenue
from {rfm_segments_subquery(tiles=4)} group by all order by total_revenue desc, segment
"""

RFM_SEGMENT_MIGRATION = f"""
select coalesce(earlier.rfm_segment, 'New') as from_segment, later.rfm_segment as to_segment,
    count(*) as customers,
    {money("sum(later.monetary - coalesce(earlier.monetary, 0))")} as monetary_change
from {rfm_segments_subquery("2006-02-15", best_high=True, past_only=True)} as later
    left join {rfm_segments_subquery("2005-08-15", best_high=True, past_only=True)} as earlier
    using (customer_id)
group by all
"""
