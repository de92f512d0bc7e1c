"""DuckDB SQL equivalent of the `campaign` result."""

from reelmart.plans.forecast_sql import forecast_subquery
from reelmart.plans.rfm_sql import rfm_segments_subquery

RFM_CAMPAIGN_RUN = f"""
select customer_id, store_id, email, r_score, f_score, m_score, rfm_segment,
    predicted_next_month_value, spend_potential,
    case rfm_segment
        when 'Champions' then 'retain'
        when 'Loyal Customers' then 'upgrade'
        when 'At Risk' then 'recover'
    end as action,
    row_number() over (
        partition by rfm_segment order by predicted_next_month_value desc, customer_id
    ) as priority
from {forecast_subquery(rfm_segments_subquery(best_high=True))}
"""
