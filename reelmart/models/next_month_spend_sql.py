"""DuckDB reference SQL for the rows that `next_month_spend` scores and their actual spend."""

from reelmart.plans.facts_sql import money

SPEND_OUTCOMES = f"""
select customer_id,
    {money("sum(amount) filter (strftime(payment_date, '%Y-%m') = '2006-01')")} as actual_spend
from renter join payment using (customer_id)
group by customer_id having min(payment_date) < date '2006-01-01'
"""
