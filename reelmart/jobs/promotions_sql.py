"""DuckDB SQL reference query for the `promotions` job."""

from reelmart.plans.facts_sql import CATEGORY_NAMES, money, rounded_quotient

_MONTH_REVENUE_SQL = "sum(if(month(day) = month, amount, 0))"
_SHORTFALL_SQL = f"sum(amount) * days - {_MONTH_REVENUE_SQL} * (select sum(days)::bigint from months)"

STORE_PROMOTION_PLAN = f"""
with sales as (
    select store_id, film_id, payment_date::date as day, amount
    from payment join rental using (rental_id) join inventory using (inventory_id)
        semi join store using (store_id)
), months as (
    select month(day)::int as month, count(distinct day) as days from sales group by all
), store_months as (
    select store_id, month, {money(_MONTH_REVENUE_SQL)} as revenue, {_SHORTFALL_SQL} as gap,
        (12 + month - first(month) over (partition by store_id order by -revenue / days, month))
            % 12 as since_peak
    from sales, months group by store_id, month, days
), weakest as (
    select store_id, month, category from sales join {CATEGORY_NAMES} using (film_id), months
    group by store_id, month, days, category
    qualify row_number() over (partition by store_id, month order by {_SHORTFALL_SQL} desc, category) = 1
), fans as (
    select renter.store_id, category, count(distinct customer_id) as customers
    from renter join rental using (customer_id) join inventory using (inventory_id)
        join film_category using (film_id)
    where active group by all
)
select store_id, month, if(since_peak in (10, 11), 'build_up', 'off_peak') as campaign, revenue,
    {rounded_quotient("gap", "(select sum(days) from months)", 2)} as shortfall,
    category, coalesce(customers, 0) as audience
from store_months left join weakest using (store_id, month)
    left join fans using (store_id, category)
where since_peak in (1, 2, 10, 11) or gap > 0
"""
