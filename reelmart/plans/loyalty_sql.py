"""DuckDB SQL equivalents of the `loyalty` reports."""

from reelmart.plans.facts_sql import FULL_NAME, percentage, rounded_quotient

VIP_UPGRADE_CANDIDATES = f"""
select *, 40 - rentals as rentals_to_vip,
    {rounded_quotient("(40 - rentals) * 90", "recent_rentals", 0)}::bigint as days_to_vip
from (
    select customer_id, {FULL_NAME} as customer_name, email, store_id, count(*) as rentals,
        count(*) filter (date '2006-02-15' - rental_date::date <= 90) as recent_rentals
    from rental join renter using (customer_id) where rental_date < date '2006-02-15' group by all
)
where rentals // 10 = 3
"""

COHORT_RETENTION = f"""
with members as (
    select customer_id, date_trunc('month', min(rental_date)) as began,
        count(*) over (partition by began) as cohort_size
    from rental join renter using (customer_id) group by customer_id
)
select strftime(began, '%Y-%m') as cohort,
    date_diff('month', began, rental_date)::int as months_later,
    count(distinct customer_id) as customers,
    {percentage("count(distinct customer_id)", "min(cohort_size)")} as retained_pct
from members join rental using (customer_id) group by all order by cohort, months_later
"""
