"""DuckDB SQL equivalents of the `revenue` reports."""

from reelmart.plans.facts_sql import MEAN_PAYMENT, REVENUE, SALES, money, percentage

MONTHLY_REVENUE = f"""
select strftime(payment_date, '%Y-%m') as month, count(*) as transactions, {REVENUE} as revenue,
    {MEAN_PAYMENT} as avg_transaction
from payment group by month order by month
"""

CUMULATIVE_REVENUE = f"""
select month, revenue as monthly_revenue,
    {money("sum(revenue) over (order by month)")} as cumulative_revenue
from ({MONTHLY_REVENUE}) order by month
"""

REVENUE_GROWTH_MOM = f"""
select *, {percentage("revenue - prev_month_revenue", "prev_month_revenue")} as mom_growth_pct
from (
    select month, revenue, lag(revenue) over (order by month) as prev_month_revenue
    from ({MONTHLY_REVENUE})
)
order by month
"""

MONTHLY_REVENUE_SHARE = f"""
select month, revenue, {percentage("revenue", "sum(revenue) over ()")} as revenue_pct
from ({MONTHLY_REVENUE}) order by month
"""

STORE_REVENUE = f"""
select store_id, city, country, count(*) as transactions, {REVENUE} as total_revenue
from {SALES} join store using (store_id) join address using (address_id)
group by all order by total_revenue desc, store_id
"""

RATING_REVENUE = f"""
select rating, count(*) as transactions, {REVENUE} as total_revenue, {MEAN_PAYMENT} as avg_payment
from {SALES} join film using (film_id)
group by rating order by total_revenue desc, rating nulls first
"""

TOP_REVENUE_FILMS = f"""
select film_id, title, rental_rate, count(*) as times_rented, {REVENUE} as total_revenue
from {SALES} join film using (film_id)
group by all order by total_revenue desc, film_id limit 10
"""

REVENUE_RECONCILIATION = f"""
select strftime(payment_date, '%Y-%m') as month,
    case
        when payment.rental_id is null then 'unlinked'
        when rental.rental_id is null then 'unknown_rental'
        when inventory.inventory_id is null then 'unknown_copy'
        when store.store_id is null then 'unknown_store'
        when payment.customer_id <> rental.customer_id then 'other_payer'
        else 'matched'
    end as bucket,
    count(*) as payments, {REVENUE} as revenue
from payment left join rental using (rental_id) left join inventory using (inventory_id)
    left join store using (store_id)
group by all
"""
