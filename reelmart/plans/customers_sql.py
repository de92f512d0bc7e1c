"""DuckDB reference queries for the `customers` reports."""

from reelmart.plans.facts_sql import FULL_NAME, REVENUE, money, percentage

_CUSTOMER_SPEND = f"""(
    select customer_id, {FULL_NAME} as customer_name, email, store_id, {REVENUE} as total_spent
    from renter join payment using (customer_id) group by all
)"""

TOP_SPENDING_CUSTOMERS = f"""
select customer_id, {FULL_NAME} as customer_name, email, total_rentals, total_spent
from (
    select rental.customer_id, count(*) as total_rentals, {REVENUE} as total_spent
    from payment join rental using (rental_id) group by all
) join renter using (customer_id)
order by total_spent desc, customer_id limit 10
"""

NEVER_RENTED_CUSTOMERS = f"""
select customer_id, {FULL_NAME} as customer_name, email, create_date
from renter anti join rental using (customer_id)
"""

CUSTOMERS_BY_COUNTRY = """
select country, count(*) as total_customers from renter join address using (address_id)
group by country order by total_customers desc, country limit 15
"""

CUSTOMER_STATUS_SPLIT = f"""
select if(active, 'Active', 'Inactive') as status, count(*) as customers,
    {percentage("count(*)", "sum(count(*)) over ()")} as pct
from renter group by status
"""

RENTAL_FREQUENCY_SEGMENTS = """
select ['< 10 (Rare)', '10-19 (Casual)', '20-29 (Regular)', '30-39 (Loyal)', '40+ (VIP)'][tens + 1]
        as segment,
    count(*) as customers
from (select least(count(*) // 10, 4) as tens from rental group by customer_id)
group by tens order by tens desc
"""

CUSTOMER_RANK_IN_STORE = f"""
select customer_id, customer_name, store_id, total_spent,
    rank() over (partition by store_id order by total_spent desc) as rank_in_store
from {_CUSTOMER_SPEND} order by store_id, rank_in_store, customer_id
"""

TOP_DECILE_CUSTOMERS = f"""
select customer_id, customer_name, email, total_spent, 'Top 10%' as segment
from {_CUSTOMER_SPEND}
qualify row_number() over (order by total_spent desc, customer_id) <= (count(*) over () + 9) // 10
order by total_spent desc, customer_id
"""

REVENUE_CONCENTRATION = f"""
select *, {percentage("top_revenue", "select sum(amount) from payment")} as revenue_pct,
    {percentage("top_customers", "select count(*) from renter")} as customer_pct
from (
    select count(*) as top_customers, {money("sum(total_spent)")} as top_revenue
    from (from {_CUSTOMER_SPEND} order by total_spent desc limit 10)
)
"""
