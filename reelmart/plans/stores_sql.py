"""DuckDB SQL equivalents of the reports in `stores`."""

from reelmart.plans.facts_sql import (
    CATEGORY_NAMES,
    COPY_ACTIVITY,
    MEAN_PAYMENT,
    FULL_NAME,
    REVENUE,
    SALES,
    percentage,
)

STAFF_RENTALS = f"""
select staff_id, {FULL_NAME} as staff_name, store_id, count(*) as rentals_processed
from rental join staff using (staff_id) group by all order by rentals_processed desc, staff_id
"""

STAFF_REVENUE = f"""
select staff_id, {FULL_NAME} as staff_name, count(*) as payments_collected, {REVENUE} as total_revenue
from payment join staff using (staff_id) group by all order by total_revenue desc, staff_id
"""

STORE_INVENTORY_DEPTH = """
select store_id, category, count(*) as copies_in_stock
from inventory join film_category using (film_id)
where store_id in (select store_id from store) and film_id in (select film_id from film)
group by all order by store_id, copies_in_stock desc, category
"""

STORE_SCORECARD = f"""
with checkouts as (select store_id, return_date from rental join inventory using (inventory_id))
select store_id,
    (select count(*) from renter where store_id = shop.store_id) as home_customers,
    (select count(*) from inventory where store_id = shop.store_id) as copies,
    (select count(*) from checkouts where store_id = shop.store_id) as rentals,
    (select count(*) from checkouts where store_id = shop.store_id and return_date is null)
        as open_rentals,
    (select {REVENUE} from {SALES} where store_id = shop.store_id) as copy_revenue,
    (select {REVENUE} from payment join renter using (customer_id) where store_id = shop.store_id)
        as customer_revenue,
    (select {REVENUE} from payment join staff using (staff_id) where store_id = shop.store_id)
        as staff_revenue
from store as shop
"""

CATEGORY_STOCK_VS_DEMAND = f"""
select store_id, category, count(*) as copies, sum(rentals)::bigint as rentals,
    {REVENUE} as revenue, {MEAN_PAYMENT} as revenue_per_copy,
    sum(amount) * store_copies > store_amount * count(*) as understocked
from (
    select *, count(*) over shop as store_copies, sum(amount) over shop as store_amount
    from {COPY_ACTIVITY} window shop as (partition by store_id)
) join {CATEGORY_NAMES} using (film_id)
group by store_id, category, store_copies, store_amount
"""

STORE_PEAK_HOURS = f"""
select store_id,
    row_number() over (
        partition by store_id order by count(*) desc, min(isodow(rental_date)), hour_of_day
    )::int as position,
    day_of_week, hour_of_day, count(*) as rentals,
    {percentage("count(*)", "sum(count(*)) over (partition by store_id)")} as rentals_pct
from (
    select *, dayname(rental_date) as day_of_week, hour(rental_date)::int as hour_of_day
    from rental join inventory using (inventory_id)
)
group by store_id, day_of_week, hour_of_day qualify position <= 5
"""

EXACT_ACTIVE_CUSTOMERS = """
select ['store_month', 'store', 'month', 'all'][grouping(store_id, month) + 1] as level,
    store_id, month, count(*) as rentals, count(distinct customer_id) as customers
from (select *, strftime(rental_date, '%Y-%m') as month from rental)
    join inventory using (inventory_id)
group by cube (store_id, month) having count(*) > 0
"""
