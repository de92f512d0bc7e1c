"""DuckDB SQL equivalents of the `rentals` reports."""

from reelmart.plans.facts_sql import (
    DAYS_KEPT,
    DAYS_LATE,
    FULL_NAME,
    money,
    percentage,
    rounded_quotient,
)

_CATEGORISED_RETURNS = f"""(
    select category, rental_duration, {DAYS_KEPT} as kept, {DAYS_LATE} as late
    from rental join inventory using (inventory_id) join film using (film_id)
        join film_category using (film_id)
    where return_date is not null
)"""

RENTALS_BY_WEEKDAY = """
select strftime(rental_date, '%A') as day_of_week, count(*) as total_rentals
from rental group by all order by total_rentals desc, day_of_week
"""

RENTALS_BY_HOUR = """
select extract(hour from rental_date)::int as hour_of_day, count(*) as total_rentals
from rental group by all order by all
"""

RENTAL_DURATION_BY_CATEGORY = f"""
select category, {rounded_quotient("sum(kept)", "count(*)", 1)} as avg_days_kept,
    rental_duration as allowed_days
from {_CATEGORISED_RETURNS} group by all order by avg_days_kept desc, category, allowed_days
"""

LATE_RETURN_RATE = f"""
select count(*) filter (late > 0) as late_returns,
    {percentage("count(*) filter (late > 0)", "count(*)")} as late_pct
from (
    select {DAYS_LATE} as late
    from rental left join inventory using (inventory_id) left join film using (film_id)
    where return_date is not null
)
"""

LATE_RETURNS_BY_CATEGORY = f"""
select category, count(*) as returned_rentals, count(*) filter (late > 0) as late_returns,
    {percentage("count(*) filter (late > 0)", "count(*)")} as late_pct,
    {money("sum(late)")} as late_fees
from {_CATEGORISED_RETURNS} group by category
"""

TIERED_LATE_FEES = f"""
with late_days as (
    select rental_id, unnest(generate_series(1, {DAYS_LATE})) as day
    from rental join inventory using (inventory_id) join film using (film_id)
), late as (
    select count(*) as days, sum(if(day >= 8, 2.00, if(day >= 4, 1.50, 1.00))) as fee
    from late_days group by rental_id
)
select if(days >= 8, 8, if(days >= 4, 4, 1)) as from_day, count(*) as late_returns,
    {money("sum(days)")} as flat_fees, {money("sum(fee)")} as tiered_fees
from late group by from_day order by from_day
"""

UNRETURNED_RENTALS = f"""
select rental_id, {FULL_NAME} as customer, email, title, rental_date, rental_duration,
    (date '2006-02-15' - rental_date::date)::int as days_since_rental
from rental join inventory using (inventory_id) join film using (film_id)
    join renter using (customer_id)
where return_date is null order by days_since_rental desc, rental_id limit 20
"""

OVERLAPPING_RENTALS = """
select later.rental_id, later.inventory_id, later.customer_id, later.rental_date,
    count(*) as still_out
from rental as later join rental as earlier using (inventory_id)
where (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
    and (earlier.return_date is null or earlier.return_date > later.rental_date)
group by all
"""
