"""Reference DuckDB SQL for the final result of `customer_value`."""

from reelmart.plans.facts_sql import REVENUE

CUSTOMER_RFM_STREAM = f"""
select rental.customer_id, max(rental_date) as last_rental_date,
    (date '2006-02-15' - last_rental_date::date)::int as recency_days,
    count(distinct rental_id) as frequency, {REVENUE} as monetary
from payment join rental using (rental_id)
where rental.customer_id in (select customer_id from renter)
group by rental.customer_id
"""
