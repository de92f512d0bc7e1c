"""DuckDB reference queries for the `catalogue` reports."""

from reelmart.plans.facts_sql import (
    CATEGORY_NAMES,
    COPY_ACTIVITY,
    MEAN_PAYMENT,
    REVENUE,
    SALES,
    money,
    percentage,
    rounded_quotient,
)

_STOCKED_FILMS = f"""(
    select film_id, count(rental_id) as times_rented
    from inventory left join rental using (inventory_id) group by film_id
) join film using (film_id) join {CATEGORY_NAMES} using (film_id)"""

FILM_PRICE_TIERS = f"""
select rental_rate as price, count(*) as total_films,
    {percentage("count(*)", "sum(count(*)) over ()")} as pct
from film group by price order by price
"""

FILM_RATING_PROFILE = f"""
select rating, count(*) as total_films,
    {rounded_quotient("sum(rental_rate)", "count(*)", 2)} as avg_rental_price,
    {rounded_quotient("sum(length)", "count(length)", 0)}::int as avg_length_mins
from film group by rating order by total_films desc, rating nulls first
"""

MOST_RENTED_FILMS = f"""
select film_id, title, category, rating, rental_rate, times_rented
from {_STOCKED_FILMS} where times_rented > 0
order by times_rented desc, film_id, category limit 10
"""

LEAST_RENTED_FILMS = f"""
select film_id, title, category, rental_rate, times_rented
from {_STOCKED_FILMS} order by times_rented, film_id, category limit 10
"""

FILM_RANK_IN_CATEGORY = f"""
select category, film_id, title, times_rented,
    rank() over (partition by category order by times_rented desc) as rank_in_category
from {_STOCKED_FILMS} where times_rented > 0
order by category, rank_in_category, film_id limit 30
"""

CATEGORY_REVENUE = f"""
select category, count(*) as total_rentals, {REVENUE} as total_revenue,
    {MEAN_PAYMENT} as avg_revenue_per_rental
from {SALES} join film using (film_id) join film_category using (film_id)
group by category order by total_revenue desc, category
"""

INVENTORY_GAP = """
select count(*) as total_films, count(*) filter (stocked) as films_in_inventory,
    count(*) filter (not stocked) as films_not_stocked
from (select film_id in (select film_id from inventory) as stocked from film)
"""

_TYPICAL_RENTALS = "(geomean(times_rented + 1) - 1)::decimal(18, 1)"

UNSTOCKED_FILMS = f"""
with stocked as (
    select film_id, count(rental_id) as times_rented
    from film join inventory using (film_id) left join rental using (inventory_id) group by all
), categories as (
    select category, {_TYPICAL_RENTALS} as mean_rentals
    from stocked join {CATEGORY_NAMES} using (film_id) group by category
), overall as (select {_TYPICAL_RENTALS} from stocked)
select film_id, title, max(mean_rentals) as expected_rentals,
    case expected_rentals >= (from overall)
        when true then 'stock' when false then 'drop' else 'review'
    end as advice
from film anti join inventory using (film_id)
    left join film_category using (film_id) left join categories using (category)
group by film_id, title
"""

FILM_ROI_REVIEW = f"""
select *, {percentage("revenue - stock_cost", "stock_cost")} as roi_pct,
    case when copies = 0 then 'unstocked' when rentals = 0 then 'never_rented' else 'rented' end
        as status
from (
    select film_id, title, count(store_id) as copies, coalesce(sum(rentals), 0)::bigint as rentals,
        {REVENUE} as revenue, {money("count(store_id) * replacement_cost")} as stock_cost
    from film left join {COPY_ACTIVITY} using (film_id)
    group by film_id, title, replacement_cost
)
"""
