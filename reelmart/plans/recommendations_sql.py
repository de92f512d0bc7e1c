"""DuckDB SQL equivalent of the `recommendations` report, ranking all candidates by brute force."""

from reelmart.plans.facts_sql import CATEGORY_NAMES

GENRE_RECOMMENDATIONS = f"""
with used as (
    select customer_id, film_id, category
    from rental join renter using (customer_id) join inventory using (inventory_id)
        join film using (film_id) join {CATEGORY_NAMES} using (film_id)
), favourites as (
    select customer_id, category from used group by customer_id, category
    qualify row_number() over (partition by customer_id order by count(*) desc, category) = 1
), popularity as (
    select category, film_id, count(*) as times_rented from used group by all
)
select customer_id,
    row_number() over (partition by customer_id order by times_rented desc, film_id)::int
        as position,
    category, film_id, times_rented
from favourites join popularity using (category) anti join used using (customer_id, film_id)
qualify position <= 3
"""
