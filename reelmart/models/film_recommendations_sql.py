"""DuckDB reference SQL for the training and holdout interactions of `film_recommendations`."""

FILM_INTERACTIONS = """
select customer_id, film_id, min(rental_date) < date '2005-12-01' as in_history
from rental join renter using (customer_id) join inventory using (inventory_id)
    join film using (film_id)
group by all
"""
