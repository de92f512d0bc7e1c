"""DuckDB reference SQL for the rows that `late_returns` scores and their ground-truth labels."""

from reelmart.plans.facts_sql import DAYS_KEPT

LATE_OUTCOMES = f"""
select rental_id, {DAYS_KEPT} > rental_duration as late
from rental join inventory using (inventory_id) join film using (film_id)
where rental_date >= date '2005-12-01' and return_date is not null
"""
