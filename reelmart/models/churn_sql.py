"""DuckDB reference query for the customers that `churn` scores and their ground-truth labels."""

CHURN_OUTCOMES = """
select customer_id,
    not bool_or(rental_date::date between '2005-11-17' and '2006-02-14') as churned
from renter join rental using (customer_id)
group by customer_id having bool_or(rental_date::date between '2005-05-21' and '2005-11-16')
"""
