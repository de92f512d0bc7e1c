"""DuckDB SQL reference query for the `notices` job."""

from reelmart.plans.facts_sql import money

OVERDUE_NOTICES = f"""
with due as (
    select rental_id, customer_id, email, title, rental_date, rental_duration, replacement_cost,
        date '2006-02-15' - rental_date::date - rental_duration as overdue,
        case
            when overdue = -1 then 'reminder'
            when overdue <= 0 then null
            when overdue > 2 * rental_duration::bigint then 'replace'
            else 'overdue'
        end as notice
    from rental join renter using (customer_id) join inventory using (inventory_id)
        join film using (film_id)
    where return_date is null and notice is not null
)
select rental_id, customer_id, email, title, rental_date::date + rental_duration as due_date,
    overdue::int as days_overdue, notice,
    {money("if(notice = 'reminder', 0, overdue)")} as late_fee,
    {money("if(notice = 'replace', replacement_cost, 0)")} as replacement_charge
from due
"""
