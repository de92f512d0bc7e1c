"""DuckDB SQL reference query for the `ledger` job."""

from reelmart.plans.facts_sql import money

RENTAL_LEDGER = f"""
select *, (rent_fee + late_fee + replacement_charge - paid)::decimal(18, 2) as outstanding
from (
    select rental_id, customer_id, inventory_id,
        if(rental_duration is null, null, greatest(
            coalesce(return_date::date, date '2006-02-15') - rental_date::date - rental_duration, 0
        ))::int as days_overdue,
        rental_rate::decimal(18, 2) as rent_fee,
        days_overdue::decimal(18, 2) as late_fee,
        ((days_overdue > 2 * rental_duration::bigint)::int * replacement_cost)::decimal(18, 2)
            as replacement_charge,
        coalesce(entries, 0) as payments, {money("amount")} as paid
    from rental left join inventory using (inventory_id) left join film using (film_id)
        left join (
            select rental_id, count(*) as entries, sum(amount) as amount from payment group by all
        ) using (rental_id)
)
"""
