"""DuckDB reference queries for the `accounts` reports."""

from reelmart.plans.facts_sql import DAYS_LATE, money

_LEDGER_ENTRIES = f"""(
    select customer_id, rental_date as booked_at, rental_rate as rent, {DAYS_LATE} as late
    from rental join inventory using (inventory_id) join film using (film_id)
    union all by name
    select customer_id, payment_date as booked_at, amount as paid from payment
)"""

_LEDGER_TOTALS = (
    f"{money('sum(rent)')} as rent_fees, {money('sum(late)')} as late_fees,"
    f" {money('sum(paid)')} as payments"
)

GET_CUSTOMER_BALANCE = f"""
select *, {money("rent_fees + late_fees - payments")} as balance
from (
    select customer_id, {_LEDGER_TOTALS}
    from renter left join (from {_LEDGER_ENTRIES} where booked_at <= timestamp '2005-12-31 23:59:59')
        using (customer_id)
    group by customer_id
)
"""

MONTHLY_CUSTOMER_STATEMENTS = f"""
select *, {money("sum(rent_fees + late_fees - payments) over so_far")} as closing_balance
from (
    select customer_id, strftime(booked_at, '%Y-%m') as month, {_LEDGER_TOTALS}
    from renter join {_LEDGER_ENTRIES} using (customer_id) group by all
)
window so_far as (partition by customer_id order by month)
"""

REWARDS_REPORT = """
from renter semi join (
    select customer_id from payment where strftime(payment_date, '%Y-%m') = '2006-01'
    group by all having count(*) > 7 and sum(amount) > 20
) using (customer_id)
"""

REWARDEE_COUNT = (
    f"select '2006-01' as month, count(*) as rewardees from ({REWARDS_REPORT})"
)
