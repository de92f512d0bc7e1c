"""Reference DuckDB SQL for the final result of `stock`."""

from reelmart.plans.stock_sql import copy_holders_query

INVENTORY_STATUS_STREAM = f"""
with latest as (
    from rental_changes where op in ('insert', 'update', 'delete') and rental_id is not null
    qualify row_number() over (partition by rental_id order by seq desc) = 1
), changed as (
    from rental anti join latest using (rental_id)
    union all by name
    from latest where op <> 'delete'
)
select inventory_id, open_rentals = 0 as in_stock, customer_id, open_rentals
from ({copy_holders_query("changed")})
"""
