"""DuckDB SQL equivalents of the `rental_changes` jobs."""

from reelmart.sources.schema import RENTAL_VALUE_COLUMNS

_VALUE_COLUMNS_SQL = ", ".join(RENTAL_VALUE_COLUMNS)

_MAX_ID_SQL = """coalesce(
    greatest((select max(rental_id) from rental), (select max(rental_id) from rental_changes)), 0
)"""

# Rows in `latest` that are missing from `rental` or have different values.
_EFFECTIVE_CHANGES_SQL = f"""
    from latest semi join (
        select rental_id, {_VALUE_COLUMNS_SQL} from latest except select rental_id, {_VALUE_COLUMNS_SQL} from rental
    ) using (rental_id)
"""

ASSIGN_SURROGATE_KEYS = f"""
select seq, {_MAX_ID_SQL} + row_number() over (order by seq) as rental_id, {_VALUE_COLUMNS_SQL}
from (select distinct * from rental_changes where op = 'insert' and rental_id is null)
"""

UPSERT_WITH_LAST_UPDATE = f"""
with latest as (
    from rental_changes where op in ('insert', 'update') and rental_id is not null
    qualify row_number() over (partition by rental_id order by seq desc) = 1
), effective as ({_EFFECTIVE_CHANGES_SQL})
select *, 'unchanged' as action from rental anti join effective using (rental_id)
union all
select rental_id, {_VALUE_COLUMNS_SQL}, timestamp '2006-03-01',
    if(rental_id in (select rental_id from rental), 'updated', 'inserted')
from effective
"""

DELETE_RENTALS_SET_NULL = """
select * replace (if(detached, null, rental_id) as rental_id)
from (
    select *, exists (
        from rental join rental_changes using (rental_id)
        where op = 'delete' and rental.rental_id = payment.rental_id
    ) as detached
    from payment
)
"""

RENTAL_CHANGES_APPLY = f"""
with valid as (
    select distinct * from rental_changes
    where (op = 'delete' and rental_id is not null) or (
        (op = 'insert' or (op = 'update' and rental_id is not null))
        and rental_date is not null
        and inventory_id in (select inventory_id from inventory)
        and customer_id in (select customer_id from renter)
        and staff_id in (select staff_id from staff)
    )
), numbered as (
    from valid where rental_id is not null
    union all
    select * replace ({_MAX_ID_SQL} + row_number() over (order by seq) as rental_id)
    from valid where rental_id is null
), latest as (
    from numbered qualify row_number() over (partition by rental_id order by seq desc) = 1
), effective as ({_EFFECTIVE_CHANGES_SQL} union from latest where op = 'delete')
from rental anti join effective using (rental_id)
union all
select rental_id, {_VALUE_COLUMNS_SQL}, changed_at from effective where op <> 'delete'
"""
