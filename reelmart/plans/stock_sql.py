"""DuckDB SQL equivalents of the reports in `stock`."""

_IS_RENTED_OUT = (
    "inventory_id in (select inventory_id from rental where return_date is null)"
)

_COPIES_WITH_FILM_COUNT = """
select film_id, store_id, inventory_id, count(*) over (partition by film_id, store_id) as film_count
from inventory
"""

FILM_IN_STOCK = f"{_COPIES_WITH_FILM_COUNT} where not {_IS_RENTED_OUT}"

FILM_NOT_IN_STOCK = f"{_COPIES_WITH_FILM_COUNT} where {_IS_RENTED_OUT}"

INVENTORY_IN_STOCK = (
    f"select inventory_id, not {_IS_RENTED_OUT} as in_stock from inventory"
)


def copy_holders_query(rentals_table: str) -> str:
    """Build a query for each copy's current renter and open rental count in `rentals_table`."""
    return f"""
        select inventory_id,
            first(customer_id order by rental_date desc nulls last, rental_id desc) as customer_id,
            count(rental_id) as open_rentals
        from inventory left join (from {rentals_table} where return_date is null) using (inventory_id)
        group by inventory_id
    """


INVENTORY_HELD_BY_CUSTOMER = copy_holders_query("rental")
