"""Shared SQL fragments for the DuckDB reference queries used to test the Spark plans."""


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for exact division to `scale` decimal places, rounding half away from zero.

    Operands may have up to two decimal places. Uses integer division because DuckDB's `/` is
    floating-point.
    """
    scaled_quotient = (
        f"((({dividend}) * 100)::hugeint * {10 ** (scale + 1)})"
        f" // nullif((({divisor}) * 100)::hugeint, 0)"
    )
    truncated_quotient = f"({scaled_quotient})::decimal(28, 0) * 0.{'0' * scale}1"
    return f"round({truncated_quotient}, {scale})::decimal(18, {scale})"


def percentage(part: str, total: str) -> str:
    """Build SQL for an exact percentage rounded to one decimal place."""
    return rounded_quotient(f"({part}) * 100", total, 1)


def money(amount: str) -> str:
    """Build SQL that casts an amount to the reports' money type, replacing null with 0.00."""
    return f"coalesce({amount}, 0)::decimal(18, 2)"


FULL_NAME = "first_name || ' ' || last_name"
REVENUE = money("sum(amount)")
MEAN_PAYMENT = rounded_quotient("sum(amount)", "count(*)", 2)
DAYS_KEPT = "(return_date::date - rental_date::date)"
DAYS_LATE = f"greatest({DAYS_KEPT} - rental_duration, 0)"

CATEGORY_NAMES = "(select distinct film_id, category from film_category)"

SALES = """(
    select amount, inventory_id, film_id, store_id
    from payment join rental using (rental_id) join inventory using (inventory_id)
)"""

COPY_ACTIVITY = """(
    select film_id, store_id,
        (select count(*) from rental where inventory_id = copy.inventory_id) as rentals,
        (
            select coalesce(sum(amount), 0) from rental join payment using (rental_id)
            where inventory_id = copy.inventory_id
        ) as amount
    from inventory as copy
)"""
