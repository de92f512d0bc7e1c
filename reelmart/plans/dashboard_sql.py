"""DuckDB reference query for the `dashboard` report."""

from reelmart.plans.facts_sql import rounded_quotient

_DISTINCT_CUSTOMER_COUNT = "count(distinct customer_id)"

# Maps each metric label to its (source table, aggregate expression).
_KPI_DEFINITIONS = {
    "Total Films": ("film", "count(*)"),
    "Total Customers": ("renter", "count(*)"),
    "Active Customers": ("renter", "count(*) filter (active)"),
    "Total Rentals": ("rental", "count(*)"),
    "Unreturned Rentals": ("rental", "count(*) - count(return_date)"),
    "Total Revenue ($)": ("payment", "sum(amount)"),
    "Avg Revenue per Customer ($)": (
        "payment",
        rounded_quotient("sum(amount)", _DISTINCT_CUSTOMER_COUNT, 2),
    ),
    "Avg Rentals per Customer": (
        "rental",
        rounded_quotient("count(*)", _DISTINCT_CUSTOMER_COUNT, 1),
    ),
    "Total Actors": ("film_actor", "count(distinct actor_id)"),
    "Film Categories": ("film_category", "count(distinct category_id)"),
    "Number of Stores": ("store", "count(*)"),
}

KPI_DASHBOARD = "\nunion all ".join(
    f"select '{metric}' as metric, ({agg_expr})::decimal(18, 2) as value from {table}"
    for metric, (table, agg_expr) in _KPI_DEFINITIONS.items()
)
