"""DuckDB SQL reference query for the `findings` job."""

from reelmart.plans.catalogue_sql import (
    CATEGORY_REVENUE,
    INVENTORY_GAP,
    MOST_RENTED_FILMS,
)
from reelmart.plans.customers_sql import REVENUE_CONCENTRATION, TOP_SPENDING_CUSTOMERS
from reelmart.plans.rentals_sql import (
    LATE_RETURN_RATE,
    RENTALS_BY_HOUR,
    RENTALS_BY_WEEKDAY,
)
from reelmart.plans.revenue_sql import MONTHLY_REVENUE, STORE_REVENUE
from reelmart.plans.rfm_sql import RFM_QUARTILE_SUMMARY


def _finding_sql(
    name: str,
    report_sql: str,
    value: str,
    subject: str = "null",
    sort_order: str = "desc",
) -> str:
    return f"""(
        select '{name}' as finding, leader::varchar as subject, figure::decimal(18, 2) as value
        from (select {subject} as leader, {value} as figure from ({report_sql}))
        order by figure {sort_order}, leader limit 1
    )"""


FINDINGS_REPORT = " union all ".join(
    [
        _finding_sql(
            "top_customer", TOP_SPENDING_CUSTOMERS, "total_spent", "customer_id"
        ),
        _finding_sql("top_category", CATEGORY_REVENUE, "total_revenue", "category"),
        _finding_sql(
            "weakest_category", CATEGORY_REVENUE, "total_revenue", "category", "asc"
        ),
        _finding_sql("top_film", MOST_RENTED_FILMS, "times_rented", "film_id"),
        _finding_sql("top_store", STORE_REVENUE, "total_revenue", "store_id"),
        _finding_sql("peak_month", MONTHLY_REVENUE, "revenue", "month"),
        _finding_sql(
            "peak_weekday", RENTALS_BY_WEEKDAY, "total_rentals", "day_of_week"
        ),
        _finding_sql("peak_hour", RENTALS_BY_HOUR, "total_rentals", "hour_of_day"),
        _finding_sql("top_segment", RFM_QUARTILE_SUMMARY, "total_revenue", "segment"),
        _finding_sql("late_return_pct", LATE_RETURN_RATE, "late_pct"),
        _finding_sql("unstocked_films", INVENTORY_GAP, "films_not_stocked"),
        _finding_sql("top_ten_revenue_pct", REVENUE_CONCENTRATION, "revenue_pct"),
        _finding_sql(
            "open_rentals", "from rental where return_date is null", "count(*)"
        ),
    ]
)
