"""DuckDB SQL equivalents of the final results of the streams in `trade`."""

from reelmart.plans.revenue_sql import MONTHLY_REVENUE

MONTHLY_REVENUE_STREAM = MONTHLY_REVENUE

STORE_HOURLY_DEMAND_STREAM = """
select store_id, date_trunc('hour', rental_date) as hour_start, count(*) as rentals
from rental join inventory using (inventory_id) group by all
"""
