"""Running the whole analysis suite, resumably."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import create_literal_df
from reelmart.plans import (
    catalogue,
    customers,
    dashboard,
    forecast,
    rentals,
    revenue,
    rfm,
    stores,
)
from reelmart.session import map_concurrently
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.schema import SNAPSHOT_SPECS
from reelmart.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, Source], DataFrame]

SECTIONS: dict[int, tuple[Report, ...]] = {
    1: (
        catalogue.film_price_tiers,
        catalogue.film_rating_profile,
        catalogue.most_rented_films,
        catalogue.least_rented_films,
        catalogue.category_revenue,
        catalogue.inventory_gap,
    ),
    2: (
        customers.top_spending_customers,
        customers.never_rented_customers,
        customers.customers_by_country,
        customers.customer_status_split,
        customers.rental_frequency_segments,
    ),
    3: (
        revenue.monthly_revenue,
        revenue.store_revenue,
        revenue.rating_revenue,
        revenue.top_revenue_films,
    ),
    4: (
        rentals.rentals_by_weekday,
        rentals.rentals_by_hour,
        rentals.rental_duration_by_category,
        rentals.late_return_rate,
        rentals.unreturned_rentals,
    ),
    5: (stores.staff_rentals, stores.staff_revenue, stores.store_inventory_depth),
    6: (
        customers.customer_rank_in_store,
        revenue.cumulative_revenue,
        customers.top_decile_customers,
        revenue.revenue_growth_mom,
        catalogue.film_rank_in_category,
        rfm.rfm_segments,
        rfm.rfm_segment_summary,
        forecast.spend_forecast,
    ),
    7: (dashboard.kpi_dashboard,),
}


def business_analysis_run(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Run all 32 analyses and return the list of them, with their sections and row counts.

    Each analysis publishes its `result` in a folder of its own name under `output`; the list is
    published last, as `finished`. Run again after a stop, the job keeps every result that was
    finished for the same input files. Steps that several analyses share, above all the join of
    payments and rentals, are computed once.
    """
    tables = open_tables(spark, source)
    inputs = tables.fingerprint(spec.name for spec in SNAPSHOT_SPECS)
    db = tables.sharing_work()
    folder = OutputFolder(spark, output)

    def finish(entry: tuple[int, Report]) -> tuple[str, int, int]:
        section, report = entry
        own_folder = folder.subfolder(report.__name__)
        version = own_folder.current()
        if version.labels.get("inputs") == inputs:
            log.info("%s is finished already", report.__name__)
        else:
            version = own_folder.publish({"result": report(spark, db)}, inputs=inputs)
        return report.__name__, section, version["result"].count()

    entries = [
        (section, report) for section, reports in SECTIONS.items() for report in reports
    ]
    rows = map_concurrently(spark, finish, entries)
    finished = create_literal_df(
        spark, rows, "analysis string, section int, row_count bigint"
    )
    return folder.publish({"finished": finished}, inputs=inputs)["finished"]
