"""Compute the key metrics for the management report."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.jobs.analysis_suite import Report
from reelmart.operators.frames import union_all
from reelmart.plans import catalogue, customers, facts, forecast, rentals, revenue, rfm
from reelmart.session import map_concurrently
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.tables import Source, open_tables


class Finding(NamedTuple):
    """A metric from a report: the `value` of its top-ranked `subject`, or of its only row."""

    name: str
    report: Report
    value: str
    subject: str | None = None
    lowest: bool = False


FINDINGS = (
    Finding(
        "top_customer", customers.top_spending_customers, "total_spent", "customer_id"
    ),
    Finding("top_category", catalogue.category_revenue, "total_revenue", "category"),
    Finding(
        "weakest_category",
        catalogue.category_revenue,
        "total_revenue",
        "category",
        lowest=True,
    ),
    Finding("top_film", catalogue.most_rented_films, "times_rented", "film_id"),
    Finding("top_store", revenue.store_revenue, "total_revenue", "store_id"),
    Finding("peak_month", revenue.monthly_revenue, "revenue", "month"),
    Finding("peak_weekday", rentals.rentals_by_weekday, "total_rentals", "day_of_week"),
    Finding("peak_hour", rentals.rentals_by_hour, "total_rentals", "hour_of_day"),
    Finding("top_segment", rfm.rfm_quartile_summary, "total_revenue", "segment"),
    Finding("late_return_pct", rentals.late_return_rate, "late_pct"),
    Finding("unstocked_films", catalogue.inventory_gap, "films_not_stocked"),
    Finding("top_ten_revenue_pct", customers.revenue_concentration, "revenue_pct"),
)


def findings_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return top performers, peaks, late returns and stock gaps as (`finding`, `subject`, `value`).

    Publishes the rows as `findings`, together with their source reports and the forecast for all
    customers. Each run fully replaces the previous output.
    """
    db = open_tables(spark, source).sharing_work()
    draft = OutputFolder(spark, output).draft()
    reports = dict.fromkeys(
        [forecast.spend_forecast_all, *(finding.report for finding in FINDINGS)]
    )
    map_concurrently(
        spark, lambda report: draft.put(report.__name__, report(spark, db)), reports
    )
    open_rentals = facts.open_rentals(db).agg(
        *_build_finding_columns("open_rentals", F.lit(None), F.count("*"))
    )
    finding_dfs = [
        _extract_finding(finding, draft[finding.report.__name__])
        for finding in FINDINGS
    ]
    draft.put("findings", union_all([*finding_dfs, open_rentals]))
    return draft.publish()["findings"]


def _extract_finding(finding: Finding, report_df: DataFrame) -> DataFrame:
    value = F.col(finding.value)
    if finding.subject is None:
        return report_df.select(
            *_build_finding_columns(finding.name, F.lit(None), value)
        )
    top_row = report_df.orderBy(
        value if finding.lowest else value.desc(), finding.subject
    ).limit(1)
    return top_row.select(
        *_build_finding_columns(finding.name, F.col(finding.subject), value)
    )


def _build_finding_columns(name: str, subject: Column, value: Column) -> list[Column]:
    return [
        F.lit(name).alias("finding"),
        subject.cast("string").alias("subject"),
        value.cast("decimal(18,2)").alias("value"),
    ]
