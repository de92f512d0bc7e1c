from reelmart import read_published
from reelmart.jobs import analysis_suite
from reelmart.jobs.analysis_suite import SECTIONS, business_analysis_run
from reelmart.plans import catalogue
from reelmart.sources.publishing import OutputFolder
from reelmart.statements import get_sql_statement
from tests.support.results import assert_same_rows, run_duckdb_query, collect_rows
from tests.support.stops import stopped_before_publishing

REPORTS = [report for reports in SECTIONS.values() for report in reports]


def test_a_stopped_run_resumes_and_stores_what_each_report_returns(
    spark, awkward, output
):
    def versions():
        return [
            OutputFolder(spark, output / report.__name__).current()
            for report in REPORTS
        ]

    with stopped_before_publishing("monthly_revenue"):
        business_analysis_run(spark, awkward, output)
    assert {version.number for version in versions()} == {0, 1}
    assert OutputFolder(spark, output).current().number == 0

    finished = business_analysis_run(spark, awkward, output)

    assert_same_rows(
        finished, run_duckdb_query(awkward, get_sql_statement(business_analysis_run))
    )
    for report, version in zip(REPORTS, versions()):
        assert version.number == 1
        assert_same_rows(
            version["result"], run_duckdb_query(awkward, get_sql_statement(report))
        )


def test_results_are_redone_when_the_input_changes(spark, shop, output, monkeypatch):
    monkeypatch.setattr(analysis_suite, "SECTIONS", {1: (catalogue.inventory_gap,)})
    business_analysis_run(spark, shop.write(), output)
    shop.film()
    business_analysis_run(spark, shop.write(), output)
    assert collect_rows(read_published(spark, output / "inventory_gap")["result"]) == [
        (1, 0, 1)
    ]
