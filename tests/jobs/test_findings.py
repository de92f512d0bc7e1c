from reelmart import read_published
from reelmart.jobs.findings import FINDINGS, findings_report
from reelmart.plans.forecast import spend_forecast_all
from reelmart.sources.publishing import OutputFolder
from reelmart.statements import get_sql_statement
from tests.support.results import assert_same_rows, run_duckdb_query


def test_findings_and_source_reports_replace_previous_version(spark, awkward, output):
    OutputFolder(spark, output).publish({"outdated": spark.range(1)})
    findings_report(spark, awkward, output)

    published = read_published(spark, output)
    reports = {spend_forecast_all, *(finding.report for finding in FINDINGS)}
    assert set(published.tables) == {
        "findings",
        *(report.__name__ for report in reports),
    }
    for report in reports:
        assert_same_rows(
            published[report.__name__],
            run_duckdb_query(awkward, get_sql_statement(report)),
        )
