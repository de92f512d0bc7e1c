"""DuckDB SQL equivalent of the `analysis_suite` result."""

from reelmart.jobs.analysis_suite import SECTIONS
from reelmart.statements import get_sql_statement

BUSINESS_ANALYSIS_RUN = "union all".join(f"""
    select '{report.__name__}' as analysis, {section} as section, count(*) as row_count
    from ({get_sql_statement(report)})
    """ for section, reports in SECTIONS.items() for report in reports)
