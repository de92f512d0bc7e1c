"""DuckDB SQL reference query for the `install` job."""

from reelmart.plans.audits_sql import domain_violation_conditions
from reelmart.sources.schema import SNAPSHOT_SPECS
from reelmart.sources.spec import TableSpec


def _load_counts_sql(spec: TableSpec) -> str:
    is_invalid = (
        " or ".join(condition for _, _, condition in domain_violation_conditions(spec))
        or "false"
    )
    return f"""
    select '{spec.name}' as table_name, count(*) as rows_read,
        count(*) filter ({is_invalid}) as rows_rejected, rows_read - rows_rejected as rows_loaded
    from {spec.name}
    """


DATABASE_INSTALL = f"""
with counts as ({"union all".join(map(_load_counts_sql, SNAPSHOT_SPECS))})
from counts
union all
select 'film_text', rows_loaded, 0, rows_loaded from counts where table_name = 'film'
"""
