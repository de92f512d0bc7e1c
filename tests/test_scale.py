"""Scalability tests for queries on large, skewed tables."""

import re

import pytest

from reelmart import open_tables
from reelmart.plans import accounts, catalogue, facts, stock
from tests.support.trial import TRACED_QUERIES

# Stages that read fewer rows than this process aggregated data and are exempt from the skew check.
LARGE_ROW_COUNT = 6000


@pytest.fixture(scope="module")
def traces(trial):
    return trial.get(timeout=3600)


@pytest.mark.parametrize("name", TRACED_QUERIES)
def test_hot_keys_do_not_cause_task_skew(traces, name):
    assert traces[name].stages
    for rows_per_task in traces[name].stages.values():
        assert (
            sum(rows_per_task) < LARGE_ROW_COUNT
            or max(rows_per_task) < sum(rows_per_task) / 4
        )


def test_plans_have_no_cartesian_joins_or_python_udfs(traces):
    banned = re.compile(r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow")
    assert any("HashAggregate" in plan for plan in traces["category_revenue"].plans)
    assert [
        name for name in TRACED_QUERIES if any(map(banned.search, traces[name].plans))
    ] == []


def get_file_scans(df, capsys) -> list[tuple[str, str]]:
    """Return the pushed filters and read schema of each file scan in the physical plan."""
    df.explain("formatted")
    return re.findall(
        r"(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("lookup", "key"),
    [
        (accounts.get_customer_balance, "customer_id"),
        (stock.inventory_in_stock, "inventory_id"),
    ],
)
def test_lookup_filter_is_pushed_down_to_all_scans_with_key(
    spark, sample, capsys, lookup, key
):
    scans = get_file_scans(lookup(spark, sample, **{key: 5}), capsys)
    filters = [pushed for pushed, schema in scans if key in schema]
    assert len(filters) > 1 and all(f"EqualTo({key},5)" in pushed for pushed in filters)


def test_category_revenue_prunes_unused_string_and_timestamp_columns(
    spark, sample, capsys
):
    scans = get_file_scans(catalogue.category_revenue(spark, sample), capsys)
    read_schemas = " ".join(schema for _, schema in scans)
    assert re.findall(r"(\w+):(?:string|timestamp)", read_schemas) == ["category"]


def test_tables_bucketed_by_rental_id_join_without_shuffle(spread_out, awkward, capsys):
    db = open_tables(spread_out, awkward)
    bucketed_dfs = {}
    for name in ("rental", "payment"):
        db[name].write.bucketBy(2, "rental_id").saveAsTable(f"bucketed_{name}")
        bucketed_dfs[name] = spread_out.table(f"bucketed_{name}")
    facts.paid_rentals(db.replacing(**bucketed_dfs)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Exchange" not in plan
