"""Test the 16-table normalized schema using an export of the sample tables."""

import pytest
from pyspark.sql import functions as F

from reelmart import open_tables
from reelmart.jobs.film_text import select_film_text
from reelmart.plans import audits, dashboard, listings
from reelmart.session import map_concurrently
from reelmart.sources.formats import export
from reelmart.sources.normalized import (
    NORMALIZED_SPECS,
    open_normalized,
    extract_lookups,
)
from tests.support.results import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def normalized(spark, sample, tmp_path_factory):
    db = open_tables(spark, sample)
    folder = tmp_path_factory.mktemp("normalized")
    languages_df = db.film.groupBy("language_id").agg(
        F.lit("Any").alias("name"), F.max("last_update").alias("last_update")
    )
    tables = {
        **extract_lookups(db),
        "customer": db.renter,
        "film_actor": db.film_actor.dropna(),
        "film_text": select_film_text(db.film),
        "language": languages_df.where("language_id > 1"),
    }

    def export_table(spec):
        df = tables[spec.name] if spec.name in tables else db[spec.name]
        export(df.select(*spec.columns), f"{folder}/{spec.name}.parquet")

    map_concurrently(spark, export_table, NORMALIZED_SPECS)
    return folder


@pytest.mark.parametrize(
    "report", [listings.customer_list, listings.actor_info, dashboard.kpi_dashboard]
)
def test_reports_match_on_normalized_and_denormalized_schemas(
    spark, sample, normalized, report
):
    assert_same_rows(
        report(spark, open_normalized(spark, normalized)), report(spark, sample)
    )


def test_audit_covers_all_declared_key_constraints(spark, sample, normalized):
    audit_rows = collect_rows(audits.audit_normalized_export(spark, normalized))
    rules = [rule for _, _, rule, _ in audit_rows]
    assert [rules.count(rule) for rule in ("primary", "unique", "foreign_key")] == [
        16,
        2,
        22,
    ]
    orphaned_film_count = (
        open_tables(spark, sample).film.where("language_id = 1").count()
    )
    assert ("film", "language_id", "foreign_key", orphaned_film_count) in audit_rows
    assert ("city", "country_id", "foreign_key", 0) in audit_rows
