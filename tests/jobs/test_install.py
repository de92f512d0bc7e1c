import re

import pytest
from pyspark.sql import functions as F

from reelmart import open_tables, read_published
from reelmart.jobs.install import attach_database, database_install
from reelmart.plans.accounts import get_customer_balance, rewards_report
from reelmart.plans.catalogue import inventory_gap
from reelmart.plans.facts import paid_rentals
from reelmart.sources.schema import PAYMENT
from reelmart.sources.spec import SchemaError
from tests.support.results import assert_same_rows, collect_by_key, collect_rows
from tests.support.stops import stopped_before_publishing


def test_install_validates_rows_attaches_database_and_survives_interruption(
    spark, shop, output
):
    shop.film(title="😀" * 128, rating=None, special_features=["Trailers", None])
    shop.copy(shop.film(title="T" * 129, rating="pg"))
    for _ in range(2):
        shop.rental()
    tables, session = shop.write(), spark.newSession()

    report = database_install(session, tables, output)

    counts = collect_by_key(report, *report.columns)
    installed = read_published(spark, output)
    assert (counts["film"], counts["film_text"]) == ((2, 1, 1), (1, 0, 1))
    assert counts["rental"] == (2, 0, 2)
    reasons = collect_by_key(installed["film_rejected"], "film_id", "reasons")
    assert reasons == {2: ["title: length", "rating: member"]}
    assert ("rental", "unique", 1, 1) in collect_rows(installed["repeated_keys"])
    assert ("inventory", "film_id", "film", 1) in collect_rows(installed["orphans"])
    assert collect_rows(inventory_gap(spark, installed.as_tables())) == [(1, 0, 1)]
    assert collect_rows(session.sql("SELECT inventory_in_stock(1)")) == [False]

    db = open_tables(session, tables)
    without_films = db.replacing(film=db.film.limit(0))
    with stopped_before_publishing():
        database_install(session, without_films, output)
    attach_database(session, output)
    assert collect_rows(session.sql("SELECT film_id FROM film_text")) == [1]
    database_install(session, without_films, output)
    assert collect_rows(session.sql("SELECT film_id FROM film_text")) == []


def test_column_type_mismatch_fails_install_before_writing(spark, awkward, output):
    db = open_tables(spark, awkward)
    mistyped_payments = db.payment.withColumn("amount", F.col("amount").cast("double"))
    with pytest.raises(SchemaError, match="amount is double"):
        database_install(spark, db.replacing(payment=mistyped_payments), output)
    assert not output.exists()


def test_single_month_report_prunes_other_partitions(spark, shop, output):
    shop.customers(1)
    for day in ("2005-12-31 23:59", "2006-01-01", "2006-01-31 23:59", "2006-02-01"):
        shop.add("payment", payment_date=day, amount="15.00")
    database_install(spark.newSession(), shop.write(), output)
    installed = read_published(spark, output).as_tables()
    assert installed.payment.columns == PAYMENT.columns
    # Corrupt the other months' files so that the query fails unless they are pruned.
    for month in ("2005-12", "2006-02"):
        [path] = output.glob(f"payment/*/payment_month={month}-01/*.parquet")
        path.write_text("spoilt")
    assert collect_rows(
        rewards_report(spark, installed, min_purchases=1), "customer_id"
    ) == [1]
    session = spark.newSession()
    attach_database(session, output)
    assert collect_rows(
        session.sql("SELECT rewardee_count(1, 20.00, DATE '2006-02-15')")
    ) == [1]


def test_later_application_uses_partition_pruning_and_bucketing(
    spread_out, awkward, output, capsys
):
    existing_tables = set(collect_rows(spread_out.sql("SHOW TABLES"), "tableName"))
    database_install(spread_out.newSession(), awkward, output)
    for name in (
        set(collect_rows(spread_out.sql("SHOW TABLES"), "tableName")) - existing_tables
    ):
        spread_out.sql(f"DROP TABLE {name}")
    installed = read_published(spread_out, output).as_tables()

    paid_rentals(installed).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Exchange" not in plan
    assert_same_rows(
        paid_rentals(installed), paid_rentals(open_tables(spread_out, awkward))
    )
    get_customer_balance(spread_out, installed).explain("formatted")
    partition_filter_columns = re.findall(
        r"PartitionFilters: .*\((\w+)#\d+ <= 2005-12-01", capsys.readouterr().out
    )
    assert sorted(partition_filter_columns) == ["payment_month", "rental_month"]
