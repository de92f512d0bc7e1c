"""Test that registered SQL views and functions match their DataFrame API equivalents."""

import pytest
from pyspark.errors import PySparkException

from reelmart.plans import accounts, stock
from reelmart.plans.sql_names import VIEWS, register_sql_names
from tests.support.results import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def session(spark, sample):
    isolated_session = spark.newSession()
    register_sql_names(isolated_session, sample)
    return isolated_session


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_dataframe_query(session, sample, view):
    assert_same_rows(session.table(view.__name__), view(session, sample))


def test_rewards_report(session, sample):
    sql_df = session.sql("SELECT * FROM rewards_report(7, 20.00, DATE '2006-02-15')")
    assert_same_rows(sql_df, accounts.rewards_report(session, sample))
    with pytest.raises(PySparkException, match="above zero"):
        session.sql("SELECT * FROM rewards_report(0, 20.00)").collect()


def test_get_customer_balance(session, sample):
    sql_df = session.sql(
        "SELECT customer_id, get_customer_balance(customer_id, '2005-12-31 23:59:59') AS balance"
        " FROM customer"
    )
    balances_df = accounts.get_customer_balance(session, sample)
    assert_same_rows(sql_df, balances_df.select("customer_id", "balance"))


def test_inventory_lookup_functions(session, sample):
    inventory_df = session.table("inventory")
    in_stock_df = inventory_df.selectExpr(
        "inventory_id", "inventory_in_stock(inventory_id) AS in_stock"
    )
    assert_same_rows(in_stock_df, stock.inventory_in_stock(session, sample))
    held_df = inventory_df.selectExpr(
        "inventory_id", "inventory_held_by_customer(inventory_id) customer_id"
    )
    assert_same_rows(
        held_df, stock.inventory_held_by_customer(session, sample).drop("open_rentals")
    )
    unknown_id_df = session.sql(
        "SELECT inventory_in_stock(-1), inventory_held_by_customer(-1)"
    )
    assert collect_rows(unknown_id_df) == [(True, None)]


@pytest.mark.parametrize("report", [stock.film_in_stock, stock.film_not_in_stock])
def test_film_lookup_functions(session, sample, report):
    film_id, store_id, *_ = (
        report(session, sample).orderBy("film_count", ascending=False).first()
    )
    sql_df = session.sql(f"SELECT * FROM {report.__name__}({film_id}, {store_id})")
    expected_df = report(session, sample, film_id=film_id, store_id=store_id)
    assert_same_rows(sql_df, expected_df.select("inventory_id", "film_count"))


def test_supports_sql_written_for_normalized_schema(session):
    joined_df = session.sql(
        "SELECT address_id, country.country FROM address JOIN city USING (city_id)"
        " JOIN country ON country.country_id = city.country_id"
    )
    assert_same_rows(
        joined_df, session.table("address").select("address_id", "country")
    )
