"""Register tables, views and functions for use from Spark SQL.

    SELECT * FROM sales_by_store
    SELECT * FROM rewards_report(7, 20.00, DATE '2006-02-15')
    SELECT rewardee_count(7, 20.00, DATE '2006-02-15')
    SELECT * FROM film_in_stock(1, 2)
    SELECT get_customer_balance(5, '2005-12-31 23:59:59'), inventory_in_stock(9)

The routines are Spark SQL functions, which Spark inlines into the calling query. They read helper
views built by the same code as the reports, so both return the same results.
"""

from pyspark.sql import SparkSession

from reelmart.plans import accounts, facts, listings, stock
from reelmart.sources.normalized import extract_lookups
from reelmart.sources.schema import FILM_TEXT, SNAPSHOT_SPECS
from reelmart.sources.tables import Source, open_tables

VIEWS = (
    listings.customer_list,
    listings.film_list,
    listings.nicer_but_slower_film_list,
    listings.staff_list,
    listings.sales_by_store,
    listings.sales_by_film_category,
    listings.actor_info,
)

_COPIES_OF_FILM = """
    (wanted_film BIGINT, wanted_store BIGINT)
    RETURNS TABLE (inventory_id BIGINT, film_count BIGINT)
    RETURN WITH chosen AS (
        SELECT inventory_id FROM copy_status
        WHERE film_id = wanted_film AND store_id = wanted_store AND in_stock = {in_stock}
    )
    SELECT inventory_id, (SELECT count(*) FROM chosen) FROM chosen
"""

ROUTINES = {
    "rewards_report": """
        (min_purchases INT, min_amount DECIMAL(10, 2), as_of DATE DEFAULT current_date())
        RETURNS TABLE
        RETURN WITH qualifying AS (
            SELECT customer_id AS payer FROM payment_by_month
            WHERE month = add_months(trunc(as_of, 'month'), -1)
                AND payment_date >= add_months(trunc(as_of, 'month'), -1)::TIMESTAMP_NTZ
                AND payment_date < trunc(as_of, 'month')::TIMESTAMP_NTZ
            GROUP BY customer_id HAVING count(*) > min_purchases AND sum(amount) > min_amount
            UNION ALL
            SELECT raise_error('both minimums must be above zero')
            WHERE min_purchases <= 0 OR min_amount <= 0
        )
        SELECT renter.* FROM renter JOIN qualifying ON customer_id = payer
    """,
    "rewardee_count": """
        (purchases INT, spent DECIMAL(10, 2), day DATE DEFAULT current_date()) RETURNS BIGINT
        RETURN SELECT count(*) FROM rewards_report(purchases, spent, day)
    """,
    "get_customer_balance": """
        (wanted_customer BIGINT, effective TIMESTAMP_NTZ) RETURNS DECIMAL(18, 2)
        RETURN SELECT zeroifnull(sum(rent_fees + late_fees - payments)) * 0.01
        FROM account_ledger WHERE customer_id = wanted_customer AND booked_at <= effective
            AND month <= effective::DATE
    """,
    "film_in_stock": _COPIES_OF_FILM.format(in_stock=True),
    "film_not_in_stock": _COPIES_OF_FILM.format(in_stock=False),
    "inventory_held_by_customer": """
        (wanted_copy BIGINT) RETURNS BIGINT
        RETURN SELECT max(customer_id) FROM copy_status WHERE inventory_id = wanted_copy
    """,
    "inventory_in_stock": """
        (wanted_copy BIGINT) RETURNS BOOLEAN
        RETURN SELECT count_if(NOT in_stock) = 0 FROM copy_status WHERE inventory_id = wanted_copy
    """,
}


def register_sql_names(spark: SparkSession, source: Source) -> None:
    """Register the tables, seven report views and seven SQL functions for the current session.

    The `customer`, `actor`, `category`, `city` and `country` views provide compatibility with SQL
    written for the normalized schema.
    """
    db = open_tables(spark, source)
    views = {
        **{spec.name: db[spec.name] for spec in SNAPSHOT_SPECS},
        FILM_TEXT.name: db.film.select(*FILM_TEXT.columns),
        **extract_lookups(db),
        "customer": db.renter,
        **{build_view.__name__: build_view(spark, db) for build_view in VIEWS},
        "payment_by_month": db.with_month("payment"),
        "account_ledger": accounts.ledger(db),
        "copy_status": stock.copy_status(facts.copies(db), facts.open_rentals(db)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, definition in ROUTINES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")
