from reelmart.plans import stores
from reelmart.plans.stores_sql import EXACT_ACTIVE_CUSTOMERS
from tests.support.results import run_duckdb_query, collect_by_key, collect_rows


def test_payment_is_attributed_to_inventory_customer_and_staff_stores(spark, shop):
    inventory_store_id, customer_store_id, staff_store_id = (
        shop.add("store") for _ in range(3)
    )
    shop.add("renter", store_id=customer_store_id)
    shop.add("staff", store_id=staff_store_id)
    shop.rental("1.00", "2.00", inventory_id=shop.copy(store_id=inventory_store_id))
    scorecard_df = stores.store_scorecard(spark, shop.write())
    assert collect_by_key(scorecard_df, *scorecard_df.columns) == {
        inventory_store_id: (0, 1, 1, 1, "3.00", "0.00", "0.00"),
        customer_store_id: (1, 0, 0, 0, "0.00", "3.00", "0.00"),
        staff_store_id: (0, 0, 0, 0, "0.00", "0.00", "3.00"),
    }


def test_approx_customer_counts_are_within_five_percent(spark, any_tables):
    exact_counts = run_duckdb_query(any_tables, EXACT_ACTIVE_CUSTOMERS)
    exact_rows = [tuple(row.values()) for row in exact_counts.to_pylist()]
    approx_rows = collect_rows(stores.active_customers_approx(spark, any_tables))
    estimates = {row[:-1]: row[-1] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        assert abs(estimates[row[:-1]] - row[-1]) <= max(2, 0.05 * row[-1])
