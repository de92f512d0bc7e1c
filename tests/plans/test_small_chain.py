"""Test reports on a small rental chain dataset against manually computed results."""

import pytest

from reelmart.registry import discover_queries
from reelmart.session import map_concurrently
from tests.support.results import collect_rows
from tests.support.shop import DatasetBuilder

# Report name -> (columns to compare, expected rows). An empty string selects all columns.
EXPECTED = {
    "film_price_tiers": ("", [("0.99", 2, "66.7"), ("2.99", 1, "33.3")]),
    "film_rating_profile": ("", [("G", 2, "0.99", 91), (None, 1, "2.99", None)]),
    "never_rented_customers": ("customer_id", [3, 4]),
    "customers_by_country": ("", [("X", 2), ("x", 1)]),
    "customer_status_split": ("", [("Active", 2, "50.0"), ("Inactive", 2, "50.0")]),
    "store_revenue": (
        "",
        [(2, "A", "X", 3, "8.01"), (1, "A", "X", 2, "4.00"), (3, "B", "x", 1, "1.00")],
    ),
    "rating_revenue": ("", [("G", 5, "12.01", "2.40"), (None, 1, "1.00", "1.00")]),
    "top_revenue_films": (
        "film_id times_rented total_revenue",
        [(2, 3, "8.01"), (1, 2, "4.00"), (3, 1, "1.00")],
    ),
    "rentals_by_weekday": ("", [("Monday", 5), ("Tuesday", 1)]),
    "rentals_by_hour": ("", [(10, 3), (11, 1), (12, 1), (23, 1)]),
    "staff_rentals": ("", [(1, "Ann Lee", 1, 4), (2, "Bo Li", 2, 1)]),
    "staff_revenue": ("", [(1, "Ann Lee", 6, "13.01"), (2, "Bo Li", 1, "2.00")]),
    "store_inventory_depth": (
        "",
        [(1, "Spy", 2), (1, "Drama", 1), (2, "Spy", 1), (3, "Spy", 1)],
    ),
    "film_rank_in_category": (
        "category film_id rank_in_category",
        [("Drama", 1, 1), ("Spy", 1, 1), ("Spy", 2, 1), ("Spy", 3, 3)],
    ),
    "rfm_segment_summary": ("", [("Hibernating", 2, "44.0", "2.0", "6.51", "13.01")]),
    "rfm_segment_migration": (
        "",
        [("Champions", "Champions", 1, "3.00"), ("New", "Champions", 1, "6.01")],
    ),
    "spend_forecast": (
        "customer_id baseline_monthly_value predicted_next_month_value",
        [(2, "2.00", "2.40"), (1, "2.33", "2.33")],
    ),
    "spend_forecast_backtest": (
        "",
        [
            ("as_written", "Low Potential", 2, "4.94", "4.00", "1.19"),
            ("best_high", "Low Potential", 2, "7.69", "4.00", "1.85"),
        ],
    ),
    "revenue_concentration": ("", [(2, "13.01", "86.7", "50.0")]),
    "staff_list": (
        "id name zip_code sid",
        [(1, "Ann Lee", None, 1), (3, "x x", None, 7)],
    ),
    "sales_by_store": (
        "",
        [(1, "A,X", "Ann Lee", "4.00"), (2, "A,X", "Ann Lee", "8.01")],
    ),
    "sales_by_film_category": ("", [("Spy", "13.01"), ("Drama", "4.00")]),
    "genre_recommendations": ("", [(1, 1, "Spy", 3, 1), (2, 1, "Spy", 1, 2)]),
    "category_stock_vs_demand": (
        "",
        [
            (1, "Drama", 1, 2, "4.00", "4.00", True),
            (1, "Spy", 2, 2, "4.00", "2.00", True),
            (2, "Spy", 1, 2, "8.01", "8.01", False),
            (3, "Spy", 1, 1, "1.00", "1.00", False),
        ],
    ),
    "store_peak_hours": (
        "",
        [
            (1, 1, "Monday", 10, 2, "66.7"),
            (1, 2, "Monday", 12, 1, "33.3"),
            (2, 1, "Monday", 10, 1, "50.0"),
            (2, 2, "Tuesday", 23, 1, "50.0"),
            (3, 1, "Monday", 11, 1, "100.0"),
        ],
    ),
    "double_charges": ("first_payment_id entries overcharged", [(1, 2, "2.00")]),
    "restrict_delete": (
        "",
        [
            ("film", 3, 3, True),
            ("film", 8, 0, False),
            ("renter", 2, 5, True),
            ("renter", 4, 0, False),
        ],
    ),
    "assign_surrogate_keys": ("seq rental_id staff_id", [(2, 41, 1), (5, 42, None)]),
    "film_text_insert": ("film_id title", [(1, "A"), (2, "A"), (3, "C"), (4, "New")]),
    "film_text_delete": ("film_id", [1, 2]),
    # For audits, only rows with violations are compared.
    "audit_unique_keys": ("", [("rental", "unique", 1, 1), ("store", "unique", 1, 1)]),
    "audit_lookup_keys": ("table_name violations", [("city", 1), ("country", 1)]),
    "audit_domains": ("", [("rental_changes", "staff_id", "not_null", 1)]),
    "audit_foreign_keys": (
        "table_name constraint_name violations",
        [
            ("payment", "customer_id", 1),
            ("rental", "staff_id", 1),
            ("inventory", "film_id", 1),
            ("renter", "address_id", 1),
            ("staff", "store_id", 1),
            ("staff", "address_id", 1),
            ("store", "manager_staff_id", 1),
        ],
    ),
}


def small_chain(builder):
    """Write the test dataset. Foreign key values 7, 8 and 9 have no matching parent row."""
    builder.add("address", city="A", country="X")
    builder.add("address", city="B", country="x")
    builder.add("staff", first_name="Ann", last_name="Lee")
    builder.add(
        "staff", first_name="Bo", last_name="Li", store_id=2, address_id=9, active=False
    )
    builder.add("staff", store_id=7, address_id=2)
    for address_id, manager_id in [(1, 1), (1, 1), (2, 9)]:
        builder.add("store", address_id=address_id, manager_staff_id=manager_id)
    for address_id, active in [(1, True), (1, False), (2, True), (9, False)]:
        builder.add("renter", address_id=address_id, active=active)
    builder.film("Spy", "Drama", title="A", rental_rate="0.99", length=90)
    builder.film("Spy", title="A", rental_rate="0.99", length=91)
    builder.film("Spy", title="C", rental_rate="2.99", rating=None)
    for film_id, store_id in [(1, 1), (2, 2), (3, 3), (3, 1), (9, 1)]:
        builder.copy(film_id, store_id)
    for inventory_id, customer_id, staff_id, rental_date, amounts in [
        (1, 1, 1, "2005-08-01 10:00", ["2.00", "2.00"]),
        (1, 1, 1, "2005-08-01 10:00", []),
        (2, 2, 2, "2005-12-06 23:30", ["6.00", "-0.99"]),
        (2, 1, 9, "2006-01-02 10:00", ["3.00"]),
        (3, 2, 1, "2006-01-02 11:00", ["1.00"]),
        (5, 1, 1, "2005-08-01 12:00", []),
    ]:
        foreign_keys = {
            "inventory_id": inventory_id,
            "customer_id": customer_id,
            "staff_id": staff_id,
        }
        builder.rental(*amounts, rental_date=rental_date, **foreign_keys)
    builder.add("payment", customer_id=9, staff_id=2, amount="2.00")
    offline_insert = {
        "op": "insert",
        "rental_date": "2006-02-16",
        "inventory_id": 1,
        "customer_id": 1,
    }
    builder.add("rental_changes", seq=5, **offline_insert)
    builder.add("rental_changes", seq=2, staff_id=1, **offline_insert)
    builder.add("rental_changes", seq=3, op="delete", rental_id=40)
    builder.add("film_changes", op="delete", old_film_id=3)
    builder.add("film_changes", op="delete", old_film_id=8)
    builder.add("film_changes", op="insert", new_film_id=4, new_title="New")
    return builder.write()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = small_chain(DatasetBuilder(tmp_path_factory.mktemp("chain")))
    queries = discover_queries()

    def collect_report_rows(name):
        result_df = queries[name](spark, tables)
        if "violations" in result_df.columns:
            result_df = result_df.where("violations > 0")
        return collect_rows(result_df, *EXPECTED[name][0].split())

    return dict(zip(EXPECTED, map_concurrently(spark, collect_report_rows, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(results, name):
    assert sorted(results[name], key=repr) == sorted(EXPECTED[name][1], key=repr)
