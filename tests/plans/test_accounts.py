from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart.plans import accounts
from tests.support.results import collect_by_key, collect_rows


def test_balance_includes_late_fees_only_for_returned_rentals(spark, shop):
    shop.copy(shop.film(rental_rate="2.99", rental_duration=3))
    late_customer_id, unreturned_customer_id, _ = shop.customers(3)
    shop.rental(
        "2.99",
        customer_id=late_customer_id,
        rental_date="2005-05-31",
        return_date="2005-06-05",
    )
    shop.rental("2.99", customer_id=unreturned_customer_id, rental_date="2005-05-01")
    shop.add(
        "payment",
        customer_id=late_customer_id,
        amount="3.00",
        payment_date="2005-07-01",
    )
    tables = shop.write()
    effective_date = datetime(2005, 5, 31)

    balances_df = accounts.get_customer_balance(spark, tables, effective=effective_date)
    assert collect_by_key(balances_df, "customer_id", "balance") == {
        1: "2.00",
        2: "0.00",
        3: "0.00",
    }
    single_customer_df = accounts.get_customer_balance(
        spark, tables, customer_id=late_customer_id
    )
    assert collect_rows(single_customer_df) == [
        (late_customer_id, "2.99", "2.00", "5.99", "-1.00")
    ]
    statements_df = accounts.monthly_customer_statements(spark, tables).where(
        "customer_id = 1"
    )
    assert collect_by_key(statements_df, "month", "closing_balance") == {
        "2005-05": "2.00",
        "2005-07": "-1.00",
    }


def test_replacement_cost_is_charged_only_when_enabled_and_copy_is_lost(spark, shop):
    shop.copy(
        shop.film(rental_rate="1.00", rental_duration=3, replacement_cost="20.00")
    )
    rental_periods = [
        ("2005-05-22", None),
        ("2005-05-21", None),
        ("2005-05-01", "2005-05-11"),
        ("2005-05-30", "2005-06-12"),
    ]
    for customer_id, (rental_date, return_date) in zip(
        shop.customers(5), rental_periods
    ):
        shop.rental(
            "1.00",
            customer_id=customer_id,
            rental_date=rental_date,
            return_date=return_date,
        )
    tables = shop.write()
    effective_date = datetime(2005, 5, 31)

    balances_df = accounts.get_customer_balance(
        spark, tables, effective=effective_date, charge_lost_copies=True
    )
    assert collect_by_key(balances_df, "customer_id", "replacements", "balance") == {
        1: ("0.00", "0.00"),
        2: ("20.00", "20.00"),
        3: ("20.00", "27.00"),
        4: ("0.00", "10.00"),
        5: ("0.00", "0.00"),
    }
    assert "replacements" not in accounts.get_customer_balance(spark, tables).columns


def test_reward_requires_strictly_exceeding_both_thresholds_within_month(spark, shop):
    month_start = "2005-12-01"
    month_end = "2005-12-31 23:59:59.999999"
    payments = [
        [(month_start, "2.50"), (month_end, "2.51")],
        [(month_start, "2.50"), (month_end, "2.50")],
        [
            ("2005-11-30 23:59:59", "9.00"),
            (month_start, "9.00"),
            ("2006-01-01", "9.00"),
        ],
    ]
    for customer_id, customer_payments in zip(shop.customers(3), payments):
        for payment_date, amount in customer_payments:
            shop.add(
                "payment",
                customer_id=customer_id,
                payment_date=payment_date,
                amount=amount,
            )
    tables = shop.write()
    criteria = {
        "as_of": date(2006, 1, 31),
        "min_purchases": 1,
        "min_amount": Decimal(5),
    }
    assert collect_rows(
        accounts.rewards_report(spark, tables, **criteria), "customer_id"
    ) == [1]
    assert collect_rows(accounts.rewardee_count(spark, tables, **criteria)) == [
        ("2005-12", 1)
    ]


@pytest.mark.parametrize(
    "minimum", [{"min_purchases": 0}, {"min_amount": Decimal("-0.01")}]
)
def test_non_positive_threshold_raises_before_reading_input(spark, tmp_path, minimum):
    with pytest.raises(ValueError, match="above zero"):
        accounts.rewards_report(spark, tmp_path / "absent", **minimum)
