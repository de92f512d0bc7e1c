"""Customer balances, monthly statements and reward eligibility."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import sum_columns
from reelmart.functions.dates import (
    days_between,
    format_month,
    month_start,
    timestamp_ntz_literal,
)
from reelmart.functions.money import from_cents, to_cents
from reelmart.operators.frames import filter_by_values, union_all
from reelmart.plans import facts
from reelmart.policy import LATE_FEE_CENTS_PER_DAY, SNAPSHOT_DATE
from reelmart.sources.tables import Source, Tables, open_tables

LEDGER_COLUMNS = ["rent_fees", "late_fees", "payments"]

# The monthly payment count and total that a customer must exceed to earn a reward.
MIN_PURCHASES = 7
MIN_AMOUNT = Decimal("20.00")


def get_customer_balance(
    spark: SparkSession,
    source: Source,
    *,
    effective: datetime = datetime(2005, 12, 31, 23, 59, 59),
    customer_id: int | None = None,
    charge_lost_copies: bool = False,
) -> DataFrame:
    """Return the balance of every customer, or just `customer_id`, as of `effective` (inclusive).

    With `charge_lost_copies`, the balance includes `replacements`: the replacement cost of each
    copy that was overdue long enough by then to count as lost, even if it was returned.
    """
    db = open_tables(spark, source)
    amount_cols = LEDGER_COLUMNS
    balance = _balance_due()
    if charge_lost_copies:
        amount_cols = [*LEDGER_COLUMNS, "replacements"]
        balance = balance + F.col("replacements")
    customer_totals = (
        ledger(db, lost_by=effective if charge_lost_copies else None)
        .where(F.col("month") <= month_start(effective))
        .where(F.col("booked_at") <= timestamp_ntz_literal(effective))
        .groupBy("customer_id")
        .agg(*sum_columns(*amount_cols))
    )
    return (
        filter_by_values(db.renter.select("customer_id"), customer_id=customer_id)
        .join(customer_totals, "customer_id", "left")
        .fillna(0, amount_cols)
        .select(
            "customer_id",
            *_amount_columns(amount_cols),
            from_cents(balance).alias("balance"),
        )
    )


def monthly_customer_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's charges, payments and closing balance for each month with activity."""
    db = open_tables(spark, source)
    # The window runs after aggregation, so it has one row per month regardless of ledger size.
    running_total_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        ledger(db)
        .groupBy("customer_id", "month")
        .agg(*sum_columns(*LEDGER_COLUMNS))
        .join(db.renter.select("customer_id"), "customer_id")
        .withColumn(
            "closing_balance",
            from_cents(F.sum(_balance_due()).over(running_total_window)),
        )
        .select(
            "customer_id",
            format_month("month").alias("month"),
            *_amount_columns(),
            "closing_balance",
        )
    )


def rewards_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    min_purchases: int = MIN_PURCHASES,
    min_amount: Decimal = MIN_AMOUNT,
) -> DataFrame:
    """Return customers whose payments in the month before `as_of` strictly exceed both minimums."""
    if min_purchases <= 0 or min_amount <= 0:
        raise ValueError("min_purchases and min_amount must both be above zero")
    db = open_tables(spark, source)
    eligible_customers = (
        db.dated("payment", start=month_start(as_of, -1), end=month_start(as_of))
        .groupBy("customer_id")
        .agg(*facts.payment_totals())
        .where((F.col("payments") > min_purchases) & (from_cents("cents") > min_amount))
    )
    return db.renter.join(eligible_customers, "customer_id", "left_semi")


def rewardee_count(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    min_purchases: int = MIN_PURCHASES,
    min_amount: Decimal = MIN_AMOUNT,
) -> DataFrame:
    """Return one row with the `month` covered by `rewards_report` and its count of `rewardees`."""
    rewardees = rewards_report(
        spark, source, as_of=as_of, min_purchases=min_purchases, min_amount=min_amount
    )
    month = format_month(F.lit(month_start(as_of, -1)))
    return rewardees.agg(month.alias("month"), F.count("*").alias("rewardees"))


def ledger(db: Tables, lost_by: datetime | None = None) -> DataFrame:
    """Return one row per charge or payment.

    The columns are `customer_id`, `booked_at`, `month` and the `LEDGER_COLUMNS` in cents. A rental
    is posted at checkout, together with the full late fee it eventually incurs. Open rentals incur
    no late fee. `lost_by` adds `replacements` for the copies considered lost by that time.
    """
    rental_terms = facts.inventory_with_film(
        db, "rental_rate", "rental_duration", "replacement_cost"
    )
    rental_terms = rental_terms.withColumn("rent_fees", to_cents("rental_rate"))
    rentals = db.with_month("rental").withColumn("days_kept", facts.days_kept())
    charges = rentals.join(rental_terms, "inventory_id").select(
        "customer_id",
        F.col("rental_date").alias("booked_at"),
        "month",
        "rent_fees",
        (facts.days_late() * LATE_FEE_CENTS_PER_DAY).alias("late_fees"),
        *([_replacement_fees(lost_by)] if lost_by else []),
    )
    payments = db.with_month("payment").select(
        "customer_id",
        F.col("payment_date").alias("booked_at"),
        "month",
        to_cents("amount").alias("payments"),
    )
    return union_all([charges, payments]).fillna(0, LEDGER_COLUMNS)


def _replacement_fees(as_of: datetime) -> Column:
    days_rented = days_between(
        "rental_date", F.least("return_date", timestamp_ntz_literal(as_of))
    )
    days_overdue = F.greatest(
        days_rented.cast("bigint") - F.col("rental_duration"), F.lit(0)
    )
    return facts.replacement_cents(days_overdue).alias("replacements")


def _balance_due() -> Column:
    return F.col("rent_fees") + F.col("late_fees") - F.col("payments")


def _amount_columns(column_names: Sequence[str] = LEDGER_COLUMNS) -> list[Column]:
    return [from_cents(name).alias(name) for name in column_names]
