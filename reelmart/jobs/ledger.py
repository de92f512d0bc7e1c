"""Build and query the ledger of charges, payments and outstanding balance per rental."""

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import days_between, timestamp_ntz_literal
from reelmart.functions.money import from_cents, to_cents
from reelmart.plans import facts
from reelmart.policy import LATE_FEE_CENTS_PER_DAY, SNAPSHOT_DATE
from reelmart.sources.layout import BucketLayout, choose_bucket_count
from reelmart.sources.publishing import Output, OutputFolder, read_published
from reelmart.sources.tables import Source, Tables, open_tables


def rental_ledger(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return one row per rental with its charges, payments and `outstanding` balance.

    Open rentals accrue overdue days up to `as_of`. Charges are null if the copy or film is unknown.
    Publishes atomically: `ledger`, bucketed by customer for `customer_ledger`; `rental` and
    `payment`, which join on `rental_id` without a shuffle; and `unassigned_payments`, whose
    `rental_id` is null or matches no rental.
    """
    db = open_tables(spark, source)
    num_buckets = choose_bucket_count(db.rental, db.payment)
    draft = OutputFolder(spark, output).draft()
    fact_tables = {"rental": db.rental, "payment": db.payment}
    draft.put_all(
        fact_tables, dict.fromkeys(fact_tables, BucketLayout("rental_id", num_buckets))
    )
    db = draft.as_tables(over=db)
    has_rental_id = F.col("rental_id").isNotNull()
    orphan_payments = db.payment.where(has_rental_id).join(
        db.rental, "rental_id", "left_anti"
    )
    tables = {
        "ledger": _build_ledger_entries(db, as_of),
        "unassigned_payments": db.payment.where(~has_rental_id).unionByName(
            orphan_payments
        ),
    }
    draft.put_all(tables, {"ledger": BucketLayout("customer_id", num_buckets)})
    return draft.publish(as_of=as_of.isoformat())["ledger"]


def customer_ledger(
    spark: SparkSession, output: str | os.PathLike, customer_id: int
) -> DataFrame:
    """Read one customer's rows from a published ledger, using bucket pruning."""
    return read_published(spark, output)["ledger"].where(
        F.col("customer_id") == customer_id
    )


def _build_ledger_entries(db: Tables, as_of: date) -> DataFrame:
    rental_terms = facts.inventory_with_film(
        db, "rental_duration", "rental_rate", "replacement_cost"
    )
    allowed_days = F.col("rental_duration").cast("bigint")
    days_from_due = (
        days_between(
            "rental_date", F.coalesce("return_date", timestamp_ntz_literal(as_of))
        )
        - allowed_days
    )
    days_overdue = F.when(days_from_due < 0, 0).otherwise(days_from_due)
    charges = {
        "rent_fee": to_cents("rental_rate"),
        "late_fee": days_overdue * LATE_FEE_CENTS_PER_DAY,
        "replacement_charge": facts.replacement_cents(days_overdue),
    }
    return (
        db.rental.join(facts.payment_totals_per_rental(db), "rental_id", "left")
        .fillna(0, ["payments", "cents"])
        .join(rental_terms, "inventory_id", "left")
        .select(
            "rental_id",
            "customer_id",
            "inventory_id",
            days_overdue.cast("int").alias("days_overdue"),
            *(from_cents(cents).alias(name) for name, cents in charges.items()),
            "payments",
            from_cents("cents").alias("paid"),
            from_cents(sum(charges.values()) - F.col("cents")).alias("outstanding"),
        )
    )
