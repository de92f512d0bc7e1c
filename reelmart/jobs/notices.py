"""Build the daily contact list for rentals that are due or overdue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import first_matching_label
from reelmart.functions.dates import truncate_to_day, days_until
from reelmart.functions.money import from_cents, to_cents
from reelmart.plans import facts
from reelmart.policy import LATE_FEE_CENTS_PER_DAY, LOST_AFTER_DURATIONS, SNAPSHOT_DATE
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.tables import Source, Tables, open_tables


def overdue_notices(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Publish `notices` to a subfolder named after `as_of`; a rerun overwrites that date's output.

    An open rental gets a `reminder` the day before it is due, an `overdue` notice with the accrued
    late fee once past due, and a `replace` notice that adds the replacement cost once deemed lost.
    """
    notices = build_daily_notices(open_tables(spark, source), as_of)
    folder = OutputFolder(spark, output).subfolder(as_of.isoformat())
    return folder.publish({"notices": notices}, as_of=as_of.isoformat())["notices"]


def build_daily_notices(db: Tables, as_of: date) -> DataFrame:
    """Return the notices for `as_of`, excluding rentals with no matching customer, copy or film."""
    days_overdue = F.col("days_overdue")
    allowed_days = F.col("rental_duration").cast("bigint")
    is_lost = days_overdue > allowed_days * LOST_AFTER_DURATIONS
    notice_type = first_matching_label(
        [(days_overdue == -1, "reminder"), (is_lost, "replace")], "overdue"
    )
    replacement_cents = F.when(
        notice_type == "replace", to_cents("replacement_cost")
    ).otherwise(0)
    return (
        facts.open_rentals(db)
        .join(facts.copies(db), "inventory_id")
        .join(db.film, "film_id")
        .withColumn("days_overdue", days_until("rental_date", as_of) - allowed_days)
        .where((days_overdue == -1) | (days_overdue > 0))
        .join(db.renter.select("customer_id", "email"), "customer_id")
        .select(
            "rental_id",
            "customer_id",
            "email",
            "title",
            F.date_add(truncate_to_day("rental_date"), "rental_duration").alias(
                "due_date"
            ),
            days_overdue.cast("int").alias("days_overdue"),
            notice_type.alias("notice"),
            from_cents(
                F.greatest(days_overdue, F.lit(0)) * LATE_FEE_CENTS_PER_DAY
            ).alias("late_fee"),
            from_cents(replacement_cents).alias("replacement_charge"),
        )
    )
