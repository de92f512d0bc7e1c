"""Streaming customer recency, frequency and monetary (RFM) measures from rentals and payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import sum_columns
from reelmart.functions.dates import days_until
from reelmart.functions.money import from_cents, to_cents
from reelmart.operators.frames import union_all
from reelmart.policy import SNAPSHOT_DATE
from reelmart.sources.publishing import DraftVersion, Output, OutputFolder
from reelmart.sources.schema import RENTAL, RENTER
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, open_tables
from reelmart.streaming.sink import PublishingSink
from reelmart.streaming.state import merge_increments, read_rows_for_batch_keys

CUSTOMER_MEASURES_SCHEMA = (
    "customer_id bigint, last_rental_date timestamp_ntz, frequency bigint, cents bigint"
)


def customer_rfm_stream(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: date = SNAPSHOT_DATE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update `customer_measures` and return the RFM measures of known customers.

    A payment may arrive before or long after its rental, so a stream-stream join would need
    unbounded executor state. Instead, the `rental_facts` table accumulates the events in one row
    per rental id. Each micro-batch updates that table and applies the resulting deltas to the
    customers' measures.
    """
    db = open_tables(spark, source)
    rentals = db.stream("rental", files_per_batch).select(
        "rental_id", "customer_id", "rental_date"
    )
    payments = db.stream("payment", files_per_batch).select(
        "rental_id", to_cents("amount").alias("cents")
    )
    events = union_all([rentals, payments]).where(F.col("rental_id").isNotNull())
    version = PublishingSink(OutputFolder(spark, output), _apply_events).run(
        events, interval
    )
    return (
        version.get("customer_measures", CUSTOMER_MEASURES_SCHEMA)
        .join(db.renter, "customer_id", "left_semi")
        .select(
            "customer_id",
            "last_rental_date",
            days_until("last_rental_date", as_of).alias("recency_days"),
            "frequency",
            from_cents("cents").alias("monetary"),
        )
    )


def _apply_events(events: DataFrame, draft: DraftVersion) -> None:
    if "rental_facts" in draft:
        batch_facts = materialize(_aggregate_events_by_rental(events))
        old_facts = materialize(
            read_rows_for_batch_keys(draft["rental_facts"], batch_facts, RENTAL.key)
        )
        new_facts = draft.patch(
            "rental_facts",
            _aggregate_events_by_rental(old_facts.unionByName(batch_facts)),
            RENTAL.key,
        )
        deltas = _customer_measure_deltas(new_facts, 1).unionByName(
            _customer_measure_deltas(old_facts, -1)
        )
    else:
        deltas = _customer_measure_deltas(
            draft.put("rental_facts", _aggregate_events_by_rental(events)), 1
        )
    increments = deltas.groupBy("customer_id").agg(*_merge_aggregations())
    merge_increments(
        draft, "customer_measures", increments, RENTER.key, _merge_aggregations()
    )


def _aggregate_events_by_rental(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per rental id.

    `customer_id` is null until the rental arrives, and `cents` is null until a payment arrives.
    """
    return events.groupBy("rental_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("rental_date").alias("rental_date"),
        F.sum("cents").alias("cents"),
    )


def _customer_measure_deltas(rental_facts: DataFrame, sign: int) -> DataFrame:
    """Return each paid rental's contribution to its customer's measures; `sign` -1 retracts it."""
    return rental_facts.dropna(subset=["customer_id", "cents"]).select(
        "customer_id",
        F.col("rental_date").alias("last_rental_date"),
        F.lit(sign).alias("frequency"),
        (F.col("cents") * sign).alias("cents"),
    )


def _merge_aggregations() -> list[Column]:
    return [
        F.max("last_rental_date").alias("last_rental_date"),
        *sum_columns("frequency", "cents"),
    ]
