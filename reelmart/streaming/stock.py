"""Streaming availability and current renter of each inventory item from the rental changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.changelog import IS_DELETED, latest_per_key
from reelmart.operators.frames import union_all
from reelmart.plans import facts
from reelmart.plans.stock import copy_status
from reelmart.sources.publishing import DraftVersion, Output, OutputFolder
from reelmart.sources.schema import INVENTORY, RENTAL
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, open_tables
from reelmart.streaming.sink import PublishingSink
from reelmart.streaming.state import read_rows_for_batch_keys


def inventory_status_stream(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update `inventory_status`: whether each item is in stock and who has it.

    The streaming state holds the change with the highest `seq` for each changed rental. A second
    table, `open_rentals`, is derived from it. Status is recomputed only for the inventory items
    affected by a micro-batch.
    """
    db = open_tables(spark, source)
    inventory_ids = db.inventory.select("inventory_id")

    def apply_batch(changes: DataFrame, draft: DraftVersion) -> None:
        previous_open_rentals = draft["open_rentals"]
        changes = draft.patch("open_rentals", changes, RENTAL.key)
        changed_rentals = union_all(
            [
                changes,
                read_rows_for_batch_keys(previous_open_rentals, changes, RENTAL.key),
            ]
        )
        candidate_ids = materialize(changed_rentals.select("inventory_id").distinct())
        known_ids = draft["inventory_status"].select("inventory_id")
        affected_ids = materialize(
            read_rows_for_batch_keys(known_ids, candidate_ids, INVENTORY.key)
        )
        status = copy_status(
            affected_ids,
            read_rows_for_batch_keys(
                draft["open_rentals"], affected_ids, INVENTORY.key
            ),
        )
        draft.patch("inventory_status", status, INVENTORY.key)

    sink = PublishingSink(OutputFolder(spark, output), apply_batch)
    open_rentals = facts.open_rentals(db)
    sink.seed(
        {
            "open_rentals": open_rentals,
            "inventory_status": copy_status(inventory_ids, open_rentals),
        }
    )
    latest_changes = _get_latest_changes(db.stream("rental_changes", files_per_batch))
    return sink.run(latest_changes, interval, "update")["inventory_status"]


def _get_latest_changes(changelog: DataFrame) -> DataFrame:
    """Return the latest change per rental as an `open_rentals` row.

    `IS_DELETED` is true if the rental was returned or deleted.
    """
    is_closed = (F.col("op") == "delete") | F.col("return_date").isNotNull()
    changes = changelog.where(
        F.col("op").isin("insert", "update", "delete") & F.col("rental_id").isNotNull()
    ).select(
        "seq",
        "rental_id",
        "rental_date",
        "inventory_id",
        "customer_id",
        is_closed.alias(IS_DELETED),
    )
    return latest_per_key(changes, RENTAL.key, "seq").drop("seq")
