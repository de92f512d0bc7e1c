"""Apply the point-of-sale (POS) change log to the rental table.

`rental_changes_apply` runs the full pipeline. The other three jobs each run a single step,
without validation.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import failed_checks
from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.operators.changelog import (
    IS_DELETED,
    latest_per_key,
    merge_with_last_update,
)
from reelmart.operators.constraints import repeated_keys
from reelmart.operators.frames import create_literal_df
from reelmart.operators.keys import remap_keys, set_null_on_delete, with_surrogate_keys
from reelmart.sources.layout import choose_bucket_count, transaction_layouts
from reelmart.sources.publishing import DraftVersion, Output, OutputFolder, Version
from reelmart.sources.schema import (
    FOREIGN_KEYS,
    PAYMENT,
    RENTAL,
    RENTAL_MARKS,
    RENTAL_VALUE_COLUMNS,
)
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

RENTAL_FOREIGN_KEYS = [fk for fk in FOREIGN_KEYS if fk.child == RENTAL.name]
APPLY_INPUT_TABLES = [
    "rental",
    "payment",
    "rental_changes",
    *(fk.parent for fk in RENTAL_FOREIGN_KEYS),
]


def rental_changes_apply(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate the log, assign ids to offline checkouts, upsert and delete; return `rental`.

    For each rental, the valid change with the highest `seq` wins. Publishes atomically:

    - `rental`, with `last_update` set to the change's timestamp only where a value changed;
    - `payment`, with `rental_id` set to null for deleted rentals;
    - `quarantine`, the invalid changes with their failure reasons;
    - `double_entries`, the duplicate checkouts in the result;
    - `rental_marks`, the high-water mark of applied changes for each rental.

    A run on these tables skips stale and already applied changes, so a growing log can be applied
    incrementally. The job is a no-op if the input fingerprint matches the published version.
    """
    db = open_tables(spark, source)
    folder = OutputFolder(spark, output)
    input_fingerprint = db.fingerprint(APPLY_INPUT_TABLES)
    published = folder.current()
    if published.labels.get("inputs") != input_fingerprint:
        change_set = judge_till_changes(db)
        draft = folder.draft()
        change_set.write(draft, quarantine=change_set.refused)
        draft.put("double_entries", repeated_keys(draft["rental"], RENTAL.unique))
        published = draft.publish(inputs=input_fingerprint)
    return published.as_tables().rental


@dataclass(frozen=True)
class RentalChangeSet:
    """A validated change log and the tables it applies to.

    `valid` holds the pending changes: the columns of `rental`, `seq`, `IS_DELETED`, and
    `offline_seq` for offline checkouts that were assigned an id in this run.
    """

    db: Tables
    valid: DataFrame
    refused: DataFrame

    def write(self, draft: DraftVersion, **extra_tables: DataFrame) -> None:
        """Write the updated rentals, payments and high-water marks, plus any extras, to a draft."""
        db = self.db
        latest_changes = materialize(latest_per_key(self.valid, RENTAL.key, "seq"))
        deleted_ids = _get_existing_rental_ids(
            db, latest_changes.where(F.col(IS_DELETED))
        )
        watermarks = db.kept(RENTAL_MARKS).union(
            latest_changes.select("rental_id", "seq", "offline_seq")
        )
        tables = {
            "rental": merge_with_last_update(
                db.rental, latest_changes, RENTAL.key
            ).drop("action"),
            "payment": set_null_on_delete(db.payment, "rental_id", deleted_ids).drop(
                "detached"
            ),
            RENTAL_MARKS.name: watermarks.groupBy("rental_id").agg(
                F.max("last_seq").alias("last_seq"),
                F.max("offline_seq").alias("offline_seq"),
            ),
        }
        draft.put_all(
            tables | extra_tables,
            transaction_layouts(choose_bucket_count(db.rental, db.payment)),
        )


def judge_till_changes(db: Tables, ids_above: int | None = None) -> RentalChangeSet:
    """Validate the log, drop stale or already applied changes, and assign ids to offline checkouts.

    New ids are greater than every id in use, and greater than `ids_above` if given.
    """
    db = _reassign_conflicting_ids(db)
    watermarks = db.kept(RENTAL_MARKS)
    validated = materialize(validate_changes(db))
    is_valid = F.size("reasons") == 0
    is_offline = F.isnull("rental_id")
    changes = validated.where(is_valid).select(
        "seq",
        "rental_id",
        *RENTAL_VALUE_COLUMNS,
        F.col("changed_at").alias("last_update"),
        (F.col("op") == "delete").alias(IS_DELETED),
        F.when(is_offline, F.col("seq")).alias("offline_seq"),
    )
    is_stale = (changes.rental_id == watermarks.rental_id) & (
        changes.seq <= watermarks.last_seq
    )
    keyed_changes = changes.where(~is_offline).join(watermarks, is_stale, "left_anti")
    offline_inserts = changes.where(is_offline).join(
        watermarks, "offline_seq", "left_anti"
    )
    pending_changes = keyed_changes.unionByName(
        _assign_offline_ids(db, offline_inserts, ids_above)
    )
    return RentalChangeSet(db, pending_changes, validated.where(~is_valid))


def assign_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive ids to offline checkouts, in `seq` order, above every id in use."""
    db = open_tables(spark, source)
    offline_inserts = db.rental_changes.where(
        (F.col("op") == "insert") & F.isnull("rental_id")
    )
    return _assign_offline_ids(
        db,
        materialize(
            offline_inserts.select("seq", "rental_id", *RENTAL_VALUE_COLUMNS).distinct()
        ),
    )


def upsert_with_last_update(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_time: datetime = datetime(2006, 3, 1),
) -> DataFrame:
    """Upsert each rental's latest insert or update; changed rows get `run_time` as `last_update`.

    Publishes `rental` with an extra column `action`: inserted, updated or unchanged.
    """
    db = open_tables(spark, source)
    upserts = db.rental_changes.where(_is_upsert() & F.col("rental_id").isNotNull())
    latest = latest_per_key(
        upserts.select("seq", "rental_id", *RENTAL_VALUE_COLUMNS), RENTAL.key, "seq"
    )
    timestamped = latest.withColumn("last_update", timestamp_ntz_literal(run_time))
    merged = merge_with_last_update(db.rental, timestamped, RENTAL.key)
    published = _publish_fact_table(OutputFolder(spark, output), db, {"rental": merged})
    return published["rental"].drop(RENTAL.month_column)


def delete_rentals_set_null(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Delete every rental with a logged delete, and set `rental_id` to null on its payments.

    Publishes `rental` and `payment` atomically. Returns the payments with a `detached` flag.
    """
    db = open_tables(spark, source)
    deleted_ids = _get_existing_rental_ids(
        db, db.rental_changes.where(F.col("op") == "delete")
    )
    tables = {
        "rental": db.rental.join(deleted_ids, "rental_id", "left_anti"),
        "payment": set_null_on_delete(db.payment, "rental_id", deleted_ids),
    }
    published = _publish_fact_table(OutputFolder(spark, output), db, tables)
    return published["payment"].drop(PAYMENT.month_column)


def validate_changes(db: Tables) -> DataFrame:
    """Deduplicate the log, drop heartbeats and list each change's failed checks in `reasons`."""
    changes = db.rental_changes.where(F.col("op") != "heartbeat").distinct()
    checks = [
        (~F.col("op").isin("insert", "update", "delete"), "op: unknown"),
        (
            F.col("op").isin("update", "delete") & F.isnull("rental_id"),
            "rental_id: missing",
        ),
        (_is_upsert() & F.isnull("rental_date"), "rental_date: missing"),
    ]
    joined = changes
    for fk in RENTAL_FOREIGN_KEYS:
        child_key = F.col(fk.column)
        parent_key = F.col(f"known_{fk.column}")
        parents = db[fk.parent].select(F.col(fk.parent_key).alias(f"known_{fk.column}"))
        # Replace null join keys with `seq` to avoid skew; any match for those rows is ignored.
        joined = joined.join(
            parents, F.coalesce(child_key, "seq") == parent_key, "left"
        )
        checks += [
            (_is_upsert() & child_key.isNull(), f"{fk.column}: missing"),
            (
                _is_upsert() & child_key.isNotNull() & parent_key.isNull(),
                f"{fk.column}: unknown",
            ),
        ]
    return joined.select(*changes.columns, failed_checks(checks).alias("reasons"))


def _is_upsert() -> Column:
    return F.col("op").isin("insert", "update")


def _assign_offline_ids(
    db: Tables, offline_inserts: DataFrame, ids_above: int | None = None
) -> DataFrame:
    lower_bound = create_literal_df(db.spark, [[ids_above]], "rental_id bigint")
    used_id_dfs = [db.rental, db.rental_changes, db.kept(RENTAL_MARKS), lower_bound]
    return with_surrogate_keys(offline_inserts, "rental_id", ["seq"], used_id_dfs)


def _reassign_conflicting_ids(db: Tables) -> Tables:
    """Reassign surrogate ids from earlier runs that collide with ids since issued by the POS."""
    watermarks = db.kept(RENTAL_MARKS)
    inserted_ids = (
        db.rental_changes.where(F.col("op") == "insert").select("rental_id").distinct()
    )
    conflicts = watermarks.where(F.col("offline_seq").isNotNull()).join(
        inserted_ids, "rental_id"
    )
    if conflicts.isEmpty():
        return db
    old_keys = conflicts.select("offline_seq", "rental_id").toDF("seq", "old_key")
    key_map = _assign_offline_ids(db, old_keys).select(
        "old_key", F.col("rental_id").alias("new_key")
    )
    key_map = materialize(key_map)
    table_names = ("rental", "payment", RENTAL_MARKS.name)
    return db.replacing(
        **{name: remap_keys(db[name], "rental_id", key_map) for name in table_names}
    )


def _publish_fact_table(
    folder: OutputFolder, db: Tables, tables: dict[str, DataFrame]
) -> Version:
    """Publish rentals or payments partitioned by month and bucketed, as in an installed database."""
    draft = folder.draft()
    draft.put_all(
        tables, transaction_layouts(choose_bucket_count(db.rental, db.payment))
    )
    return draft.publish()


def _get_existing_rental_ids(db: Tables, changes: DataFrame) -> DataFrame:
    """Return the changed ids that exist in `rental`, materialized for accurate size statistics."""
    changed_ids = changes.select("rental_id").distinct()
    return materialize(
        db.rental.select("rental_id").join(changed_ids, "rental_id", "left_semi")
    )
