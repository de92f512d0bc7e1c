"""Sync `film_text`, the searchable copy of the catalogue, with the film change log."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.chains import resolve_key_chains
from reelmart.operators.changelog import IS_DELETED, latest_per_key, apply_changes
from reelmart.operators.frames import union_all
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.schema import FILM_TEXT
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables


def film_text_sync(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Apply all logged changes in `seq` order and publish the resulting `film_text`."""
    db = open_tables(spark, source)
    synced = apply_edits(select_film_text(db.film), db.film_changes, null_safe)
    return OutputFolder(spark, output).publish({"film_text": synced})["film_text"]


def film_text_insert(spark: SparkSession, source: Source) -> DataFrame:
    """Preview `film_text` with only the logged inserts applied."""
    return _preview_operation(open_tables(spark, source), "insert")


def film_text_update(spark: SparkSession, source: Source) -> DataFrame:
    """Preview `film_text` with only the logged updates applied, in `seq` order.

    An update overwrites the row matching its old id at that point in the log, and is a no-op if
    none matches. A row rekeyed to an existing id replaces that row, so the row count never grows.
    """
    db = open_tables(spark, source)
    old_id = F.col("old_film_id")
    new_id = F.col("new_film_id")
    updates = db.film_changes.where(
        (F.col("op") == "update") & _has_text_changes(null_safe=False)
    )
    key_changes = (
        updates.where(old_id != new_id).select("seq", old_id, new_id).distinct()
    )
    key_map = resolve_key_chains(key_changes.toDF("seq", "old_key", "new_key"))
    key_map = key_map.withColumnRenamed("old_key", "film_id")
    mapped_films = materialize(
        select_film_text(db.film).join(key_map, "film_id", "left")
    )
    final_key_updates = updates.join(
        mapped_films.select(F.col("last_seq").alias("seq")).distinct(), "seq"
    )
    after_images = union_all(
        [final_key_updates, updates.where(old_id == new_id)]
    ).select("seq", *(F.col(f"new_{name}").alias(name) for name in FILM_TEXT.columns))
    history = union_all(
        [select_film_text(mapped_films.where(F.isnull("new_key"))), after_images]
    )
    latest = latest_per_key(
        history.withColumn("seq", F.struct("seq")), FILM_TEXT.key, "seq"
    )
    final_ids = mapped_films.select(
        F.coalesce("new_key", "film_id").alias("film_id")
    ).distinct()
    return select_film_text(latest.join(final_ids, "film_id"))


def film_text_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Preview `film_text` with only the logged deletes applied."""
    return _preview_operation(open_tables(spark, source), "delete")


def select_film_text(films: DataFrame) -> DataFrame:
    """Select the searchable columns of the catalogue."""
    return films.select(*FILM_TEXT.columns)


def apply_edits(
    film_text: DataFrame, changes: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Apply a change log to `film_text`, tolerating out-of-order and duplicate changes."""
    return apply_changes(
        film_text, get_latest_effects(changes, null_safe), FILM_TEXT.key
    )


def get_latest_effects(changes: DataFrame, null_safe: bool = False) -> DataFrame:
    """Return the latest upsert or tombstone (`IS_DELETED`) for each film id, with its `seq`.

    An insert upserts its after image and a delete removes its old id. An update does both, if id,
    title or description differs. No effect depends on the existing row, so the latest one per id
    determines the result and chained id changes do not need to be resolved.

    By default a change from or to null is not detected, so a description that is only set or
    cleared is not synced. Set `null_safe` to detect these changes.
    """
    is_text_update = (F.col("op") == "update") & _has_text_changes(null_safe)
    is_key_change = is_text_update & _is_column_changed("film_id", null_safe=True)
    upsert = F.when(
        (F.col("op") == "insert") | is_text_update,
        _build_effect_struct("new", removed=False),
    )
    tombstone = F.when(
        (F.col("op") == "delete") | is_key_change,
        _build_effect_struct("old", removed=True),
    )
    effects = changes.select("seq", F.inline(F.array(upsert, tombstone)))
    return latest_per_key(
        effects.where(F.col("film_id").isNotNull()), FILM_TEXT.key, "seq"
    )


def _preview_operation(db: Tables, op: str) -> DataFrame:
    return apply_edits(
        select_film_text(db.film), db.film_changes.where(F.col("op") == op)
    )


def _has_text_changes(null_safe: bool) -> Column:
    return reduce(
        or_, (_is_column_changed(name, null_safe) for name in FILM_TEXT.columns)
    )


def _is_column_changed(name: str, null_safe: bool) -> Column:
    old = F.col(f"old_{name}")
    new = F.col(f"new_{name}")
    return ~old.eqNullSafe(new) if null_safe else old != new


def _build_effect_struct(prefix: str, removed: bool) -> Column:
    def text_column(name: str) -> Column:
        return (
            F.lit(None).cast("string") if removed else F.col(f"{prefix}_{name}")
        ).alias(name)

    film_id = F.col(f"{prefix}_film_id").alias("film_id")
    return F.struct(
        film_id,
        text_column("title"),
        text_column("description"),
        F.lit(removed).alias(IS_DELETED),
    )
