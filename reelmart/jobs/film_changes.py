"""Convert film change log inserts to typed rows and cascade film id updates to child tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.chains import resolve_final_keys
from reelmart.operators.conform import conform_json
from reelmart.operators.frames import union_all
from reelmart.operators.keys import cascade_update
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.schema import FILM, FILM_TEXT, FOREIGN_KEYS
from reelmart.sources.scratch import materialize
from reelmart.sources.spec import get_referencing_keys
from reelmart.sources.tables import Source, open_tables

# For each child table of `film`, the column that identifies a row within one `film_id`.
CHILD_ID_COLUMNS = {
    "inventory": "inventory_id",
    "film_actor": "actor_id",
    "film_category": "category_id",
}


def conform_table(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Conform the distributors' new records to the film schema, applying column defaults.

    Publishes `new_films`, and `quarantine` with the raw text and failure reasons of records that
    cannot be cast. Domain constraints are not checked here; `film_changes_apply` does that.
    """
    inserts = (
        open_tables(spark, source)
        .film_changes.where(F.col("op") == "insert")
        .select(
            "seq",
            *(F.col(f"new_{name}").alias(name) for name in FILM_TEXT.columns),
            F.col("changed_at").alias("last_update"),
            "new_fields",
        )
        .distinct()
    )
    json_fields = [field for field in FILM.fields if field.name not in inserts.columns]
    conformed = materialize(conform_json(inserts, "new_fields", json_fields))
    is_valid = F.size("reasons") == 0
    tables = {
        "new_films": conformed.where(is_valid).select("seq", *FILM.columns),
        "quarantine": conformed.where(~is_valid).select(*inserts.columns, "reasons"),
    }
    return OutputFolder(spark, output).publish(tables)["new_films"]


def cascade_key_update(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Cascade chained film id updates to the tables that reference `film`.

    Publishes the child tables in full with their final film ids, and returns the remapped rows.
    Use this when `film` itself is rekeyed elsewhere; `film_changes_apply` updates `film` together
    with its child tables.
    """
    db = open_tables(spark, source)
    key_changes = (
        db.film_changes.where(F.col("op") == "update")
        .where(F.col("old_film_id") != F.col("new_film_id"))
        .select(
            "seq",
            F.col("old_film_id").alias("old_key"),
            F.col("new_film_id").alias("new_key"),
        )
        .distinct()
    )
    key_map = materialize(resolve_final_keys(key_changes))
    child_tables = cascade_update(
        db, get_referencing_keys(FOREIGN_KEYS, FILM.name), key_map
    )
    OutputFolder(spark, output).publish(child_tables)
    original_rows = union_all(
        db[name].select(
            F.lit(name).alias("table_name"),
            F.col(CHILD_ID_COLUMNS[name]).alias("child_id"),
            F.col("film_id").alias("old_film_id"),
        )
        for name in child_tables
    )
    film_id_map = key_map.toDF("old_film_id", "new_film_id")
    return original_rows.join(film_id_map, "old_film_id").select(
        *original_rows.columns, "new_film_id"
    )
