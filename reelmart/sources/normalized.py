"""The fully normalized sixteen-table schema, as exported by an operational database.

In this schema, customers are in `customer`, and actors, categories, cities, countries and languages
have their own lookup tables. The reports read a denormalized schema that stores those names in the
tables that reference them. `denormalize` and `extract_lookups` convert between the two.
"""

import os
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources import files, schema
from reelmart.sources.formats import TableFile
from reelmart.sources.schema import ID, LAST_UPDATE, PERSON_NAME, TEXT
from reelmart.sources.spec import Field, TableSpec, get_foreign_keys
from reelmart.sources.tables import Tables


def _lookup_spec(name: str, *fields: Field) -> TableSpec:
    return TableSpec(
        name, (f"{name}_id",), (Field(f"{name}_id", ID), *fields, LAST_UPDATE)
    )


def _normalized_spec(spec: TableSpec, *denormalized_columns: str) -> TableSpec:
    """Return `spec` without its denormalized columns and with `renter` renamed to `customer`."""
    table_renames = {"renter": "customer"}
    fields = tuple(
        replace(field, parent=table_renames.get(field.parent, field.parent))
        for field in spec.fields
        if field.name not in denormalized_columns
    )
    return replace(spec, name=table_renames.get(spec.name, spec.name), fields=fields)


ACTOR = _lookup_spec("actor", *PERSON_NAME)
CATEGORY = _lookup_spec("category", Field("name", TEXT, max_length=25))
CITY = _lookup_spec(
    "city",
    Field("city", TEXT, max_length=50),
    Field("country_id", ID, parent="country"),
)
COUNTRY = _lookup_spec("country", Field("country", TEXT, max_length=50))
LANGUAGE = _lookup_spec("language", Field("name", TEXT, max_length=20))

DENORMALIZED_LOOKUPS = (ACTOR, CATEGORY, CITY, COUNTRY)
LOOKUP_CHILD_SPECS = (
    _normalized_spec(schema.RENTER),
    _normalized_spec(schema.ADDRESS, "city", "country_id", "country"),
    _normalized_spec(schema.FILM_ACTOR, "first_name", "last_name"),
    _normalized_spec(schema.FILM_CATEGORY, "category"),
)
NORMALIZED_SPECS = (
    *DENORMALIZED_LOOKUPS,
    *LOOKUP_CHILD_SPECS,
    LANGUAGE,
    schema.FILM,
    schema.FILM_TEXT,
    schema.INVENTORY,
    schema.STAFF,
    schema.STORE,
    _normalized_spec(schema.RENTAL),
    _normalized_spec(schema.PAYMENT),
)
FOREIGN_KEYS = get_foreign_keys(NORMALIZED_SPECS)


def read_normalized(
    spark: SparkSession, folder: str | os.PathLike
) -> dict[str, DataFrame]:
    """Read all sixteen tables of a normalized export without transforming them."""
    return {
        spec.name: TableFile.find(spark, os.fspath(folder), spec).read()
        for spec in NORMALIZED_SPECS
    }


def open_normalized(spark: SparkSession, folder: str | os.PathLike) -> Tables:
    """Open a normalized export for use as the `source` of any report or job."""
    table_files = [
        TableFile.find(spark, os.fspath(folder), spec)
        for spec in DENORMALIZED_LOOKUPS + LOOKUP_CHILD_SPECS
    ]
    denormalized_dfs = denormalize(
        {table_file.spec.name: table_file.read() for table_file in table_files}
    )
    fingerprint = files.fingerprint_paths(
        spark, [table_file.path for table_file in table_files]
    )
    return Tables(spark, folder, denormalized_dfs, frames_id=fingerprint)


def denormalize(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four denormalized tables that differ from their normalized form.

    An actor or category with no films keeps one row with a null `film_id`. Rows that reference an
    unknown actor, category, city or country are dropped, since their name cannot be resolved.
    """

    def join_bridge_table(
        lookup_df: DataFrame, bridge_table: str, join_key: str
    ) -> DataFrame:
        bridge_df = tables[bridge_table].withColumnRenamed("last_update", "linked_at")
        return lookup_df.join(bridge_df, join_key, "left").withColumn(
            "last_update", F.coalesce("linked_at", "last_update")
        )

    categories_df = tables["category"].withColumnRenamed("name", "category")
    city_country_df = (
        tables["city"].join(tables["country"], "country_id").drop("last_update")
    )
    denormalized_dfs = {
        "renter": tables["customer"],
        "address": tables["address"].join(city_country_df, "city_id"),
        "film_actor": join_bridge_table(tables["actor"], "film_actor", "actor_id"),
        "film_category": join_bridge_table(
            categories_df, "film_category", "category_id"
        ),
    }
    return {
        name: df.select(*schema.SPECS[name].columns)
        for name, df in denormalized_dfs.items()
    }


def extract_lookups(db: Tables) -> dict[str, DataFrame]:
    """Extract lookup tables from the denormalized schema. An ID with two names yields two rows."""
    source_dfs = {
        ACTOR: db.film_actor,
        CATEGORY: db.film_category.withColumnRenamed("category", "name"),
        CITY: db.address,
        COUNTRY: db.address,
    }
    return {
        spec.name: df.groupBy(*spec.columns[:-1]).agg(
            F.max("last_update").alias("last_update")
        )
        for spec, df in source_dfs.items()
    }
