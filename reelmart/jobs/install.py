"""Load the rental database from exported files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.jobs.film_text import select_film_text
from reelmart.operators import constraints
from reelmart.operators.frames import create_literal_df
from reelmart.plans.sql_names import register_sql_names
from reelmart.session import map_concurrently
from reelmart.sources.layout import (
    BucketLayout,
    choose_bucket_count,
    transaction_layouts,
)
from reelmart.sources.publishing import (
    DraftVersion,
    Output,
    OutputFolder,
    read_published,
)
from reelmart.sources.schema import FILM_TEXT, FOREIGN_KEYS, SNAPSHOT_SPECS
from reelmart.sources.spec import TableSpec
from reelmart.sources.tables import Source, open_tables

LOAD_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_rejected bigint, rows_loaded bigint"
)


def database_install(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the ten tables into a fresh database, attach it to the session and return row counts.

    A missing or mistyped column fails the job before anything is written. Rows that violate a
    length, range or allowed-values constraint go to `TABLE_rejected` with their reasons. Key
    constraints are not enforced on load; `repeated_keys` and `orphans` report violations
    afterwards. All tables replace the previous install atomically, so an interrupted job exposes
    no partial data and is safe to rerun.

    Rentals and payments are partitioned by month to enable partition pruning, and bucketed by
    `rental_id` so that they join without a shuffle.
    """
    db = open_tables(spark, source)
    map_concurrently(spark, db.check_columns, (spec.name for spec in SNAPSHOT_SPECS))
    folder = OutputFolder(spark, output)
    draft = folder.draft()
    layouts = transaction_layouts(choose_bucket_count(db.rental, db.payment))
    load_counts = map_concurrently(
        spark,
        lambda spec: _load(draft, spec, db[spec.name], layouts.get(spec.name)),
        SNAPSHOT_SPECS,
    )
    film_count = draft["film"].count()
    draft.put_all(
        {
            "repeated_keys": constraints.count_duplicate_keys(draft, SNAPSHOT_SPECS),
            "orphans": constraints.count_orphans(draft, FOREIGN_KEYS),
            FILM_TEXT.name: select_film_text(draft["film"]),
            "load_report": create_literal_df(
                spark,
                [*load_counts, (FILM_TEXT.name, film_count, 0, film_count)],
                LOAD_REPORT_SCHEMA,
            ),
        }
    )
    installed = draft.publish()
    attach_database(spark, folder.path)
    return installed["load_report"]


def attach_database(spark: SparkSession, output: str | os.PathLike) -> None:
    """Register an installed database's tables, views and routines for use in Spark SQL."""
    installed = read_published(spark, output)
    register_sql_names(spark, installed.as_tables())
    installed[FILM_TEXT.name].createOrReplaceTempView(FILM_TEXT.name)


def _load(
    draft: DraftVersion, spec: TableSpec, df: DataFrame, layout: BucketLayout | None
) -> tuple[str, int, int, int]:
    """Write valid and rejected rows; return the table name and read, rejected and loaded counts."""
    df = df.select(*spec.columns)
    rows_read, rows_rejected = df.count(), 0
    if rules := constraints.build_domain_rules(spec):
        validated = df.withColumn("reasons", constraints.violated_rules(rules))
        rows_rejected = draft.put(
            f"{spec.name}_rejected", validated.where(F.size("reasons") > 0)
        ).count()
        df = validated.where(F.size("reasons") == 0).drop("reasons")
    return spec.name, rows_read, rows_rejected, draft.put(spec.name, df, layout).count()
