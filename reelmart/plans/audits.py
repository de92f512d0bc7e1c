"""Data quality checks against declared constraints. Handling violations is left to the caller."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import from_cents, to_cents
from reelmart.operators import constraints
from reelmart.operators.frames import union_all
from reelmart.operators.keys import count_blocking_children
from reelmart.sources import normalized, schema
from reelmart.sources.spec import get_referencing_keys
from reelmart.sources.tables import Source, Tables, open_tables


def audit_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates of every primary and unique key in the snapshots and both changelogs."""
    db = open_tables(spark, source)
    return constraints.count_duplicate_keys(
        db, (*schema.SNAPSHOT_SPECS, *schema.CHANGELOG_SPECS)
    )


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned rows for every foreign key. Null foreign keys are not violations."""
    return constraints.count_orphans(open_tables(spark, source), schema.FOREIGN_KEYS)


def audit_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count length, range and allowed-value violations, and rental changes missing a value."""
    db = open_tables(spark, source)
    domain_violations = [
        constraints.count_rule_violations(spec.name, db[spec.name], rules)
        for spec in schema.SNAPSHOT_SPECS
        if (rules := constraints.build_domain_rules(spec))
    ]
    upserts = db.rental_changes.where(F.col("op").isin("insert", "update"))
    not_null_rules = constraints.build_not_null_rules(
        field
        for field in schema.RENTAL.fields
        if field.name in schema.RENTAL_VALUE_COLUMNS
    )
    return union_all(
        [
            *domain_violations,
            constraints.count_rule_violations(
                "rental_changes", upserts, not_null_rules
            ),
        ]
    )


def audit_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count actor, category, city and country ids that have conflicting names across rows."""
    lookups = normalized.extract_lookups(open_tables(spark, source))
    return constraints.count_duplicate_keys(lookups, normalized.DENORMALIZED_LOOKUPS)


def double_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate charges: the same customer, rental, amount and timestamp under several ids.

    No key constraint catches these, and every revenue report includes them. `overcharged` is the
    total of all entries after the first.
    """
    charges = open_tables(spark, source).payment.where(F.col("amount") > 0)
    return (
        charges.groupBy("customer_id", "rental_id", "amount", "payment_date")
        .agg(
            F.min("payment_id").alias("first_payment_id"), F.count("*").alias("entries")
        )
        .where(F.col("entries") > 1)
        .withColumn(
            "overcharged", from_cents(to_cents("amount") * (F.col("entries") - 1))
        )
    )


def audit_normalized_export(
    spark: SparkSession, export_dir: str | os.PathLike
) -> DataFrame:
    """Count key, foreign key, domain and NOT NULL violations in a 16-table normalized export."""
    tables = normalized.read_normalized(spark, export_dir)
    specs = normalized.NORMALIZED_SPECS
    duplicate_keys = constraints.count_duplicate_keys(tables, specs)
    orphans = constraints.count_orphans(tables, normalized.FOREIGN_KEYS)
    rule_violations = (
        constraints.count_rule_violations(
            spec.name,
            tables[spec.name],
            constraints.build_domain_rules(spec)
            + constraints.build_not_null_rules(spec.fields),
        )
        for spec in specs
    )
    return union_all(
        [
            duplicate_keys.withColumnRenamed("constraint_name", "rule"),
            orphans.withColumnRenamed("constraint_name", "column_name").withColumn(
                "rule", F.lit("foreign_key")
            ),
            *rule_violations,
        ]
    ).select("table_name", "column_name", "rule", "violations")


def restrict_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Check which inactive customers and films marked for deletion are referenced before a purge."""
    db = open_tables(spark, source)
    inactive_customers = db.renter.where(~F.col("active")).select("customer_id")
    films_to_delete = db.film_changes.where(F.col("op") == "delete").select(
        "old_film_id"
    )
    return check_deletion(db, "renter", inactive_customers).unionByName(
        check_deletion(db, "film", films_to_delete)
    )


def check_deletion(db: Tables, parent_table: str, keys: DataFrame) -> DataFrame:
    """Count the child rows that block deleting each parent key in the single-column `keys`."""
    blocking_counts = count_blocking_children(
        db, get_referencing_keys(schema.FOREIGN_KEYS, parent_table), keys
    )
    return blocking_counts.select(F.lit(parent_table).alias("parent_table"), "*")
