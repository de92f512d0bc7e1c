"""Validate tables against their declared key and column constraints."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import failed_checks, sum_columns
from reelmart.operators.frames import constant_array, union_all
from reelmart.sources.spec import Field, ForeignKey, TableSpec


class Rule(NamedTuple):
    """A column constraint and the predicate that is true when a row violates it."""

    column: str
    name: str
    is_broken: Column


def build_domain_rules(spec: TableSpec) -> list[Rule]:
    """Build a table's length, range and allowed-value rules. Nulls do not violate them."""
    return [rule for field in spec.fields for rule in _field_domain_rules(field)]


def build_not_null_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build a `not_null` rule for each non-nullable field."""
    return [
        Rule(field.name, "not_null", F.isnull(field.name))
        for field in fields
        if not field.nullable
    ]


def violated_rules(rules: Iterable[Rule]) -> Column:
    """The rules that a row breaks, each written like `title: length`."""
    return failed_checks(
        (rule.is_broken, f"{rule.column}: {rule.name}") for rule in rules
    )


def count_rule_violations(
    table_name: str, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single scan."""
    counts = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count_if(rule.is_broken).alias("violations"),
        )
        for rule in rules
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `occurrences`, ignoring keys that contain a null."""
    return (
        df.select(*key_cols)
        .dropna()
        .groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def count_duplicate_keys(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> DataFrame:
    """Count duplicated values, and rows beyond the first of each, per primary and unique key.

    Keys with the same data types share one shuffle, even across tables.
    """
    key_dfs = {
        (spec.name, kind): tables[spec.name].select(*key_cols)
        for spec in specs
        for kind, key_cols in (("primary", spec.key), ("unique", spec.unique))
        if key_cols
    }
    dfs_by_types = defaultdict(list)
    for constraint_id, key_df in enumerate(key_dfs.values()):
        key_parts = (
            F.col(name).alias(f"part{index}")
            for index, name in enumerate(key_df.columns)
        )
        types = tuple(dtype for _, dtype in key_df.dtypes)
        dfs_by_types[types].append(
            key_df.select(F.lit(constraint_id).alias("number"), *key_parts)
        )
    duplicates_df = union_all(
        repeated_keys(key_df, key_df.columns).select(
            "number",
            F.lit(1).alias("violations"),
            (F.col("occurrences") - 1).alias("surplus_rows"),
        )
        for key_df in map(union_all, dfs_by_types.values())
    )
    return _sum_violations_by_label(
        duplicates_df, list(key_dfs), ["table_name", "constraint_name"]
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key with the number of child rows that have no matching parent.

    Each table is scanned once. All child and parent keys go through one aggregation instead of a
    join per foreign key, so partial aggregation reduces a hot parent key to one row per task.
    """
    keys_by_table = defaultdict(list)
    for constraint_id, fk in enumerate(foreign_keys):
        keys_by_table[fk.child].append(
            _key_struct(constraint_id, fk.column, found=False)
        )
        keys_by_table[fk.parent].append(
            _key_struct(constraint_id, fk.parent_key, found=True)
        )
    orphans_df = (
        union_all(
            tables[name].select(F.inline(F.array(*keys)))
            for name, keys in keys_by_table.items()
        )
        .groupBy("number", "value")
        .agg(F.count("value").alias("violations"), F.bool_or("found").alias("found"))
        .where(~F.col("found"))
        .select("number", "violations")
    )
    labels = [(fk.child, fk.column, fk.parent) for fk in foreign_keys]
    return _sum_violations_by_label(
        orphans_df, labels, ["table_name", "constraint_name", "parent_table"]
    )


def _key_struct(constraint_id: int, col_name: str, found: bool) -> Column:
    value = F.col(col_name).alias("value")
    return F.struct(
        F.lit(constraint_id).alias("number"), value, F.lit(found).alias("found")
    )


def _sum_violations_by_label(
    violations_df: DataFrame, labels: Sequence[tuple], label_cols: Sequence[str]
) -> DataFrame:
    """Sum violations per label, where `number` indexes into `labels`. Every label gets a row."""
    spark = violations_df.sparkSession
    count_cols = violations_df.drop("number").columns
    all_constraints_df = spark.range(0, len(labels), 1, 1).toDF("number")
    label = constant_array(list(labels), "array<string>")[F.col("number")]
    return (
        union_all([violations_df, all_constraints_df])
        .groupBy("number")
        .agg(*sum_columns(*count_cols))
        .select(
            *(label[index].alias(name) for index, name in enumerate(label_cols)),
            *count_cols,
        )
    )


def _field_domain_rules(field: Field) -> Iterator[Rule]:
    value = F.col(field.name)
    if field.max_length is not None:
        yield Rule(field.name, "length", F.length(value) > field.max_length)
    if field.bounds is not None:
        yield Rule(field.name, "range", ~value.between(*field.bounds))
    if field.members and field.dtype.typeName() == "array":
        yield Rule(
            field.name,
            "member",
            F.exists(value, lambda item: ~item.isin(*field.members)),
        )
    elif field.members:
        yield Rule(field.name, "member", ~value.isin(*field.members))
