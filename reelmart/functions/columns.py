"""General-purpose column helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def first_matching_label(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the label of the first `(condition, label)` rule whose condition is true."""
    (condition, label), *rest = rules
    result = F.when(condition, label)
    for condition, label in rest:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def bucketize(
    value: ColumnOrName, buckets: Iterable[tuple[int, object]], default: object = None
) -> Column:
    """Return the label of the first `(lower_bound, label)` bucket with `value >= lower_bound`.

    Buckets must be sorted by descending lower bound.
    """
    return first_matching_label(
        ((column(value) >= bound, label) for bound, label in buckets), default
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate per column, aliased to the column name and defaulting to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def failed_checks(checks: Iterable[tuple[Column, str]]) -> Column:
    """Return the reasons of all failed `(is_violated, reason)` checks; empty for a valid row."""
    reasons = F.array(*(F.when(is_violated, reason) for is_violated, reason in checks))
    return F.array_compact(reasons.cast("array<string>"))
