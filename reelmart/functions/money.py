"""Exact arithmetic for monetary amounts, means and percentages.

Amounts are summed as cents in 64-bit integers, which is exact and keeps aggregation buffers
fixed-width. Quotients are rounded once, half away from zero, and never use floating point.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (column(amount) * 100).cast("bigint")


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum amounts as integer cents. Each must have two decimal places and be below one million.

    decimal(8,2) is the widest type that Spark sums as unscaled integers.
    """
    return to_cents(F.sum(column(amount).cast("decimal(8,2)")))


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal(18,2) amount."""
    return (column(cents) * Decimal("0.01")).cast("decimal(18,2)")


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal(19,0) so that later multiplication avoids 64-bit overflow."""
    return column(value).cast("decimal(19,0)")


def divide_truncated(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide integers, truncating towards zero; null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def divide_rounded(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide integers, rounding to the nearest integer; null if the divisor is zero."""
    # Rounding x half away from zero equals trunc(2x) - trunc(x).
    return divide_truncated(column(dividend) * 2, divisor) - divide_truncated(
        dividend, divisor
    )


def ratio(dividend: ColumnOrName, divisor: ColumnOrName, scale: int) -> Column:
    """Divide integers, returning decimal(18, scale); null if the divisor is zero.

    With these operand types Spark computes 19 decimal places, enough to distinguish an exact
    rounding tie from a near tie.
    """
    quotient = F.try_divide(
        to_wide_decimal(dividend), column(divisor).cast("decimal(18,0)")
    )
    return quotient.cast(f"decimal(18,{scale})")


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, to one decimal place; null if `total` is zero."""
    return ratio(column(part) * 100, total, 1)


def mean_amount(cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total in cents by a count, returning an amount rounded to the nearest cent."""
    return from_cents(divide_rounded(cents, count))
