from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

from reelmart.functions.money import (
    from_cents,
    mean_amount,
    percent,
    ratio,
    divide_rounded,
    sum_cents,
    to_cents,
)
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_rows

DIVIDENDS = [0, 1, -1, 5, -5, 15, 201, -201, 7269, 10**14 + 5, -(10**14) - 5]
DIVISORS = [0, 1, 2, -2, 3, 10, 200, -2000, 15861, 2 * 10**15 + 101]


def reference_divide(dividend: int, divisor: int, scale: int) -> Decimal | None:
    if divisor == 0:
        return None
    quotient = Context(prec=60).divide(dividend, divisor)
    return quotient.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def test_division_rounds_half_up_without_double_rounding(spark):
    pairs = create_literal_df(spark, product(DIVIDENDS, DIVISORS), "a bigint, b bigint")
    quotients = [divide_rounded("a", "b"), ratio("a", "b", 1), ratio("a", "b", 2)]
    for a, b, *actual in pairs.select(
        "a", "b", *quotients, percent("a", "b")
    ).collect():
        expected = [
            reference_divide(a, b, 0),
            reference_divide(a, b, 1),
            reference_divide(a, b, 2),
            reference_divide(100 * a, b, 1),
        ]
        assert actual == expected, (a, b)


def test_mean_amount_rounds_half_cent_up(spark):
    amounts = create_literal_df(spark, [["1.00"], ["1.01"]], "amount decimal(5,2)")
    totals = (
        amounts.groupBy()
        .agg(sum_cents("amount").alias("cents"))
        .selectExpr("*", "2 AS n")
    )
    assert collect_rows(totals.select(mean_amount("cents", "n"))) == ["1.01"]


def test_cents_round_trip_is_lossless(spark):
    values = ["0.00", "0.29", "-0.57", "999.99"]
    amounts = create_literal_df(
        spark, [[value] for value in values], "amount decimal(5,2)"
    )
    assert collect_rows(amounts.select(to_cents("amount"))) == [0, 29, -57, 99999]
    assert collect_rows(amounts.select(from_cents(to_cents("amount")))) == values
