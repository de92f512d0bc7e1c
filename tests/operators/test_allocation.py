from reelmart.operators.allocation import BLOCK_SIZE, allocate
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_rows


def test_allocates_in_order_until_supply_or_demand_is_exhausted(spark):
    large_quantity = 2 * BLOCK_SIZE
    units = [("scarce", slot) for slot in range(1, large_quantity + 3)] + [
        ("ample", 1),
        ("ample", 2),
    ]
    claims = [
        ("scarce", "a", 0, large_quantity),
        ("scarce", "b", large_quantity, 5),
        ("scarce", "c", large_quantity + 5, 1),
        ("ample", "d", 0, 1),
        ("none", "e", 0, 1),
    ]
    allocated_df = allocate(
        create_literal_df(spark, units, "pool string, slot bigint"),
        create_literal_df(
            spark,
            claims,
            "pool string, who string, claimed_before bigint, wanted bigint",
        ),
        "pool",
    )
    expected_first = [("a", slot) for slot in range(1, large_quantity + 1)]
    expected_rest = [("b", large_quantity + 1), ("b", large_quantity + 2), ("d", 1)]
    assert (
        sorted(collect_rows(allocated_df, "who", "slot"))
        == expected_first + expected_rest
    )
