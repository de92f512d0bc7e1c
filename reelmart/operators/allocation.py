"""Allocate interchangeable units to claims with a bucketed range join instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.money import divide_truncated

# Slots are bucketed into blocks of this size, so a large pool is spread over many join keys.
BLOCK_SIZE = 64


def allocate(units_df: DataFrame, claims_df: DataFrame, pool_col: str) -> DataFrame:
    """Inner join each unit to the claim in the same pool whose range contains the unit's `slot`.

    Slots are 1-based within a pool. A claim covers slots `claimed_before + 1` through
    `claimed_before + wanted`, where `claimed_before` is the number of slots taken by earlier
    claims and `wanted` is at least 1.
    """
    slot = F.col("slot")
    first_slot = F.col("claimed_before") + 1
    last_slot = F.col("claimed_before") + F.col("wanted")
    claim_blocks_df = claims_df.withColumn(
        "_block", F.explode(F.sequence(_block(first_slot), _block(last_slot)))
    )
    return (
        units_df.withColumn("_block", _block(slot))
        .join(claim_blocks_df, [pool_col, "_block"])
        .where(slot.between(first_slot, last_slot))
        .drop("_block")
    )


def _block(slot: Column) -> Column:
    return divide_truncated(slot, F.lit(BLOCK_SIZE))
