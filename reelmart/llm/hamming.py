"""Multi-index hashing of 64-bit codes (Norouzi et al., "Fast Exact Search in Hamming Space").

A code is split into m segments, each used as the key of one hash table. If two codes differ in d
bits, then for some j their j-th segments differ in at most (d - j) // m bits. Probing a small
Hamming ball of keys in each table therefore finds every nearby code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_BITS = 64


def segment_widths(num_segments: int) -> list[int]:
    """Return the bit width of each segment, split as evenly as possible with the widest first."""
    if not 2 <= num_segments <= CODE_BITS:
        raise ValueError(f"a code has from 2 to {CODE_BITS} segments")
    return [
        (CODE_BITS + num_segments - 1 - i) // num_segments for i in range(num_segments)
    ]


def segment_keys(code: Column, widths: list[int]) -> list[Column]:
    """Extract the value of each segment of a code."""
    return [
        F.shiftrightunsigned(code, sum(widths[:i])).bitwiseAND((1 << width) - 1)
        for i, width in enumerate(widths)
    ]


def explode_segments(df: DataFrame, code_col: str, widths: list[int]) -> DataFrame:
    """Explode each row into one row per `segment` of its code, adding its `key` and `width`."""
    segment_structs = [
        F.struct(
            F.lit(i).alias("segment"), key.alias("key"), F.lit(width).alias("width")
        )
        for i, (key, width) in enumerate(
            zip(segment_keys(F.col(code_col), widths), widths)
        )
    ]
    return df.select("*", F.inline(F.array(*segment_structs)))


def explode_keys_at_radius(df: DataFrame, radius: int) -> DataFrame:
    """Explode each `explode_segments` row into one row per `key` at Hamming distance `radius`."""
    df = df.where(F.col("width") >= radius)
    for remaining_flips in reversed(range(radius)):
        # Bits are flipped from high to low, so each flip narrows the width available to the next.
        bit = F.explode(F.sequence(F.lit(remaining_flips), F.col("width") - 1))
        flipped_key = F.col("key").bitwiseXOR(F.expr("shiftleft(1L, width)"))
        df = df.withColumn("width", bit).withColumn("key", flipped_key)
    return df.drop("width")
