"""Exact and approximate `ntile` over a whole table, without a single-partition sort."""

from bisect import bisect_left
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmart.operators.windows import RANGE_PARTITION_ID, range_partition
from reelmart.sources.scratch import materialize

# Approximate quantiles have a rank error of at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2000


def with_ntiles(
    df: DataFrame, num_tiles: int, measures: Mapping[str, Column], tiebreaker: str
) -> DataFrame:
    """Add one column per measure that exactly matches SQL's `ntile`.

    Measures must be integers. Rows are ordered by measure ascending, then by the unique
    `tiebreaker` column. One distributed sort of just the sort keys finds the tile boundaries for
    all measures. Each row is then compared with those few boundaries, so full rows are never
    shuffled. `df` is read several times and should be materialized.
    """
    values = F.array(*(value.cast("bigint") for value in measures.values()))
    sort_keys = df.select(F.posexplode(values).alias("measure", "value"), tiebreaker)
    boundaries = _collect_tile_boundaries(sort_keys, num_tiles, len(measures))

    def assign_tile(index: int, value: Column) -> Column:
        return _one_plus_count(
            (value > boundary.value)
            | ((value == boundary.value) & (F.col(tiebreaker) > boundary[tiebreaker]))
            for boundary in boundaries
            if boundary.measure == index
        )

    return df.withColumns(
        {
            name: assign_tile(index, value)
            for index, (name, value) in enumerate(measures.items())
        }
    )


def with_approximate_ntiles(
    df: DataFrame, num_tiles: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Add one tile number per measure using quantile sketches, in one pass and without a sort.

    Equal values always fall in the same tile, so tile sizes can be uneven when values repeat.
    """
    probabilities = [tile / num_tiles for tile in range(1, num_tiles)]
    boundaries = df.agg(
        *(
            F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(name)
            for name, value in measures.items()
        )
    ).first()
    return df.withColumns(
        {
            name: _one_plus_count(
                value > boundary for boundary in boundaries[name] or ()
            )
            for name, value in measures.items()
        }
    )


def _collect_tile_boundaries(
    sort_keys: DataFrame, num_tiles: int, num_measures: int
) -> list[Row]:
    """Return the last key of each non-final tile, located from two statistics per partition."""
    # These ids increase with the sort order and are consecutive within a partition.
    sorted_keys = range_partition(sort_keys, sort_keys.columns).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    sorted_keys = materialize(sorted_keys)
    partition_stats = (
        sorted_keys.groupBy(RANGE_PARTITION_ID)
        .agg(F.min("row_id"), F.count("*"))
        .collect()
    )
    if not partition_stats:
        return []
    _, first_ids, partition_sizes = zip(*sorted(partition_stats))
    offsets = [0, *accumulate(partition_sizes)]

    def get_row_id(position: int) -> int:
        partition_index = bisect_left(offsets, position) - 1
        return first_ids[partition_index] + position - offsets[partition_index] - 1

    row_count = offsets[-1] // num_measures
    tile_size, remainder = divmod(row_count, num_tiles)
    boundary_ids = [
        get_row_id(measure * row_count + tile * tile_size + min(tile, remainder))
        for measure in range(num_measures)
        for tile in range(1, num_tiles)
    ]
    return sorted_keys.where(F.col("row_id").isin(boundary_ids)).collect()


def _one_plus_count(conditions: Iterable[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(1))
