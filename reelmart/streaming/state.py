"""Helpers for merging a micro-batch with the existing rows of a published table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.sources.publishing import DraftVersion
from reelmart.sources.scratch import materialize

# Maximum number of distinct key values to push down to the table scan as an IN filter.
MAX_LISTED_KEYS = 1000


def read_rows_for_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the table rows whose keys appear in `batch_df`, which is evaluated more than once.

    The values of the first key column are pushed down to the scan as an IN filter, or as a range
    if there are too many. In files sorted by that column, Parquet then skips non-matching pages.
    """
    leading_key = F.col(key[0])
    key_rows = (
        batch_df.select(leading_key).dropna().distinct().take(MAX_LISTED_KEYS + 1)
    )
    if len(key_rows) <= MAX_LISTED_KEYS:
        table_df = table_df.where(leading_key.isin([row[0] for row in key_rows]))
    else:
        table_df = table_df.where(
            leading_key.between(
                *batch_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        )
    return table_df.join(batch_df.select(*key), list(key), "left_semi")


def merge_increments(
    draft: DraftVersion,
    name: str,
    increments_df: DataFrame,
    key: Sequence[str],
    agg_exprs: Sequence[Column],
) -> None:
    """Merge one increment per key into a stored table, using aggregates such as sum and max."""
    if name not in draft:
        draft.put(name, increments_df.sortWithinPartitions(*key))
        return
    increments_df = materialize(increments_df)
    combined_df = read_rows_for_batch_keys(draft[name], increments_df, key).unionByName(
        increments_df
    )
    draft.patch(name, combined_df.groupBy(*key).agg(*agg_exprs), key)
