"""Resolve chains of key changes to their final keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.frames import union_all
from reelmart.operators.windows import with_preceding_min
from reelmart.sources.scratch import materialize


def resolve_final_keys(key_changes_df: DataFrame) -> DataFrame:
    """Map each `old_key` to its final `new_key`, omitting keys that end up unchanged."""
    return (
        resolve_key_chains(key_changes_df)
        .where(F.col("old_key") != F.col("new_key"))
        .drop("last_seq")
    )


def resolve_key_chains(key_changes_df: DataFrame) -> DataFrame:
    """Return the final `new_key` for each `old_key`, with the `seq` of that change as `last_seq`.

    `key_changes_df` has one row per `seq`, which moves all rows that have `old_key` at that point
    to a different `new_key`. Keys can be reused, so a chain only follows increasing `seq` values.

    Uses pointer jumping: each change is linked to the next change from its `new_key`, and every
    iteration doubles the distance a link spans, so n chained changes take about log2(n) iterations.
    """
    links_df = materialize(_with_next_seq(key_changes_df))
    has_next = F.col("next_seq").isNotNull()
    resolved_dfs = [links_df.where(~has_next)]
    while not links_df.where(has_next).isEmpty():
        unresolved_df = links_df.where(has_next)
        successors_df = union_all([*resolved_dfs, unresolved_df]).select(
            F.col("seq").alias("via"), "new_key", "last_seq", "next_seq"
        )
        links_df = materialize(
            unresolved_df.select("seq", "old_key", F.col("next_seq").alias("via"))
            .join(successors_df, "via")
            .drop("via")
        )
        resolved_dfs.append(links_df.where(~has_next))
    first_change_aggs = (
        F.min_by(name, "seq").alias(name) for name in ("new_key", "last_seq")
    )
    return union_all(resolved_dfs).groupBy("old_key").agg(*first_change_aggs)


def _with_next_seq(key_changes_df: DataFrame) -> DataFrame:
    """Add `next_seq`: the first later change whose `old_key` is this row's `new_key`, or null."""
    key_events_df = key_changes_df.withColumn(
        "leaves", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "key": F.when(F.col("leaves"), F.col("old_key")).otherwise(
                F.col("new_key")
            ),
            "leaves_at": F.when(F.col("leaves"), F.col("seq")),
        }
    )
    return (
        with_preceding_min(
            key_events_df, "next_seq", "leaves_at", [F.desc("seq")], ["key"]
        )
        .where(~F.col("leaves"))
        .select("seq", "old_key", "new_key", F.col("seq").alias("last_seq"), "next_seq")
    )
