"""Weighted source mixing that samples whole documents and meets word budgets via subset sum."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.documents import document_key, add_document_key
from reelmart.llm.words import word_count
from reelmart.llm.workers import ship_library
from reelmart.llm.workspace import keeps_only_result
from reelmart.operators.frames import create_literal_df
from reelmart.operators.skew import salted_join
from reelmart.operators.windows import with_row_number
from reelmart.sources.scratch import materialize

# Words of each budget reserved for dynamic programming; the rest is allocated proportionally
# across document lengths.
EXACT_FIT_WORDS = 1 << 14

# A function that adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get no weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return add_weights


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that cycles `pattern` over the sources in code point order, nulls last."""
    if not pattern or min(pattern) < 0:
        raise ValueError("the pattern needs weights, and none may be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, "weight", [F.asc_nulls_last("source")])
        pattern_index = ((F.col("weight") - 1) % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(w) for w in pattern])[pattern_index]
        )

    return add_weights


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `document`, `source`, `size`, `source_size`, `target` and `repeats` per input row.

    A budget of `share` times the total word count is split across sources by weight. Each target
    is capped at `max_repeats` times the source size, and the excess is redistributed to the other
    sources. Each source is repeated in full as many times as its target allows. `fit_budget` sets
    how many documents of each length fill the remainder, and a seeded hash selects them, so the
    plan does not depend on partitioning or row order.

    Null is treated as a regular source. Documents with no words are never selected. Duplicate
    rows are counted separately.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    ship_library(docs.sparkSession)
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source_key = F.struct("source").alias("origin")
    size = word_count(F.col("text")).alias("size")
    doc_sizes = materialize(
        docs.select(document_key().alias("document"), source_key, size)
    )
    group_cols = ["origin", "size"]
    length_counts = materialize(doc_sizes.groupBy(*group_cols).count())

    def add_source_quotas(source_table: pa.Table) -> pa.Table:
        return _add_quotas(source_table, seed)

    budgets = length_counts.join(
        _targets(length_counts, weigh, share, max_repeats), "origin"
    )
    output_schema = f"{budgets.schema.toDDL()}, whole long, quota long"
    quotas = budgets.groupBy("origin").applyInArrow(add_source_quotas, output_schema)
    sampling_hash = F.xxhash64(F.lit(seed), "document")
    ranked = with_row_number(doc_sizes, "turn", [sampling_hash, "document"], group_cols)
    repeats = F.col("whole") + (F.col("turn") <= F.col("quota")).cast("long")
    return salted_join(ranked, materialize(quotas), group_cols, "document").select(
        "document",
        "origin.source",
        "size",
        "source_size",
        "target",
        repeats.alias("repeats"),
    )


def mix_sources(docs: DataFrame, weigh: WeightFunction, **options) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan_mix`, called with `options`, specifies."""
    plan = plan_mix(docs, weigh, **options).where(F.col("repeats") > 0)
    join_key = F.struct("document", "source").alias("key")
    repeat_counts = plan.groupBy(join_key).agg(F.sum("repeats").alias("repeats"))
    keyed_docs = (
        add_document_key(docs)
        .withColumn("source", F.col("row.source"))
        .select(join_key, "row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(repeat_counts, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "repeats")))
        .select("row.*")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select to total `budget` words.

    Every length is sampled at the same rate until about `EXACT_FIT_WORDS` words remain, which
    preserves the source's length distribution. A bounded knapsack then fills the remainder as
    closely as the unselected documents allow.
    """
    rng = np.random.default_rng(seed)
    selected = _allocate_proportionally(lengths, counts, budget - EXACT_FIT_WORDS, rng)
    return selected + _solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Scale `counts` by the largest sampling rate that fits `budget`, with stochastic rounding."""
    rounding_offsets = rng.random(len(lengths))
    low, high = 0.0, 1.0
    for _ in range(60):
        mid = (low + high) / 2
        within_budget = (mid * counts + rounding_offsets).astype(
            np.int64
        ) @ lengths <= budget
        low, high = (mid, high) if within_budget else (low, mid)
    selected = np.minimum((low * counts + rounding_offsets).astype(np.int64), counts)
    # One very long document can cap the rate early, so fill the unused budget with shorter ones.
    remaining_budget = max(budget - int(selected @ lengths), 0)
    for i in rng.permutation(len(lengths)):
        extra_docs = min(counts[i] - selected[i], remaining_budget // lengths[i])
        selected[i] += extra_docs
        remaining_budget -= extra_docs * lengths[i]
    return selected


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length counts, bounded by `counts`, whose total length is closest to `target`."""
    # Binary decomposition: items of 1, 2, 4, ... same-length documents can sum to any count.
    items = [
        (length_idx, min(1 << power, max_count + 1 - (1 << power)))
        for length_idx, max_count in enumerate(
            np.minimum(counts, 2 * target // lengths).tolist()
        )
        for power in range(max_count.bit_length())
    ]
    reachable = np.zeros(2 * target + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    for item_idx in rng.permutation(len(items)):
        if reachable[target]:
            break
        length_idx, num_docs = items[item_idx]
        num_words = num_docs * lengths[length_idx]
        new_totals = (
            np.flatnonzero(reachable[:-num_words] & ~reachable[num_words:]) + num_words
        )
        reachable[new_totals], last_item[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - target))]
    selected = np.zeros_like(counts)
    while total:
        length_idx, num_docs = items[last_item[total]]
        selected[length_idx] += num_docs
        total -= num_docs * lengths[length_idx]
    return selected


def _targets(
    length_counts: DataFrame, weigh: WeightFunction, share: float, max_repeats: int
) -> DataFrame:
    """Return each source's size and target word count, proportional to its weight up to a cap."""
    source_size = F.sum(F.col("size") * F.col("count")).alias("source_size")
    sources = length_counts.groupBy(F.col("origin.source").alias("source")).agg(
        source_size
    )
    sources = materialize(weigh(sources).fillna(0.0, ["weight"]))
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        sum_cols = (
            F.col("source_size"),
            F.when(is_capped, cap),
            F.when(~is_capped, weight),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *(F.zeroifnull(F.sum(c)) for c in sum_cols)
        ).first()
        next_estimate = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            target = F.least(cap.cast("double"), words_per_weight * weight).alias(
                "target"
            )
            return sources.select(
                F.struct("source").alias("origin"), "source_size", target
            )
        words_per_weight = next_estimate


def _add_quotas(length_counts: pa.Table, seed: int) -> pa.Table:
    """Add `whole` (full repeats) and `quota` (extra documents) to one source's length counts.

    A source of n words has fewer than sqrt(2n) + 1 distinct lengths, so every group is small.
    """
    length_counts = length_counts.sort_by("size")
    lengths = length_counts["size"].to_numpy()
    counts = length_counts["count"].to_numpy()
    target = length_counts["target"][0].as_py()
    source_size = length_counts["source_size"][0].as_py()
    full_repeats, remainder = divmod(round(target), max(source_size, 1))
    has_words = lengths > 0
    quota = np.zeros_like(counts)
    quota[has_words] = fit_budget(
        lengths[has_words], counts[has_words], remainder, seed
    )
    return length_counts.append_column(
        "whole", [full_repeats * has_words]
    ).append_column("quota", [quota])
