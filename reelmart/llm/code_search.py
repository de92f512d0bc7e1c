"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing."""

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.hamming import (
    CODE_BITS,
    explode_segments,
    explode_keys_at_radius,
    segment_keys,
    segment_widths,
)
from reelmart.llm.workspace import keeps_only_result
from reelmart.operators.frames import union_all
from reelmart.operators.skew import build_hot_key_predicate, salt_join_inputs
from reelmart.sources.scratch import materialize

# Shuffling a probe costs far more than verifying a code, so aim for several codes per bucket.
CODES_PER_BUCKET = 16
MAX_SEGMENTS = 16


def sign_code(vector: Column) -> Column:
    """Encode a vector as 64 bits, setting bit j if coordinates j, j + 64, ... have a positive sum.

    Null and NaN coordinates are treated as zero. Returns null for a null or empty vector.
    """

    def get_coordinate(index: Column) -> Column:
        return F.coalesce(
            F.nanvl(F.get(vector, index).cast("double"), F.lit(0.0)), F.lit(0.0)
        )

    def append_bit(code: Column, bit: Column) -> Column:
        indices = F.sequence(bit, F.greatest(bit, F.size(vector) - 1), F.lit(CODE_BITS))
        total = F.aggregate(indices, F.lit(0.0), lambda acc, i: acc + get_coordinate(i))
        return F.shiftleft(code, 1).bitwiseOR((total > 0).cast("long"))

    bits = F.sequence(F.lit(CODE_BITS - 1), F.lit(0))
    return F.when(
        F.size(vector) > 0, F.aggregate(bits, F.lit(0).cast("long"), append_bit)
    )


@keeps_only_result
def nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = False,
    segments: int | None = None,
) -> DataFrame:
    """Return the `k` nearest rows to each query by Hamming distance, breaking ties by lowest id.

    Both inputs have an `id` and a 64-bit `code`; the result has `query_id`, `rank` (1-based),
    `neighbour_id` and `distance`. Rows with a null id or code are dropped and duplicates are
    removed. If there are fewer than `k` rows, all of them are returned for each query.

    Each pass increases the search radius around a query's segments by one bit. A query is complete
    once every code within its k-th best distance has been covered. `segments` affects only
    performance and is derived from the number of codes by default.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    match_limit = k + skip_own_id
    queries, rows = (_deduplicate_codes(df) for df in (queries, rows))
    queries = materialize(queries.toDF("query_id", "query_code"))
    # Among rows that share a code, only the lowest ids can appear in a query's top k.
    codes = materialize(
        _collect_smallest_per_key(rows, "code", "id", match_limit).toDF("code", "ids")
    )
    widths = segment_widths(segments or _choose_segment_count(codes.count()))
    index = explode_segments(codes, "code", widths).drop("width")
    is_hot = build_hot_key_predicate(index, ["segment", "key"])

    empty_matches = (
        F.array().cast("array<struct<distance: int, id: long>>").alias("best")
    )
    pending = queries.select("query_code").distinct().select("*", empty_matches)
    completed = []
    kth_distance = F.coalesce(
        F.get("best", match_limit - 1)["distance"], F.lit(CODE_BITS)
    )
    for radius in range(widths[0] + 1):
        probes = _build_probe_keys(
            pending.withColumn("reach", kth_distance), widths, radius
        )
        salted_index, probes, join_keys = salt_join_inputs(
            index, probes, ["segment", "key"], "code", is_hot
        )
        # Force a sort-merge join: Spark cannot estimate the probe count and might broadcast them.
        new_matches = _filter_new_matches(
            salted_index.join(probes.hint("merge"), join_keys), widths, radius
        )
        prior_matches = pending.select(
            "query_code", F.explode_outer("best").alias("match")
        )
        top_k = _collect_smallest_per_key(
            prior_matches.unionByName(new_matches), "query_code", "match", match_limit
        )
        top_k = materialize(top_k.toDF("query_code", "best"))
        is_complete = kth_distance < len(widths) * (radius + 1)
        completed.append(top_k.where(is_complete))
        pending = top_k.where(~is_complete)
        if pending.isEmpty():
            break

    non_self_matches = F.filter("best", lambda match: match["id"] != F.col("query_id"))
    matches = F.posexplode(F.slice(non_self_matches if skip_own_id else "best", 1, k))
    salted_queries, salted_results, join_keys = salt_join_inputs(
        queries,
        union_all(completed),
        ["query_code"],
        "query_id",
        build_hot_key_predicate(queries, ["query_code"]),
    )
    return (
        salted_queries.join(salted_results, join_keys)
        .select("query_id", matches.alias("place", "match"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            F.col("match.id").alias("neighbour_id"),
            "match.distance",
        )
    )


def _deduplicate_codes(rows: DataFrame) -> DataFrame:
    return (
        rows.select(F.col("id").cast("long"), F.col("code").cast("long"))
        .dropna()
        .distinct()
    )


def _choose_segment_count(num_codes: int) -> int:
    width = log2(max(num_codes / CODES_PER_BUCKET, 2))
    return max(2, min(ceil(CODE_BITS / width), MAX_SEGMENTS))


def _build_probe_keys(pending: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """Build lookup keys for the segments that could still yield a new code within `reach` bits."""
    query_segments = explode_segments(
        pending.select("query_code", "reach"), "query_code", widths
    )
    min_new_distance = len(widths) * radius + F.col("segment")
    return explode_keys_at_radius(
        query_segments.where(min_new_distance <= F.col("reach")), radius
    )


def _filter_new_matches(
    candidates: DataFrame, widths: list[int], radius: int
) -> DataFrame:
    """Keep candidates within `reach` bits that were not found by an earlier pass or segment."""
    diff_bits = F.col("code").bitwiseXOR(F.col("query_code"))
    probe_steps = [
        F.bit_count(bits) * len(widths) + i
        for i, bits in enumerate(segment_keys(diff_bits, widths))
    ]
    is_first_hit = F.least(*probe_steps) == radius * len(widths) + F.col("segment")
    distance = F.bit_count(diff_bits)
    return (
        candidates.where((distance <= F.col("reach")) & is_first_hit)
        .select("query_code", distance.alias("distance"), F.explode("ids").alias("id"))
        .select("query_code", F.struct("distance", "id").alias("match"))
    )


def _collect_smallest_per_key(
    rows: DataFrame, key_col: str, value_col: str, limit: int
) -> DataFrame:
    """Collect the `limit` smallest values per key into a sorted array.

    Spark applies the limit before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.asc_nulls_last(value_col))
    )
    top_rows = rows.withColumn("place", row_number).where(F.col("place") <= limit)
    return top_rows.groupBy(key_col).agg(F.sort_array(F.collect_list(value_col)))
