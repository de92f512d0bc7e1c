"""Near-duplicate detection using SimHash fingerprints and multi-index hashing."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.documents import document_key, add_document_key
from reelmart.llm.hamming import (
    CODE_BITS,
    explode_segments,
    explode_keys_at_radius,
    segment_widths,
)
from reelmart.llm.links import EDGE_SCHEMA, contract_to_stars, condensed
from reelmart.llm.workers import apply_text_udf, ship_library
from reelmart.llm.workspace import keeps_only_result
from reelmart.operators.components import connected_components
from reelmart.operators.frames import union_all
from reelmart.operators.skew import salted_join
from reelmart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Larger buckets are split into tiles of about this many rows, which are spread across tasks.
TILE_ROWS = 2048
# Shuffling one lookup costs about as much as verifying this many pairs.
LOOKUP_COST = 50

_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of over half the word shingles, after ASCII lowercasing.
    A text shorter than `shingle_words` forms a single shingle, and one without words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(CODE_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, CODE_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `document` key, `fingerprint` and `component_id` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum `doc_id` in the connected component. Null and empty texts share the fingerprint 0. Rows
    with the same id belong to the same component. A row with a null id takes the component of an
    identical fingerprint if one exists, and otherwise gets a null `component_id`.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    fingerprints = apply_text_udf(
        docs.sparkSession, hash_text, "long", F.col("text")
    ).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprints)
    )
    min_doc_id = F.min("document.doc_id").cast("long").alias("node")
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(min_doc_id).dropna())
    components = connected_components(link_fingerprints(nodes, max_distance), condensed)
    groups = nodes.join(components, "node", "left")
    groups = groups.select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    return salted_join(fingerprints, groups, ["fingerprint"], "document", "left")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the lowest-id document in each group, plus any ungrouped documents."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.where(
        F.col("document.doc_id").eqNullSafe(F.col("component_id"))
    )
    distinct_docs = add_document_key(docs).dropDuplicates(["document"])
    return distinct_docs.join(representatives, "document", "left_semi").select("row.*")


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, segments: int | None = None
) -> DataFrame:
    """Build edges that connect the `node`s of distinct `fingerprint`s within `max_distance` bits.

    Each fingerprint probes a small Hamming ball of keys in every segment's table, and candidates
    are verified against the full distance. Each task emits only enough edges to preserve
    connectivity, so the edge count is linear in cluster size. `segments` affects only performance.
    """
    if not 0 <= max_distance < CODE_BITS:
        raise ValueError(f"max_distance must be from 0 to {CODE_BITS - 1}")
    ship_library(nodes.sparkSession)
    widths = segment_widths(
        segments or _choose_segment_count(nodes.count(), max_distance)
    )
    entries = explode_segments(nodes, "fingerprint", widths).where(
        F.col("segment") <= max_distance
    )
    entries = entries.withColumn("own_key", F.col("key"))
    neighbor_keys = union_all(
        explode_keys_at_radius(
            entries.where(F.col("segment") + len(widths) * r <= max_distance), r
        )
        for r in range(max_distance // len(widths) + 1)
    )
    # Hamming distance is symmetric, so only the larger key needs to look up the smaller one.
    lookups = neighbor_keys.where(F.col("key") <= F.col("own_key"))
    bucket = (F.col("key") * CODE_BITS + F.col("segment")).alias("bucket")
    rows = union_all(
        side.select(
            bucket, F.lit(side is lookups).alias("is_lookup"), "fingerprint", "node"
        )
        for side in (entries, lookups)
    )
    return (
        _split_skewed_buckets(rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "is_lookup")
        .mapInArrow(partial(_build_edges, max_distance), EDGE_SCHEMA)
    )


def _choose_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Pick the cheapest segment count. More segments mean fewer lookups but larger buckets."""

    def estimate_cost(segments: int) -> float:
        return sum(
            comb(width, radius) * (LOOKUP_COST + n_fingerprints / 2**width)
            for index, width in enumerate(segment_widths(segments))
            for radius in range((max_distance - index) // segments + 1)
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _split_skewed_buckets(rows: DataFrame) -> DataFrame:
    """Salt each large bucket into a grid of tiles, with every lookup-entry pair in exactly one."""
    sizes = rows.groupBy("bucket").count().where(F.col("count") > TILE_ROWS)
    skewed = materialize(
        sizes.select("bucket", F.ceil(F.col("count") / TILE_ROWS).alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), parts)
    replica = F.col("across")
    tile = F.when(F.col("is_lookup"), salt * parts + replica).otherwise(
        replica * parts + salt
    )
    bucket = F.when(parts > 1, F.xxhash64("bucket", tile)).otherwise(F.col("bucket"))
    return (
        rows.join(skewed, "bucket", "left")
        .withColumn("across", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(bucket.alias("bucket"), "is_lookup", "fingerprint", "node")
    )


def _build_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        pairs
        for rows in _iter_complete_buckets(batches)
        for pairs in _find_close_pairs(*rows, max_distance)
    )


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows as column arrays, splitting only at bucket boundaries."""
    pending = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        rows = np.hstack([pending, np.stack(columns)])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_close_pairs(
    bucket: np.ndarray,
    is_lookup: np.ndarray,
    fingerprints: np.ndarray,
    node: np.ndarray,
    limit: int,
) -> Iterator[np.ndarray]:
    """Yield node pairs for lookups and entries that share a bucket and differ in 1 to `limit` bits."""
    entries = np.flatnonzero(is_lookup == 0)
    lookups = np.flatnonzero(is_lookup)
    start, end = (
        np.searchsorted(bucket[entries], bucket[lookups], s) for s in ("left", "right")
    )
    chunk_ids = np.cumsum(end - start) // _AT_ONCE
    for chunk in np.split(
        np.arange(len(lookups)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        match_counts = end[chunk] - start[chunk]
        lookup_idx = np.repeat(lookups[chunk], match_counts)
        offsets = np.repeat(end[chunk] - np.cumsum(match_counts), match_counts)
        entry_idx = entries[np.arange(len(lookup_idx)) + offsets]
        distance = np.bitwise_count(
            (fingerprints[lookup_idx] ^ fingerprints[entry_idx]).view(np.uint64)
        )
        is_close = (distance > 0) & (distance <= limit)
        yield np.stack([node[lookup_idx[is_close]], node[entry_idx[is_close]]])
