"""Pack tokenized documents into training sequences with best-two-fit bin packing.

The algorithm is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
Pieces of equal length are interchangeable, so it runs on a histogram of piece lengths, which has at
most `capacity` entries. Spark then ranks the pieces within each length and assigns their positions.
Packing is therefore global across the corpus and independent of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.tokens import to_binary_array, map_token_ids
from reelmart.llm.workspace import keeps_only_result, unique_column_name
from reelmart.operators.frames import create_literal_df
from reelmart.operators.windows import with_preceding_sum
from reelmart.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "length long, first long, count long, sequence long, per_sequence long, offset long"
)


def chunk_documents(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. A null or empty text produces one piece containing only `end_id`. Each row is treated as
    a separate document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    return map_token_ids(
        docs, vocabulary, end_id, partial(_chunk_batch, capacity), _PIECE_SCHEMA
    )


@keeps_only_result
def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, aiming to minimize the number of sequences.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal `length` are assigned in
    `doc_id`, `piece` order, and duplicate rows each get their own position. Raises `ValueError` if
    a length is null, below 1 or above `capacity`.
    """
    pieces = materialize(pieces)
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    placements_df = create_literal_df(
        pieces.sparkSession,
        _plan_placements(length_counts, capacity),
        _PLACEMENT_SCHEMA,
    )

    keyed_df = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    ranked_df = with_preceding_sum(
        keyed_df, "turn", F.lit(1), ["doc_id", "piece"], ["length"]
    )
    slot_index = F.col("turn") - F.col("first")
    per_sequence = F.col("per_sequence")
    placement = F.struct(
        (F.col("sequence") + F.floor(slot_index / per_sequence)).alias("sequence_id"),
        (F.col("offset") + slot_index % per_sequence * F.col("length")).alias("offset"),
    )
    temp_name = unique_column_name(pieces, "place")
    return (
        ranked_df.join(F.broadcast(placements_df), "length")
        .where((slot_index >= 0) & (slot_index < F.col("count")))
        .select("row.*", placement.alias(temp_name))
        .withColumns(
            {field: F.col(temp_name)[field] for field in ("sequence_id", "offset")}
        )
        .drop(temp_name)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda ids, next_ids: F.concat(ids, next_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences using it.

    A sequence is filled greedily with the longest piece that fits. Its shortest piece is then
    swapped for the best-fitting pair of unpacked pieces, if that leaves less unused space. Each
    pattern is repeated until too few pieces of one of its lengths remain, so the number of patterns
    stays small regardless of the counts.
    """
    unpacked = _UnpackedPieces(length_counts)
    while unpacked.lengths:
        selected_lengths, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            unpacked.add(length, -1)
            selected_lengths.append(length)
            free_space -= length
        if pair := unpacked.tightest_pair(
            above=selected_lengths[-1], within=selected_lengths[-1] + free_space
        ):
            unpacked.add(selected_lengths.pop(), 1)
            for length in pair:
                unpacked.add(length, -1)
                selected_lengths.append(length)
        pattern = Counter(selected_lengths)
        repeats = min(
            unpacked.counts[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            unpacked.add(length, -repeats * per_sequence)
        yield pattern, repeats + 1


class _UnpackedPieces:
    """Track unpacked pieces as `counts` by length and a sorted list of the remaining `lengths`."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def add(self, length: int, pieces: int) -> None:
        previous_count = self.counts[length]
        self.counts[length] += pieces
        if previous_count and not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        elif pieces and not previous_count:
            insort(self.lengths, length)

    def longest_within(self, max_length: int) -> int:
        """Return the longest remaining length up to `max_length`, or 0 if there is none."""
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else 0

    def tightest_pair(self, above: int, within: int) -> tuple[int, int] | None:
        """Return the pair with the largest sum in (`above`, `within`]; ties go to the most even."""
        best_pair = None
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, within // 2)]
        ):
            if above == within:
                break
            longer = self.longest_within(within - shorter)
            if shorter + longer > above and (
                longer > shorter or self.counts[shorter] > 1
            ):
                best_pair = (longer, shorter)
                above = shorter + longer
        return best_pair


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_SCHEMA` rows, each placing `count` pieces of a length from rank `first`."""
    placed_counts, sequence_id = Counter(), 0
    for pattern, num_sequences in best_two_fit(length_counts, capacity):
        offset = 0
        for length, per_sequence in pattern.items():
            yield length, placed_counts[
                length
            ], per_sequence * num_sequences, sequence_id, per_sequence, offset
            placed_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def _chunk_batch(
    capacity: int, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(bounds) // capacity)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    piece_bounds = np.append(bounds[doc_index] + piece_index * capacity, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids, piece_bounds),
        }
    )
