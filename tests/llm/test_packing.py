from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.llm import packing
from reelmart.llm.tokens import ID, get_vocabulary_path
from tests.llm import brute_force
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS
from tests.support.results import collect_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def pack_bins(lengths, capacity):
    patterns = packing.best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, count in patterns for _ in range(count)
    ]


def reference_pack_bins(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(remaining.pop(remaining.index(length)))
        bins.append(sorted(current_bin))
    return bins


def assert_gapless(placements, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == starts and end <= capacity
    return len(sequences)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_histogram_packing_matches_per_item_reference(lengths):
    assert pack_bins(lengths, 20) == reference_pack_bins(lengths, 20)


def test_pattern_count_stays_bounded_for_large_counts():
    counts = {length: 10**9 + 7919 * length for length in range(1, 2049)}
    assert len(list(packing.best_two_fit(counts, 2048))) < 4 * 2048


def test_edge_case_rows_are_chunked_packed_and_assembled_losslessly(odd_docs):
    chunks_df = packing.chunk_documents(
        odd_docs, get_vocabulary_path(TOKENIZER_FILE), capacity=100
    )
    extra_columns = {
        name: F.lit(0)
        for name in (*CONFLICTING_COLUMN_NAMES, "offset", "turn")
        if name != "length"
    }
    packed_df = packing.pack_pieces(chunks_df.withColumns(extra_columns), capacity=100)
    expected = Counter(
        (doc_id, start // 100, start, np.array(ids[start : start + 100], ID).tobytes())
        for doc_id, text, _ in EDGE_CASE_ROWS
        for ids in [brute_force.token_ids(TOKENIZER_FILE, text)]
        for start in range(0, len(ids), 100)
    )
    assert (
        Counter(collect_rows(packed_df, "doc_id", "piece", "start", "ids")) == expected
    )
    assert_gapless(collect_rows(packed_df, "sequence_id", "offset", "length"), 100)
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input_produces_no_chunks(no_docs):
    chunks_df = packing.chunk_documents(no_docs, get_vocabulary_path(TOKENIZER_FILE))
    assert packing.pack_pieces(chunks_df).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(table, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack_pieces(
            table([(1, 0, length)], "doc_id long, piece int, length long"), 10
        )
