from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import simple8b
from reelmart.llm.token_files import iter_frames, read_token_files, write_token_files
from reelmart.llm.tokens import ID, get_vocabulary_path
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support.results import collect_rows

TOKENIZER_FILE = "byte_bpe_50k.json"
VALUES = st.integers(0, 64).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2])
)
RUNS = st.lists(
    st.tuples(VALUES, st.sampled_from([1, 1, 2, 7, 61, 250, 1100])), max_size=12
)


def test_simple8b_packs_words_according_to_selectors():
    values = [0] * 240 + [1, 2, 3, 20_000] + [50_000, 4, 5] + [2**64 - 1]
    encoded = simple8b.encode(np.array(values, np.uint64))
    assert encoded.words.tolist() == [
        0,
        12 << 60 | 20_000 << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | 5 << 40 | 4 << 20 | 50_000,
        15 << 60 | simple8b.ESCAPE,
    ]
    assert encoded.escapes.tolist() == [2**64 - 1]


@settings(max_examples=200, deadline=None, database=None)
@given(RUNS)
def test_simple8b_round_trips_in_full_and_per_block(runs):
    values = [value for value, run_length in runs for _ in range(run_length)]
    content = simple8b.encode(np.array(values, np.uint64)).to_bytes()
    encoded, remainder = simple8b.Coded.read(
        np.frombuffer(content, simple8b.WORD_DTYPE)
    )
    assert simple8b.decode(encoded).tolist() == values and not len(remainder)
    for block, start in enumerate(range(0, len(values), simple8b.BLOCK_SIZE)):
        block_values = simple8b.decode(encoded, block, block + 1)
        assert block_values.tolist() == values[start : start + simple8b.BLOCK_SIZE]


@pytest.fixture(scope="module")
def folder(odd_docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "files"
    write_token_files(odd_docs, str(path), get_vocabulary_path(TOKENIZER_FILE))
    return path


@pytest.fixture(scope="module")
def expected():
    return Counter(
        (n, *brute_force.token_ids(TOKENIZER_FILE, text))
        for n, text, _ in EDGE_CASE_ROWS
    )


def test_edge_case_rows_round_trip(spread_out, folder, expected):
    stored_rows = collect_rows(
        read_token_files(spread_out, str(folder)), "doc_id", "ids"
    )
    assert (
        Counter((n, *np.frombuffer(ids, ID).tolist()) for n, ids in stored_rows)
        == expected
    )


def test_files_are_sorted_by_doc_id_and_readable_without_spark(folder, expected):
    stored_rows = [
        (doc_id, *frame.document(index).tolist())
        for file in sorted(folder.glob("part-*"))
        for frame in iter_frames(file.read_bytes())
        for index, doc_id in enumerate(frame.doc_ids.to_pylist())
    ]
    first_id, *remaining_ids = (row[0] for row in stored_rows)
    assert (
        Counter(stored_rows) == expected
        and first_id is None
        and remaining_ids == sorted(remaining_ids)
    )


def test_detects_corrupted_and_truncated_files(folder):
    content = max((file.read_bytes() for file in folder.glob("part-*")), key=len)
    # Simulate corruption: one bit flip and two truncations.
    bit_flipped = content[:99] + bytes([content[99] ^ 1]) + content[100:]
    for corrupted in (bit_flipped, content[:-1], content[:10]):
        with pytest.raises(ValueError, match="damaged"):
            list(iter_frames(corrupted))


def test_empty_input_round_trips(spread_out, no_docs, output):
    write_token_files(no_docs, str(output), get_vocabulary_path(TOKENIZER_FILE))
    assert read_token_files(spread_out, str(output)).isEmpty()
