from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from reelmart.llm import tokens
from tests.llm import brute_force

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0  　́,.'sAΣİıßŉЖ1é中😀", "  ", "the", "'ll"]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=20).map(
    "".join
)


@cache
def encoder(name):
    return tokens.CachingEncoder(Path(tokens.get_vocabulary_path(name)).read_text())


def encode_texts(caching_encoder, texts):
    ids, offsets = caching_encoder.encode(pa.array(["skipped", *texts]).slice(1))
    return [[*ids[start:end], 0] for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(TEXTS | st.text(), min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encoder(name).works_by_word
    assert encode_texts(encoder(name), texts) == [
        brute_force.token_ids(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 4)
    for text in ("one two three four five six", "six five seven", "one eight six"):
        expected = brute_force.token_ids("byte_bpe_50k.json", text)
        assert encode_texts(encoder("byte_bpe_50k.json"), [text]) == [expected]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokens.get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    caching_encoder = tokens.CachingEncoder(tokenizer.to_str())
    assert not caching_encoder.works_by_word
    assert encode_texts(caching_encoder, ["well, then", ""]) == [
        [*tokenizer.encode("well, then").ids, 0],
        [0],
    ]
