import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import simhash
from reelmart.llm.links import EDGE_SCHEMA, condensed
from reelmart.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.conftest import generate_text
from tests.support.results import collect_by_key, collect_rows


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_brute_force(text):
    assert simhash.fingerprint(text.encode()) == brute_force.to_signed_int64(
        brute_force.simhash(text)
    )


@pytest.mark.parametrize(("segments", "limit"), [(2, 4), (3, 4), (None, 7), (4, 1)])
def test_hamming_components_match_brute_force(table, monkeypatch, segments, limit):
    monkeypatch.setattr(simhash, "TILE_ROWS", 30)
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    while len(values) < 500:
        base_value = rng.choice([values[0], rng.choice(values)])
        flipped_bits = rng.sample(range(64), rng.randint(1, 8))
        values.append(base_value ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(enumerate(set(values)))
    rows = [
        (node, brute_force.to_signed_int64(value))
        for node, value in fingerprints.items()
    ]
    edges_df = simhash.link_fingerprints(
        table(rows, "node long, fingerprint long"), limit, segments
    )
    roots = collect_by_key(connected_components(edges_df, condensed), "node", "parent")
    assert {n: roots.get(n, n) for n in fingerprints} == brute_force.hamming_components(
        fingerprints, limit
    )


def test_connected_components_handle_long_chains_and_large_stars(table):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *pairwise(range(300, 400)),
        *((n, 399) for n in range(400, 1200)),
    ]
    roots_df = connected_components(
        table([(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA), condensed
    )
    expected = {
        node: 0 if node < 300 else 300 for node in range(1200) if node not in (0, 300)
    }
    assert collect_by_key(roots_df, "node", "parent") == expected


def test_keeps_one_document_per_near_duplicate_group(documents):
    text = generate_text(1, 3000)
    docs_df = documents(
        [generate_text(2, 3000), text + "end", text.upper(), text, generate_text(3, 20)]
    )
    assert sorted(collect_rows(simhash.drop_near_duplicates(docs_df), "doc_id")) == [
        0,
        1,
        4,
    ]


def test_groups_and_deduplicates_edge_case_rows(odd_docs, no_docs):
    groups_df = simhash.near_duplicate_groups(odd_docs)
    groups = Counter(collect_rows(groups_df, "document.doc_id", "component_id"))
    self_mapped = {
        (doc_id, doc_id): 1 for doc_id in (1, 4, 8, None, -(2**63), 2**63 - 1)
    }
    assert groups == self_mapped | {
        (2, 1): 1,
        (3, 1): 1,
        (5, 5): 2,
        (6, 5): 1,
        (7, 7): 2,
    }
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(collect_rows(deduped_df, "doc_id")) == {
        doc_id: 1 for doc_id, _ in self_mapped
    } | {5: 1, 7: 2}
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
