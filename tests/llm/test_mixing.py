from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import mixing
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support.results import collect_rows

WEIGHTS = mixing.repeating_weights([5, 2, 1])


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), max_size=4),
    st.integers(0, 400),
)
def test_fit_budget_is_optimal_for_small_budgets(histogram, budget):
    lengths, counts = (
        np.array(list(v), np.int64) for v in (histogram, histogram.values())
    )
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert abs(selected_counts @ lengths - budget) == min(
        abs(np.dot(c, lengths) - budget) for c in candidates
    )
    assert np.all((selected_counts >= 0) & (selected_counts <= counts))


def test_fit_budget_is_exact_and_proportional_for_large_budgets():
    lengths = np.arange(1, 5001)
    counts = 10**10 // lengths
    budget = int(counts @ lengths) * 3 // 10
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget and np.allclose(
        selected_counts / counts, 0.3, atol=1e-4
    )


def test_redistributes_capped_source_excess_and_samples_by_seed(documents):
    docs_df = documents(
        [(0, "w " * 10, "a")] + [(n, "w " * 10, "bc"[n % 2]) for n in range(1, 1201)]
    )

    def collect_plan(df, seed):
        plan_df = mixing.plan_mix(df, WEIGHTS, seed=seed)
        return sorted(
            collect_rows(plan_df, "document.doc_id", "source", "target", "repeats")
        )

    baseline_plan = collect_plan(docs_df, seed=0)
    sampled_words = Counter()
    for _, source, target, repeats in baseline_plan:
        sampled_words[source, round(target)] += 10 * repeats
    assert sampled_words == {("a", 30): 30, ("b", 7987): 7990, ("c", 3993): 3990}
    assert (
        collect_plan(docs_df.repartition(5), seed=0)
        == baseline_plan
        != collect_plan(docs_df, seed=1)
    )


def test_plan_includes_each_edge_case_row_once(odd_docs):
    source_sizes = Counter()
    for _, text, source in EDGE_CASE_ROWS:
        source_sizes[source] += len(brute_force.words(text))
    plan_df = mixing.plan_mix(odd_docs, WEIGHTS)
    assert plan_df.count() == len(EDGE_CASE_ROWS)
    assert dict(collect_rows(plan_df, "source", "target")) == pytest.approx(
        brute_force.compute_source_targets(source_sizes)
    )
    assert all(
        0 <= repeats <= 3 * bool(size)
        for size, repeats in collect_rows(plan_df, "size", "repeats")
    )


def test_mix_sources_upsamples_rows_by_named_weights(odd_docs):
    mixed_df = mixing.mix_sources(
        odd_docs, mixing.named_weights({"a": 1, None: 1}), max_repeats=2
    )
    assert mixed_df.columns == odd_docs.columns
    assert Counter(collect_rows(mixed_df, "doc_id")) == {5: 4, 6: 2, 8: 2}


def test_handles_empty_input_and_null_text(documents, no_docs):
    assert mixing.mix_sources(no_docs, WEIGHTS).isEmpty()
    assert collect_rows(
        mixing.plan_mix(documents([None]), WEIGHTS), "target", "repeats"
    ) == [(0, 0)]
