import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import quality
from reelmart.llm.isolation import IsolationForest
from reelmart.llm.text_statistics import text_statistics
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support.results import collect_by_key, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
BASE_RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FRAGMENTS = ["a ", "b ", "a b a ", "\n", "\r", "é#", "\xa0", "😀 "]
# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_text_statistics_match_brute_force(text):
    assert (
        text_statistics(text.encode())[:5]
        == brute_force.compute_rule_statistics(text)[:5]
    )


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(1).normal(size=(1000, 3)) * [1, 1, 0]
    forest = IsolationForest.fit(points, resolution=0.01)
    test_points = np.array([[0, 0, 0], [3, 0, 0], [30, 0, 0], [0, 0, 1]])
    centre_score, edge_score, far_score, off_plane_score = forest.scores(test_points)
    assert centre_score < 0.5 and centre_score < edge_score < min(
        far_score, off_plane_score
    )


def test_drops_corrupted_and_keeps_clean_unlabelled_documents(documents, table):
    texts = [generate_text(n, 40 + 7 * (n % 60)) for n in range(600)]
    texts = [
        text if n % 5 else TEXT_CORRUPTIONS[n % 3](text) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    predictions_df = quality.judge_quality(
        documents(texts), table(labels, LABELS_SCHEMA)
    )
    predictions = collect_by_key(predictions_df, "document.doc_id", "kept")
    assert sum(predictions[n] != (n % 5 > 0) for n in range(300, 600)) <= 1


@pytest.mark.parametrize("labels", [[], [(5, 1), (6, 1), (7, 1)], [(5, 0)]])
def test_falls_back_to_base_rules_when_a_label_class_is_missing(
    odd_docs, table, labels
):
    predictions_df = quality.judge_quality(odd_docs, table(labels, LABELS_SCHEMA))
    expected_stats = [
        brute_force.compute_rule_statistics(text) for _, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(collect_rows(predictions_df, *BASE_RULE_COLUMNS, "kept")) == sorted(
        (*row, not row[-1]) for row in expected_stats
    )


def test_filter_returns_passing_rows_with_input_columns(odd_docs, no_docs, table):
    filtered_df = quality.filter_by_quality(odd_docs, table([], LABELS_SCHEMA))
    assert filtered_df.columns == odd_docs.columns
    assert sorted(collect_rows(filtered_df, "doc_id"), key=str) == [
        5,
        5,
        6,
        7,
        7,
        2**63 - 1,
        None,
    ]
    assert quality.filter_by_quality(no_docs, table([(1, 1)], LABELS_SCHEMA)).isEmpty()
