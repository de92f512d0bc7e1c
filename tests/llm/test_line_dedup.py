import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelmart.llm import line_dedup
from reelmart.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support.results import collect_by_key, collect_rows


def get_removed_lines(docs_df, threshold=0.8):
    removed_by_id = collect_by_key(
        line_dedup.remove_similar_lines(docs_df, threshold), "doc_id", "removed_lines"
    )
    return [removed_by_id[doc_id] for doc_id in sorted(removed_by_id)]


def test_removes_later_lines_at_or_above_similarity_threshold(documents):
    docs_df = documents(
        [
            "a b c d\n\nk l m",
            "a b c d e\n \nk l m n\nd\tc b a a\r",
            "b c d e\n\nA B C D\n",
        ]
    )
    assert collect_by_key(
        line_dedup.remove_similar_lines(docs_df), "doc_id", "text", "removed_lines"
    ) == {
        0: ("a b c d\n\nk l m", []),
        1: (" \nk l m n", [0, 3]),
        2: ("\nA B C D\n", [0]),
    }


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_removed_lines_match_brute_force(documents, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    templates = [
        rng.sample(vocabulary, rng.choice([1, 4, 9, 20, 45, 200])) for _ in range(40)
    ]

    def generate_line():
        drop_rate = rng.choice([0, 0.05, 0.15, 0.4])
        words = [word for word in rng.choice(templates) if rng.random() >= drop_rate]
        return " ".join(words + rng.sample(vocabulary, rng.randint(0, 3)))

    texts = ["\n".join(generate_line() for _ in range(5)) for _ in range(250)]
    expected = brute_force.find_similar_lines(texts, threshold)
    assert get_removed_lines(documents(texts), float(threshold)) == expected


def test_finds_all_matches_when_many_lines_share_one_word(documents):
    rng = random.Random(2)
    texts = [
        " ".join(["rare", *rng.sample("abcdefghijklmnopqrst", 3)]) for _ in range(900)
    ]
    texts += [f"{text} {rng.choice('uvwxyz')}" for text in texts[-40:]]
    texts.append("a b c d e f g h i j k l m n o p q r s t u v w x y z " * 2000)
    assert get_removed_lines(documents(texts)) == brute_force.find_similar_lines(texts)


def test_keeps_only_first_occurrence_of_heavily_duplicated_line(documents):
    variants = ["a b c", "a b c", "a b c", "c  b\va a\r"]
    texts = [f"{variants[i % 4]}\n \f\n\nown{i}" for i in range(1200)]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    result_df = line_dedup.remove_similar_lines(documents(rows + rows[:2] * 20))
    expected = list(enumerate(brute_force.find_similar_lines(texts)))
    assert sorted(collect_rows(result_df, "doc_id", "removed_lines")) == sorted(
        expected + expected[:2] * 20
    )


def test_materialized_input_is_tokenized_only_once(documents, monkeypatch, capsys):
    plans = []

    def capture_plan_and_materialize(df):
        if not plans:
            df.collect()
            df.explain()
            plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", capture_plan_and_materialize)
    assert get_removed_lines(materialize(documents(["a b c", "a b c\nd e"]))) == [
        [],
        [0],
    ]
    assert re.search(r"ReusedExchange \[[^]]*hashes#", plans[0])


def test_parity_bitmap_covers_all_keys_of_short_and_long_lines(table):
    rows = [(size, list(range(1, size + 1))) for size in (1, 2, 63, 64, 65, 66, 200)]
    lines_df = table(rows, "size int, keys array<long>")
    keys_by_size = lines_df.selectExpr("size", "explode(keys) as key").groupBy("size")
    for parity in (0, 1):
        xor_agg = F.expr(
            f"bit_xor(if(key % 2 = {parity}, shiftleft(1L, hash(key)), 0))"
        )
        expected = collect_by_key(
            keys_by_size.agg(xor_agg.alias("bits")), "size", "bits"
        )
        bitmaps_df = lines_df.withColumn("bits", line_dedup._parity_bitmap(parity))
        assert collect_by_key(bitmaps_df, "size", "bits") == expected


def test_preserves_edge_case_rows_and_columns(odd_docs, no_docs):
    result_df = line_dedup.remove_similar_lines(odd_docs)
    assert result_df.columns == [*odd_docs.columns, "removed_lines"]
    rows = collect_rows(result_df, "doc_id", "text")
    assert Counter(doc_id for doc_id, _ in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    unchanged_rows = [row[:2] for row in EDGE_CASE_ROWS if row[0] in (1, 2, 3, 4, 8)]
    assert set(unchanged_rows) <= set(rows)
    first_text, second_text = (text for doc_id, text in rows if doc_id == 5)
    assert (
        first_text == second_text and first_text.split() and not dict(rows)[6].split()
    )
    assert line_dedup.remove_similar_lines(no_docs).isEmpty()


def test_word_counts_are_not_inlined_in_plans_or_rows(documents, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", explain_and_materialize)
    assert get_removed_lines(documents(["a b c", "c b a"])) == [[], [0]]
    plans = capsys.readouterr().out
    assert 0 < len(plans) < 200_000
    assert "AS commonness" not in plans


def test_rejects_invalid_threshold(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        line_dedup.remove_similar_lines(no_docs, 0)
