"""Fixtures for small document DataFrames. All text is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from reelmart.operators.frames import create_literal_df

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = "document row key size count line place found payload words rank score length".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random()) * 7919 % 10007
        return "".join("etaoinshrd"[int(digit)] for digit in str(word_id))

    return "".join(
        generate_word() + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\r\x0b\x0c ", None),
    (4, "One", "b"),
    (None, generate_text(1, 40), "b"),
    (5, generate_text(2, 60), "a"),
    (5, generate_text(2, 60), "a"),
    (6, generate_text(2, 60), None),
    (7, generate_text(3, 30), "b"),
    (7, generate_text(4, 30), "b"),
    (-(2**63), "Été 中文 😀 İ\x00x y \u0085z", "é"),
    (2**63 - 1, generate_text(5, 40_000), "b"),
    (8, "x" * 200_000, "a"),
]


@pytest.fixture(scope="session")
def documents(spread_out):
    """Factory for DataFrames from `(doc_id, text, source)` rows, or plain texts numbered from 0."""

    def create_documents_df(rows):
        rows = [
            row if isinstance(row, tuple) else (n, row, "a")
            for n, row in enumerate(rows)
        ]
        df = spread_out.createDataFrame(rows, "doc_id long, text string, source string")
        return df.coalesce(3).cache()

    yield create_documents_df
    spread_out.catalog.clearCache()


@pytest.fixture(scope="session")
def odd_docs(documents):
    """`EDGE_CASE_ROWS` (nulls, blank and huge texts, duplicate rows and IDs) with conflicting columns."""
    return documents(EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def table(spread_out):
    """Factory for small DataFrames from rows and a DDL schema string."""
    return lambda rows, schema: create_literal_df(spread_out, rows, schema)
