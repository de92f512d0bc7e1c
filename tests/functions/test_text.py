from itertools import groupby, product

from reelmart.functions.text import (
    capitalize_first,
    split_on_commas,
    count_matching_words,
)
from reelmart.operators.frames import create_literal_df
from tests.support.results import collect_rows

TEXTS = [
    "",
    " - ",
    "a a  a",
    "Café-CAFÉ cafe cafés café2 l'café_x",
    "cafe\u0301 İcafé İ",
    "ΟΔΟΣ'Α οδος",
    "灯台😀灯台\n(a|b).*",
]
QUERIES = ["", "?!", "a", "CAFÉ café", "cafe", "i İ", "οδος", "灯台", "(a|b).*"]


def words(text: str) -> list[str]:
    return [
        "".join(chars).lower()
        for is_word, chars in groupby(text, str.isalnum)
        if is_word
    ]


def test_count_matching_words_matches_reference(spark):
    pairs = create_literal_df(
        spark, product(TEXTS, QUERIES), "text string, query string"
    )
    for text, query, actual in pairs.select(
        "*", count_matching_words("text", "query")
    ).collect():
        assert actual == sum(word in words(query) for word in words(text)), (
            text,
            query,
        )


def test_capitalize_first_uppercases_only_first_character(spark):
    names = create_literal_df(
        spark, [["MARY ANN"], ["o'NEIL-DOV"], ["éVA"], [" X"], [""]], "name string"
    )
    assert collect_rows(names.select(capitalize_first("name"))) == [
        "Mary ann",
        "O'neil-dov",
        "Éva",
        " x",
        "",
    ]


def test_split_on_commas_distinguishes_empty_from_null(spark):
    texts = create_literal_df(spark, [["b, a,,"], [""], [None]], "text string")
    assert collect_rows(texts.select(split_on_commas("text"))) == [
        ["b", " a", "", ""],
        [],
        None,
    ]
