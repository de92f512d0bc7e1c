from datetime import date, datetime

import pytest

from reelmart.operators.conform import conform_columns, conform_json
from reelmart.operators.frames import create_literal_df
from reelmart.sources.schema import FILM, RENTER
from tests.support.results import collect_by_key, collect_rows

# The entries below are synthetic test data; the malformed ones are intentional.
TYPED_FIELD_CASES = [
    (None, "rental_rate", "4.99"),
    ('{"Rating": "R", "nested": {"rating": "R"}}', "rating", "G"),
    ('{"rating": null}', "rating", None),
    ('{"rating": " say \\"12\\" \\u00e9"}', "rating", ' say "12" é'),
    ('{"rental_rate": 1.005}', "rental_rate", "1.01"),
    ('{"rental_rate": "-1.005"}', "rental_rate", "-1.01"),
    ('{"rental_rate": 1.00499999999999999999}', "rental_rate", "1.00"),
    ('{"language_id": 9007199254740993}', "language_id", 9007199254740993),
    (' {"rental_duration" : "365"} ', "rental_duration", 365),
    ('{"special_features": "b,a"}', "special_features", ["b", "a"]),
    ('{"special_features": ""}', "special_features", []),
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "7",
    "[{}]",
    '{"length": 9',
    "{} {}",
    "{},{}",
    "{'length': 9}",
    "{1: 2}",
]
INVALID_LENGTHS = [
    '""',
    '" 9"',
    '"9\\n"',
    "9.0",
    "1e2",
    "true",
    "[9]",
    '"two hours"',
    "2147483648",
]


@pytest.fixture(scope="module")
def conformed(spark):
    fields = [field for field in FILM.fields if field.name != "last_update"]
    return lambda entries: conform_json(
        create_literal_df(spark, [[entry] for entry in entries], "entry string"),
        "entry",
        fields,
    )


def test_valid_entries_are_cast_and_filled_with_defaults(conformed):
    conformed_df = conformed(entry for entry, _, _ in TYPED_FIELD_CASES)
    assert collect_rows(conformed_df, "reasons") == [[]] * len(TYPED_FIELD_CASES)
    values = {
        name: collect_by_key(conformed_df, "entry", name)
        for name in {name for _, name, _ in TYPED_FIELD_CASES}
    }
    assert [
        (entry, name, values[name][entry]) for entry, name, _ in TYPED_FIELD_CASES
    ] == TYPED_FIELD_CASES


def test_rejects_entries_that_are_not_a_single_json_object(conformed):
    reasons = collect_by_key(conformed(INVALID_JSON_OBJECTS), "entry", "reasons")
    assert reasons == dict.fromkeys(INVALID_JSON_OBJECTS, ["entry: not a JSON object"])


def test_rejects_malformed_and_out_of_range_numbers(conformed):
    entries = [
        f'{{"length": {text}, "rental_rate": 99.995}}' for text in INVALID_LENGTHS
    ]
    expected_reasons = ["rental_rate: not a valid number", "length: not a valid number"]
    assert collect_by_key(conformed(entries), "entry", "reasons") == dict.fromkeys(
        entries, expected_reasons
    )


def test_missing_columns_get_defaults_and_nulls_are_preserved(spark):
    raw_df = create_literal_df(
        spark,
        [("7", None, "Trailers,x")],
        "film_id string, rating string, special_features string",
    )
    films_df = conform_columns(raw_df, FILM, date(2006, 3, 1))
    assert films_df.schema.simpleString() == FILM.schema.simpleString()
    assert collect_rows(films_df, "film_id", "rating", "special_features") == [
        (7, None, ["Trailers", "x"])
    ]
    assert collect_rows(
        films_df, "rental_duration", "rental_rate", "replacement_cost", "last_update"
    ) == [(3, "4.99", "19.99", datetime(2006, 3, 1))]
    assert collect_rows(
        conform_columns(raw_df, RENTER, date(2006, 3, 1)), "active"
    ) == [True]
