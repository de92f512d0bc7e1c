import random

import pytest
from pyspark.sql import functions as F

from reelmart.llm.code_search import nearest_codes, sign_code
from tests.llm import brute_force
from tests.support.results import collect_rows

CODES_SCHEMA = "id long, code long"


@pytest.mark.parametrize(("segments", "skip_own_id"), [(None, True), (8, False)])
def test_nearest_codes_match_brute_force(table, segments, skip_own_id):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    uniform_codes = [rng.getrandbits(64) for _ in range(1000)]
    clustered_codes = [centre ^ rng.getrandbits(12) for _ in range(600)]
    codes = dict(enumerate(uniform_codes + clustered_codes + [centre] * 400))
    queries = {n: code for n, code in codes.items() if n % 50 == 0}
    queries_df, codes_df = (
        table(
            [(n, brute_force.to_signed_int64(code)) for n, code in codes_by_id.items()],
            CODES_SCHEMA,
        )
        for codes_by_id in (queries, codes)
    )
    result_df = nearest_codes(
        queries_df, codes_df, 5, skip_own_id=skip_own_id, segments=segments
    )
    assert sorted(collect_rows(result_df)) == brute_force.find_nearest_neighbors(
        queries, codes, 5, skip_own_id
    )


def test_returns_all_candidates_at_any_distance_when_fewer_than_k(table):
    codes_df = table([(1, 0), (1, 0), (2, -1), (3, None), (None, 0)], CODES_SCHEMA)
    codes_df = codes_df.withColumns({"key": F.lit(1), "distance": F.lit(1)})
    result_df = nearest_codes(
        table([(7, 0), (7, 0), (8, None)], CODES_SCHEMA), codes_df, 3
    )
    assert sorted(collect_rows(result_df)) == [(7, 1, 1, 0), (7, 2, 2, 64)]


def test_returns_no_rows_when_either_input_is_empty(table):
    non_empty_df = table([(1, 5)], CODES_SCHEMA)
    empty_df = table([], CODES_SCHEMA)
    assert (
        nearest_codes(non_empty_df, empty_df).isEmpty()
        and nearest_codes(empty_df, non_empty_df).isEmpty()
    )


def test_sign_code_uses_every_dimension(spark):
    vectors = [
        [1.0, -1.0, None, float("nan"), 0.0, 2.0],
        [-1.0] * 64 + [3.0],
        [1.0] * 64,
        [],
        None,
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    assert collect_rows(vectors_df.select(sign_code(F.col("v")))) == [
        0b100001,
        1,
        -1,
        None,
        None,
    ]
