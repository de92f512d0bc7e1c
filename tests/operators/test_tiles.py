import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators.tiles import with_approximate_ntiles, with_ntiles
from tests.support.results import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("rows", "tiles"), [(0, 5), (1, 5), (3, 5), (7, 5), (599, 10), (900, 4)]
)
def test_ntiles_match_builtin_ntile(lopsided, rows, tiles):
    df = lopsided.where(F.col("key") < rows - 450)
    measures = {"low_first": F.col("score"), "high_first": -F.col("score")}
    expected_cols = {
        name: F.ntile(tiles).over(Window.orderBy(value, "key"))
        for name, value in measures.items()
    }
    assert_same_rows(
        with_ntiles(df, tiles, measures, "key"), df.withColumns(expected_cols)
    )


def test_approximate_ntiles_are_monotonic_and_do_not_split_ties(lopsided):
    bucketed_df = with_approximate_ntiles(lopsided, 5, {"tile": F.col("score")})
    scores, tiles = zip(*sorted(set(collect_rows(bucketed_df, "score", "tile"))))
    assert len(scores) == len(set(scores))
    assert list(tiles) == sorted(tiles) and (tiles[0], tiles[-1]) == (1, 5)
