import pytest

from reelmart.sources.layout import choose_bucket_count


@pytest.mark.parametrize("rows", [5_000_000, 18_000_000, 36_000_000])
def test_bucket_size_stays_bounded_as_table_grows(spark, rows):
    assert 500_000 <= rows / choose_bucket_count(spark.range(rows)) <= 1_000_000


def test_largest_table_determines_bucket_count(spark):
    empty_df = spark.range(0)
    large_df = spark.range(18_000_000)
    assert choose_bucket_count(empty_df) == 4
    assert (
        choose_bucket_count(empty_df, large_df)
        == choose_bucket_count(large_df, empty_df)
        == 32
    )
