"""Keyword search in film titles and descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import count_matching_words
from reelmart.sources.tables import Source, open_tables


def film_text_search(
    spark: SparkSession,
    source: Source,
    *,
    query: str = "Lighthouse smuggler café",
    limit: int = 50,
) -> DataFrame:
    """Return the films that best match the keywords in `query`."""
    return search(open_tables(spark, source).film, query, limit)


def search(films: DataFrame, query: str, limit: int) -> DataFrame:
    """Search `film` or a `film_text` copy; `score` counts the occurrences of any query word.

    Matching is case-insensitive and accent-sensitive, with no stemming.
    """
    score = count_matching_words(F.concat_ws(" ", "title", "description"), F.lit(query))
    # Filtering before the limit would make Spark score each match twice.
    return (
        films.select("film_id", "title", score.cast("bigint").alias("score"))
        .orderBy(F.desc("score"), "film_id")
        .limit(limit)
        .where(F.col("score") > 0)
    )
