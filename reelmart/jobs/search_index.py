"""Case- and accent-insensitive full-text index of the film catalogue."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import tokenize_words, strip_accents
from reelmart.operators.skew import salted_join
from reelmart.sources.layout import BucketLayout, choose_bucket_count
from reelmart.sources.publishing import Output, OutputFolder, read_published
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, open_tables

INDEXED_FIELDS = ("title", "description")


def film_search_index(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the `film_words` inverted index with term counts and document frequency (`films`).

    "Café" and "CAFE" both normalize to `cafe`. The table is bucketed by word for `search_index`.
    """
    films = open_tables(spark, source).film
    normalized = films.select(
        "film_id", *(strip_accents(name).alias(name) for name in INDEXED_FIELDS)
    )
    postings = materialize(
        normalized.unpivot("film_id", list(INDEXED_FIELDS), "field", "text")
        .select("film_id", "field", F.explode(tokenize_words("text")).alias("word"))
        .groupBy("word", "film_id")
        .agg(
            *(
                F.count_if(F.col("field") == name).alias(f"{name}_count")
                for name in INDEXED_FIELDS
            )
        )
    )
    doc_frequencies = materialize(
        postings.groupBy("word").agg(F.count("*").alias("films"))
    )
    draft = OutputFolder(spark, output).draft()
    index = salted_join(postings, doc_frequencies, ["word"], "film_id")
    draft.put("film_words", index, BucketLayout("word", choose_bucket_count(postings)))
    return draft.publish()["film_words"]


def search_index(
    spark: SparkSession, output: str | os.PathLike, query: str
) -> DataFrame:
    """Return the films that match any query word, ordered by descending `score`.

    For each `film_id`, `words` is the number of distinct query words matched and `score` is their
    total number of occurrences. Only the buckets containing the query words are read.
    """
    query_df = spark.range(1).select(strip_accents(F.lit(query)).alias("text"))
    [query_words] = query_df.select(tokenize_words("text")).first()
    occurrences = sum(F.col(f"{name}_count") for name in INDEXED_FIELDS)
    return (
        read_published(spark, output)["film_words"]
        .where(F.col("word").isin(query_words))
        .groupBy("film_id")
        .agg(F.count("*").alias("words"), F.sum(occurrences).alias("score"))
        .orderBy(F.desc("score"), "film_id")
    )
