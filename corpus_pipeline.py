"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages but the last preserve their input columns. See the operators' docstrings for how nulls,
empty strings and duplicate rows are handled; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import line_dedup, mixing, quality, simhash
from reelmart.llm.queries import SOURCE_WEIGHTS, compute_piece_placements, read_table
from reelmart.llm.workspace import keeps_only_result
from reelmart.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the forest model calibrated on `labels`."""
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents that are left blank.

    `n_chars` is recomputed.
    """
    cleaned_df = line_dedup.remove_similar_lines(docs, report_as=None)
    return cleaned_df.where(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their `doc_id`."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a sequence of at most 2048 tokens."""
    return compute_piece_placements(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@keeps_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return docs
