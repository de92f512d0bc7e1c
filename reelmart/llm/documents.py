"""Document keys for joining results computed on compact summaries back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a non-null struct of `doc_id` and the text hash. Duplicate rows share the same key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def add_document_key(docs: DataFrame) -> DataFrame:
    """Return each row's key as `document`, with its original columns nested in a `row` struct."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))
