"""Queries that run each operator with production settings on a full table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    archive,
    code_search,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    warc,
)
from reelmart.llm.line_dedup import remove_similar_lines
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.tokens import get_vocabulary_path
from reelmart.operators.windows import with_preceding_sum
from reelmart.sources.scratch import materialize, new_scratch_path

PACKING_VOCABULARY = "word_bpe_49k.json"
TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = mixing.repeating_weights([5, 2, 1])
QUERY_ID_STEP = 50


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive `pages` as WARC records, read them back, and return each page's metadata.

    For a revisit record, `refers_to` is the page whose response record contains the payload.
    """
    archive_path = new_scratch_path(spark)
    records_df = warc.build_page_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    archive.store_records(records_df, archive_path)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc.base32_sha1(F.col("payload")),
        "holder": F.col("page_id"),
    }
    restored_df = warc.parse_records(archive.restore_records(spark, archive_path))
    metadata_df = restored_df.withColumns(payload_columns).drop("payload")
    return warc.resolve_revisits(metadata_df, list(payload_columns)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts by base PII type, a hash of its base spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("pii", lambda span: span["kind"] == kind)).cast("long")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(r.kind).alias(f"n_{r.kind}")
            for r in pii.RECOGNIZERS
            if r.is_base
        ),
        F.sha2(format_spans(F.filter("pii", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its sequence position."""
    return compute_piece_placements(read_table(spark, data_dir, "documents"))


def compute_piece_placements(docs: DataFrame) -> DataFrame:
    """Compute the `packed_pieces` result for any DataFrame of documents."""
    pieces_df = packing.chunk_documents(docs, get_vocabulary_path(PACKING_VOCABULARY))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by sign code of each embedding whose id is a multiple of 50."""
    code = code_search.sign_code(F.col("embedding")).alias("code")
    codes_df = materialize(
        read_table(spark, data_dir, "embeddings").select(
            F.col("vec_id").alias("id"), code
        )
    )
    queries_df = codes_df.where(F.col("id") % QUERY_ID_STEP == 0)
    return code_search.nearest_codes(queries_df, codes_df, k=10, skip_own_id=True)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop near duplicates of earlier lines and return each text with its removed line numbers."""
    deduplicated_df = remove_similar_lines(read_table(spark, data_dir, "documents"))
    removed_count = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated_df.select("doc_id", "text", removed_count, "removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix."""
    plan_df = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("repeats") * F.col("size")).alias("taken")
    return plan_df.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "repeats",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups_df.select("document.doc_id", hex_fingerprint, "component_id")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    output_path = new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_path, get_vocabulary_path(TOKEN_FILE_VOCABULARY))
    stored_df = (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    sort_columns = ["doc_id", "file", "position"]
    offsets_df = with_preceding_sum(
        materialize(stored_df), "start", "n_tokens", sort_columns
    )
    return offsets_df.select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its base rule and isolation forest results."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.judge_quality(docs, labels)
    return quality_df.select(
        "document.doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )
