"""Content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. `payloads` stores each distinct payload once,
keyed by its SHA-256 hash (`address`). `headers` stores the remaining bytes of each record
verbatim, along with that address. Joining the two reconstructs the original records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.warc import split_records
from reelmart.llm.workspace import frugal_settings
from reelmart.operators.skew import salted_join
from reelmart.sources import files

_PAYLOAD_SCHEMA = "address binary, payload binary"
_HEADER_SCHEMA = "address binary, head binary, tail binary"


def store_records(records: DataFrame, archive_path: str, crawl: str = "first") -> None:
    """Append records to an archive under a `crawl` partition that must not exist yet.

    Addresses are computed from the payload bytes, never read from a header. Payloads are written
    first, so an interrupted run leaves no record without its payload and is safe to retry. All
    input round-trips exactly, including duplicates and nulls. Concurrent writers are not supported.
    """
    spark = records.sparkSession
    address = F.when(F.length("payload") > 0, _content_address(F.col("payload")))
    record_parts = split_records(records).withColumn("address", address)
    payloads = record_parts.select("address", "payload").dropDuplicates(["address"])
    if files.exists(spark, f"{archive_path}/payloads"):
        payloads = payloads.join(
            _read_payloads(spark, archive_path), "address", "left_anti"
        )
    with frugal_settings(spark):
        non_empty_payloads = payloads.where(F.length("payload") > 0)
        non_empty_payloads.write.parquet(
            f"{archive_path}/payloads", mode="append", compression="zstd"
        )
        headers = record_parts.select("address", "head", "tail")
        headers.write.parquet(
            f"{archive_path}/headers/crawl={crawl}", compression="zstd"
        )


def restore_records(spark: SparkSession, archive_path: str) -> DataFrame:
    """Reconstruct every `record` in an archive, byte for byte.

    Each payload is verified against its address; a corrupt or missing payload fails the job.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{archive_path}/headers")
    valid_payloads = _read_payloads(spark, archive_path).where(
        _content_address(F.col("payload")) == F.col("address")
    )
    has_payload = F.col("address").isNotNull()
    joined = salted_join(
        headers.where(has_payload), valid_payloads, ["address"], "head", "left"
    )
    payload_error = F.raise_error(
        F.concat(F.lit("damaged or missing payload "), F.hex("address"))
    )
    restored = joined.select(
        F.concat("head", F.coalesce("payload", payload_error), "tail").alias("record")
    )
    return restored.union(headers.where(~has_payload).select(F.concat("head", "tail")))


def _read_payloads(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{archive_path}/payloads")


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))
