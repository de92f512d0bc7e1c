"""Build, parse, read and write WARC 1.1 records.

A DataFrame of records stores their raw bytes in the `record` column.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.workers import ship_library
from reelmart.llm.workspace import keeps_only_result
from reelmart.operators.skew import salted_join
from reelmart.sources.scratch import materialize

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000

# The base32hex alphabet that `conv` outputs, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_shared_bytes: int = 0
) -> DataFrame:
    """Build a `record` for each row of `page_id`, `url` and `html`, with the UTF-8 HTML as payload.

    Identical payloads of at least `min_shared_bytes` are deduplicated: the page with the largest id
    becomes the response record and the others become revisit records. Null HTML becomes an empty
    payload, a null URL becomes "about:blank", and a null id sorts lowest and is omitted from the
    header. Duplicate rows produce duplicate records. Whitespace and control characters in a URL are
    replaced with "%20" so that they cannot corrupt the header.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20"
    )
    capture = F.struct("page_id", F.sha2(payload, 256).alias("digest")).alias("capture")
    pages = pages.select(capture, url.alias("url"), payload.alias("payload"))
    revisits = _find_revisits(pages.where(F.length("payload") >= min_shared_bytes))

    is_revisit = F.col("original").isNotNull()
    warc_date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("capture")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("capture.page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original.capture"))),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    record = F.concat(
        _build_header("WARC/1.1", fields), "block", F.lit(BLANK_LINE.encode())
    )
    joined = pages.join(revisits, "capture", "left")
    return joined.withColumn("block", block).select(record.alias("record"))


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into `head`, `payload` and `tail`, which concatenate to the original bytes.

    `head` contains the WARC header and, for HTTP records, the HTTP header. Input that is not a
    record gets an empty payload, and a null record gives null in all three columns.
    """
    # ISO-8859-1 maps each byte to one character, so string offsets equal byte offsets.
    text = F.decode("record", "ISO-8859-1")
    size = F.length("record")
    is_http = _extract_header_field(F.col("text"), "Content-Type").ilike(
        "application/http%"
    )
    headers = F.expr(f"substring_index(text, '{BLANK_LINE}', headers)")
    payload_end = F.greatest(size - len(BLANK_LINE), F.lit(0))
    head_end = F.least(F.length(headers) + len(BLANK_LINE), payload_end)
    return (
        records.select("record", F.substring_index(text, BLANK_LINE, 2).alias("text"))
        .withColumn("headers", F.when(is_http, 2).otherwise(1))
        .withColumn("head_end", head_end)
        .select(
            F.substring("record", 1, "head_end").alias("head"),
            F.substring(
                "record", F.col("head_end") + 1, payload_end - F.col("head_end")
            ).alias("payload"),
            F.substring("record", payload_end + 1, len(BLANK_LINE)).alias("tail"),
        )
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into `record_id`, `record_type`, `page_id`, `url`, `refers_to` and `payload`.

    Missing header fields are null.
    """
    header = F.col("header")
    decoded_header = F.make_valid_utf8(F.col("head").cast("string")).alias("header")
    return (
        split_records(records)
        .select(decoded_header, "payload")
        .select(
            _extract_header_field(header, "WARC-Record-ID").alias("record_id"),
            _extract_header_field(header, "WARC-Type").alias("record_type"),
            _extract_header_field(header, "WARC-Page-ID")
            .try_cast("long")
            .alias("page_id"),
            _extract_header_field(header, "WARC-Target-URI").alias("url"),
            _extract_header_field(header, "WARC-Refers-To").alias("refers_to"),
            "payload",
        )
    )


def resolve_revisits(
    parsed: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the referenced record, or with null if it is missing."""
    parsed = materialize(parsed)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = parsed.where(~is_revisit)
    originals = non_revisits.select(F.col("record_id").alias("refers_to"), *columns)
    originals = originals.dropDuplicates(["refers_to"])
    revisits = parsed.where(is_revisit).drop(*columns)
    return non_revisits.unionByName(
        salted_join(revisits, originals, ["refers_to"], "record_id", "left")
    )


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write non-null records as WARC files in a new folder. `compression` is "gzip" or "none"."""
    # The text writer writes string bytes unchanged and appends the line separator.
    unterminated = F.substring("record", 1, F.length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    writer = records.where(F.col("record").isNotNull()).select(unterminated).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        folder, compression, BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files of up to 2 GB. A corrupt file fails the job."""
    ship_library(spark)
    files_df = spark.read.load(path, "binaryFile").select("content")
    return files_df.mapInArrow(_parse_file_batches, "record binary")


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 digest of `content` in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (F.substring(hex_digest, start, 10) for start in range(1, 40, 10))
        digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))
        return F.translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)

    # Use `transform` so that the digest is computed once rather than for each of the four chunks.
    return F.transform(F.array(F.sha1(content)), hex_to_base32)[0]


@keeps_only_result
def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return each `capture` with a duplicate payload and the `original` that stores the payload."""
    captures = materialize(pages.select("capture", "capture.digest", "url"))
    originals = (
        captures.groupBy("digest")
        .agg(
            F.max(F.struct("capture", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where(F.col("pages") > 1)
    )
    return (
        salted_join(captures, materialize(originals), ["digest"], "capture")
        .where(F.col("capture") != F.col("original.capture"))
        .select("capture", "original")
        .distinct()
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header and its terminating blank line to bytes, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END)).cast(
        "binary"
    )


def _extract_header_field(text: Column, name: str) -> Column:
    """Extract a field from the WARC header at the start of `text`."""
    value = F.regexp_extract(
        F.substring_index(text, BLANK_LINE, 1), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _record_id(capture: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    name_hash = F.md5(F.concat_ws(" ", capture["page_id"], capture["digest"]))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_file_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            for records in batched(_iter_records(content.as_py()), 256):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    terminator = BLANK_LINE.encode()
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while first_line := stream.readline():
        header = first_line + b"".join(takewhile(bytes.strip, stream))
        length_match = _CONTENT_LENGTH.search(header)
        if not (header.startswith(b"WARC/") and length_match):
            raise ValueError("a WARC file has a damaged header")
        block = stream.read(int(length_match[1]))
        if stream.read(len(terminator)) != terminator:
            raise ValueError("a WARC record does not end where its header says")
        yield header + LINE_END.encode() + block + terminator
