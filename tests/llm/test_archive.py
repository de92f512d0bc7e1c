from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmart.llm import archive, warc
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.support.results import collect_rows

FIXED_TIMESTAMP = datetime(2024, 5, 1, 12, tzinfo=UTC)
WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
# Synthetic pages, including a payload and a URL that mimic WARC header lines.
PAGES = [
    (1, "http://a.example/", "same"),
    (9, "http://b.example/", "same"),
    (2, "http://c.example/", "same"),
    (2, "http://c.example/", "same"),
    (None, "http://d.example/", "same"),
    (3, None, None),
    (4, "http://é.example/\r\nWARC-Page-ID: 7", ""),
    (5, "http://e.example/", WARC_LIKE_TEXT),
    (6, "http://f.example/", "long" * 500_000),
]


@pytest.fixture(scope="module")
def pages(table):
    pages_df = table(PAGES, "page_id long, url string, html string")
    return pages_df.withColumns({name: F.lit(1) for name in CONFLICTING_COLUMN_NAMES})


@pytest.fixture(scope="module")
def records(pages):
    return warc.build_page_records(pages, FIXED_TIMESTAMP).cache()


def test_max_page_id_stores_payload_and_duplicates_become_revisits(records):
    parsed_df = warc.parse_records(records).withColumn("holder", F.col("page_id"))
    resolved_df = warc.resolve_revisits(parsed_df, ["payload", "holder"])
    assert Counter(
        collect_rows(resolved_df, "page_id", "record_type", "holder", "payload")
    ) == {
        (9, "response", 9, b"same"): 1,
        (1, "revisit", 9, b"same"): 1,
        (2, "revisit", 9, b"same"): 2,
        (None, "revisit", 9, b"same"): 1,
        (4, "response", 4, b""): 1,
        (3, "revisit", 4, b""): 1,
        (5, "response", 5, WARC_LIKE_TEXT.encode()): 1,
        (6, "response", 6, b"long" * 500_000): 1,
    }


def test_payloads_below_min_shared_bytes_are_not_deduplicated(pages):
    parsed_df = warc.parse_records(
        warc.build_page_records(pages, FIXED_TIMESTAMP, min_shared_bytes=5)
    )
    assert set(collect_rows(parsed_df, "record_type")) == {"response"}


def test_headers_have_correct_content_length_and_digest(records):
    for record in collect_rows(records):
        header, body = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-01T12:00:00Z")
        assert (
            len(fields) == len(lines)
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        if fields["WARC-Type"] == "response":
            digest = b32encode(
                sha1(body[:-4].split(b"\r\n\r\n", 1)[1]).digest()
            ).decode()
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"


def test_archive_round_trips_arbitrary_bytes_and_deduplicates_payloads(
    spread_out, records, output
):
    # Synthetic input: a record from another tool, plus bytes that are not valid WARC records.
    resource_record = (
        b"WARC/1.0\r\nwarc-type:  resource\r\nContent-Length: 4\r\n\r\nsame\r\n\r\n"
    )
    external_records = [resource_record] * 900 + [
        b"",
        b"\xff\x00",
        b"WARC/1.1\r\n\xfe\r\n\r\n\x80cut",
        None,
    ]
    archive.store_records(records, str(output))
    second_crawl_df = spread_out.createDataFrame(
        [(record,) for record in external_records], "record binary"
    )
    archive.store_records(second_crawl_df, str(output), crawl="second")
    restored_df = archive.restore_records(spread_out, str(output))
    assert Counter(collect_rows(restored_df)) == Counter(
        collect_rows(records) + external_records
    )
    assert pq.read_table(output / "payloads")["payload"].to_pylist().count(b"same") == 1


def test_restore_detects_corrupted_payload(spread_out, records, output):
    archive.store_records(records, str(output))
    # Simulate corruption: overwrite every payload but keep its original content address.
    for file in (output / "payloads").glob("part-*"):
        payload_table = pq.read_table(file)
        corrupted_payloads = pa.array([b"forged"] * len(payload_table), pa.binary())
        pq.write_table(payload_table.set_column(1, "payload", corrupted_payloads), file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged or missing payload"):
        archive.restore_records(spread_out, str(output)).collect()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip(spread_out, records, output, compression):
    warc.write_warc_files(records, str(output), compression)
    loaded_df = warc.read_warc_files(spread_out, str(output))
    assert Counter(collect_rows(loaded_df)) == Counter(collect_rows(records))


def test_rejects_truncated_warc_file(spread_out, records, tmp_path):
    (tmp_path / "cut.warc").write_bytes(collect_rows(records)[0][:-6])
    with pytest.raises(Exception, match="does not end where"):
        warc.read_warc_files(spread_out, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spread_out, pages, output):
    archive.store_records(
        warc.build_page_records(pages.limit(0), FIXED_TIMESTAMP), str(output)
    )
    restored_df = warc.parse_records(archive.restore_records(spread_out, str(output)))
    assert warc.resolve_revisits(restored_df).isEmpty()
