"""Compare the operators with brute-force implementations on the full sample tables."""

from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmart.llm import queries
from tests.llm import brute_force
from tests.llm.test_packing import assert_gapless
from tests.support.results import collect_by_key, collect_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def column(folder):
    """Return a function that reads a column into a dict keyed and sorted by the table's first column."""

    def read_column(table_name, column_name):
        arrow_table = pq.read_table(folder / f"{table_name}.parquet")
        return dict(
            sorted(
                zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
            )
        )

    return read_column


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_archived_pages(spark, folder, column):
    payloads = {n: (html or "").encode() for n, html in column("pages", "html").items()}
    canonical_ids = {payload: n for n, payload in payloads.items()}
    assert sorted(collect_rows(queries.archived_pages(spark, folder))) == [
        (n, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if canonical_ids[payload] == n
            else ("revisit", canonical_ids[payload])
        )
        for n, payload in payloads.items()
    ]


def test_personal_data(spark, folder, texts):
    actual = collect_rows(queries.personal_data(spark, folder))
    assert len(actual) == len(texts) and any(spans for *_, spans in actual)
    for doc_id, *counts, digest, spans in actual:
        base_spans = brute_force.find_base_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        kind_counts = Counter(kind for kind, _, _ in base_spans)
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))


def test_packed_pieces(spark, folder, texts):
    packed_df = queries.packed_pieces(spark, folder)
    expected = [
        (doc_id, start // 2048, start, len(chunk), checksum(chunk))
        for doc_id, text in texts.items()
        for ids in [brute_force.token_ids("word_bpe_49k.json", text)]
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert (
        sorted(
            collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        )
        == expected
    )
    num_sequences = assert_gapless(
        collect_rows(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert num_sequences <= ceil(sum(row[3] for row in expected) / 2048) + 1


def test_nearest_embeddings(spark, folder, column):
    codes = {
        n: sum(1 << bit for bit, value in enumerate(vector) if value > 0)
        for n, vector in column("embeddings", "embedding").items()
    }
    query_codes = {n: code for n, code in codes.items() if n % 50 == 0}
    expected = brute_force.find_nearest_neighbors(
        query_codes, codes, 10, skip_own_id=True
    )
    assert sorted(collect_rows(queries.nearest_embeddings(spark, folder))) == expected


def test_source_mix(spark, folder, texts, column):
    sources = column("documents", "source")
    source_sizes = Counter()
    sampled_by_source = Counter()
    for doc_id, text in texts.items():
        source_sizes[sources[doc_id]] += len(brute_force.words(text))
    targets = brute_force.compute_source_targets(source_sizes)
    columns = "size", "source_size", "target", "taken"
    actual = collect_by_key(queries.source_mix(spark, folder), "doc_id", *columns)
    assert actual.keys() == texts.keys()
    for doc_id, (size, source_size, target, sampled_words) in actual.items():
        source = sources[doc_id]
        assert (size, source_size) == (
            len(brute_force.words(texts[doc_id])),
            source_sizes[source],
        )
        assert target == pytest.approx(targets[source]) and sampled_words in (
            0,
            size,
            2 * size,
            3 * size,
        )
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(targets, rel=0.02)


def test_deduplicated_lines(spark, folder, texts):
    actual = collect_by_key(
        queries.deduplicated_lines(spark, folder), "doc_id", "text", "removed_lines"
    )
    for (doc_id, text), removed_lines in zip(
        texts.items(), brute_force.find_similar_lines(texts.values())
    ):
        retained_lines = (
            line for i, line in enumerate(text.split("\n")) if i not in removed_lines
        )
        assert actual[doc_id] == ("\n".join(retained_lines), removed_lines)


def test_simhash_groups(spark, folder, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.hamming_components(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(collect_rows(queries.simhash_groups(spark, folder))) == expected


def test_stored_token_ids(spark, folder, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = brute_force.token_ids("byte_bpe_50k.json", text)
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert sorted(collect_rows(queries.stored_token_ids(spark, folder))) == expected


def test_quality_verdicts(spark, folder, texts, column):
    actual = sorted(collect_rows(queries.quality_verdicts(spark, folder)))
    expected = [
        (doc_id, *brute_force.compute_rule_statistics(text))
        for doc_id, text in texts.items()
    ]
    assert [row[:7] for row in actual] == expected
    labels = column("labels", "quality")
    forest_predictions = {
        n: is_kept for n, *_, base_failed, is_kept, _ in actual if not base_failed
    }
    is_correct = [
        forest_predictions[n] == label
        for n, label in labels.items()
        if n in forest_predictions
    ]
    assert np.mean(is_correct) > 0.97
