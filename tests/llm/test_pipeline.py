from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmart.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text
from tests.llm.test_packing import assert_gapless
from tests.support.results import collect_rows

FOOTER = "all rights are kept by the made up owner of these pages"


@pytest.fixture
def write_tables(table, tmp_path):
    def write(docs_df, labels):
        docs_df = docs_df.withColumns(
            {"lang": F.lit("en"), "n_chars": F.length("text").cast("long")}
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        table(labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, documents, write_tables):
    clean_rows = [
        (n, f"{generate_text(n, 200)}\n{FOOTER}", "abc"[n % 3]) for n in range(100, 160)
    ]
    # Deliberately corrupted to simulate low-quality documents.
    corrupted_rows = [
        (n, generate_text(n, 200).replace(" ", "$$$ "), "a") for n in range(200, 210)
    ]
    single_line = " ".join(generate_text(300, 2000).split())
    rewrapped_rows = [
        (300, single_line, "a"),
        (301, f"{single_line[:4000]}\n{single_line[4000:]}", "b"),
    ]
    docs_df = documents(clean_rows + corrupted_rows + rewrapped_rows + EDGE_CASE_ROWS)
    labels = [(n, 1) for n in range(100, 140)] + [(n, 0) for n in range(200, 205)]
    input_dir = write_tables(
        docs_df.withColumns({name: F.lit(0) for name in CONFLICTING_COLUMN_NAMES}),
        labels,
    )

    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    input_df, *intermediate_dfs, packed_df = stage_dfs
    assert all(df.dtypes == input_df.dtypes for df in intermediate_dfs)
    filtered, line_deduped, doc_deduped, mixed = (
        collect_rows(df, "doc_id", "text", "n_chars") for df in intermediate_dfs
    )

    filtered_ids = {row[0] for row in filtered}
    assert filtered_ids >= {*range(100, 160), 300, 301} and not filtered_ids & {
        1,
        2,
        3,
        4,
        *range(200, 210),
    }
    assert [doc_id for doc_id, text, _ in line_deduped if FOOTER in text] == [100]
    assert all(len(text) == n_chars for _, text, n_chars in line_deduped)
    assert sorted(row[0] for row in Counter(line_deduped) - Counter(doc_deduped)) == [
        5,
        301,
    ]
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) == 3
    total_tokens = sum(
        len(brute_force.token_ids("word_bpe_49k.json", text)) for _, text, _ in mixed
    )
    assert sum(collect_rows(packed_df, "length")) == total_tokens
    assert_gapless(collect_rows(packed_df, "sequence_id", "offset", "length"), 2048)


def test_empty_input_produces_empty_output(spark, no_docs, write_tables):
    assert corpus_pipeline.run(spark, write_tables(no_docs, [])).isEmpty()
