"""Test each stream against its reference SQL, with out-of-order rows and interrupted runs."""

from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest

from reelmart import open_tables, read_published
from reelmart.sources.formats import export
from reelmart.sources.publishing import OutputFolder
from reelmart.statements import get_sql_statement
from reelmart.streaming import sink
from reelmart.streaming.customer_value import customer_rfm_stream
from reelmart.streaming.film_text import film_text_sync_stream
from reelmart.streaming.sink import STATE_SETTINGS, PublishingSink
from reelmart.streaming.state import read_rows_for_batch_keys
from reelmart.streaming.stock import inventory_status_stream
from reelmart.streaming.trade import monthly_revenue_stream, store_hourly_demand_stream
from tests.support.awkward import generate_edge_case_dataset
from tests.support.results import assert_same_rows, run_duckdb_query, collect_rows
from tests.support.stops import stopped_before_publishing

STREAMED_TABLES = {
    monthly_revenue_stream: ["payment"],
    store_hourly_demand_stream: ["rental"],
    film_text_sync_stream: ["film_changes"],
    inventory_status_stream: ["rental_changes"],
    customer_rfm_stream: ["rental", "payment"],
}


@pytest.fixture
def spark(spark):
    """Use a separate session with few shuffle partitions, so restarts open few state stores."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.mark.parametrize("stream", STREAMED_TABLES)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, stream, tmp_path, output, monkeypatch
):
    builder = generate_edge_case_dataset(tmp_path / "tables", seed=2)
    pending_rows = {table: builder.rows.pop(table) for table in STREAMED_TABLES[stream]}
    tables = builder.write()
    apply_batch = PublishingSink.__call__

    def write_chunks(*chunk_indices):
        for chunk_index in chunk_indices:
            for table, rows in pending_rows.items():
                builder.deliver(table, rows[chunk_index::4])

    def run_stream():
        return stream(spark, tables, output, files_per_batch=1)

    def apply_batch_then_fail(sink, batch_df, batch_id):
        apply_batch(sink, batch_df, batch_id)
        raise InterruptedError("stopped after publishing")

    write_chunks(0)
    assert_same_rows(run_stream(), run_duckdb_query(tables, get_sql_statement(stream)))
    write_chunks(1, 2, 3)
    with stopped_before_publishing():
        run_stream()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="after publishing"
    ):
        patch.setattr(PublishingSink, "__call__", apply_batch_then_fail)
        run_stream()
    replayed_version = read_published(spark, output)
    assert replayed_version.labels["batch_id"] == 1
    assert_same_rows(run_stream(), run_duckdb_query(tables, get_sql_statement(stream)))
    assert read_published(spark, output).number == replayed_version.number + 2


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, shop, output):
    def wait_for_version(number):
        deadline = monotonic() + 120
        while OutputFolder(spark, output).current().number < number:
            assert monotonic() < deadline and not stream_future.done()
            sleep(0.1)

    shop.add("payment", amount="2.00")
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            monthly_revenue_stream,
            spark,
            shop.write(),
            output,
            interval="100 milliseconds",
        )
        try:
            wait_for_version(1)
            shop.deliver("payment", shop.rows["payment"])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(
        read_published(spark, output)["monthly_revenue"], "revenue"
    ) == ["4.00"]


@pytest.mark.parametrize("layout", ["csv", "partitioned"])
def test_stream_reads_csv_and_partitioned_sources(spark, awkward, tmp_path, layout):
    payments_df = open_tables(spark, awkward).payment
    if layout == "csv":
        export(payments_df, f"{tmp_path}/payment.csv", "csv")
    else:
        with_month_df = payments_df.selectExpr("*", "month(payment_date) AS month")
        with_month_df.write.partitionBy("month").parquet(f"{tmp_path}/payment.parquet")
    expected = run_duckdb_query(awkward, get_sql_statement(monthly_revenue_stream))
    assert_same_rows(monthly_revenue_stream(spark, tmp_path), expected)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward, output
):
    film_text_sync_stream(spark, awkward, output)
    assert "RocksDBStateStoreProvider" in (output / "_checkpoint/offsets/0").read_text()
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None, None]


def test_rejects_existing_output_without_checkpoint(spark, awkward, output):
    OutputFolder(spark, output).publish({}, batch_id=0)
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        store_hourly_demand_stream(spark, awkward, output)


def test_rejects_static_dataframe_as_streaming_source(spark, awkward):
    db = open_tables(spark, awkward)
    with pytest.raises(ValueError, match="must be a stream"):
        monthly_revenue_stream(spark, db.replacing(payment=db.payment))


def test_small_batches_avoid_full_rewrites_and_clean_up_old_versions(
    spark, shop, output, monkeypatch
):
    monkeypatch.setattr(sink, "KEPT_VERSIONS", 2)
    for _ in range(200):
        shop.film()
    for film_id in range(1, 21):
        shop.add("film_changes", op="delete", old_film_id=film_id)
    for change in shop.rows.pop("film_changes"):
        shop.deliver("film_changes", [change])
    assert (
        film_text_sync_stream(spark, shop.write(), output, files_per_batch=1).count()
        == 180
    )
    current = read_published(spark, output)
    assert current.number == 21
    assert current.tables["film_text"].folder.startswith("film_text/0000000001")
    assert len(list(output.glob("film_text/*"))) <= 5
    assert len(list(output.glob("_versions/*.json"))) == 2


@pytest.mark.parametrize(
    ("keys", "pushed"), [(3, "In(rental_id"), (1001, "OrEqual(rental_id")]
)
def test_batch_key_filter_is_pushed_down_to_table_scan(
    spark, sample, capsys, keys, pushed
):
    rentals_df = open_tables(spark, sample).rental
    batch_df = spark.range(keys).toDF("rental_id")
    matched_df = read_rows_for_batch_keys(rentals_df, batch_df, ["rental_id"])
    assert_same_rows(matched_df, rentals_df.join(batch_df, "rental_id"))
    matched_df.explain("formatted")
    assert pushed in capsys.readouterr().out
