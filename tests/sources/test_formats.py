import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmart import Tables, open_tables
from reelmart.sources.formats import FORMATS, export
from reelmart.sources.spec import SchemaError
from tests.support.results import assert_same_rows


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips(spark, awkward, tmp_path, file_format):
    db = open_tables(spark, awkward)
    # A comma-separated list cannot represent null array elements.
    film_df = db.film.withColumn(
        "special_features", F.array_compact("special_features")
    )
    tables = {"film": film_df if file_format == "csv" else db.film}
    tables |= {name: db[name] for name in ("address", "payment", "film_changes")}
    for name, df in tables.items():
        export(df, f"{tmp_path}/{name}.{file_format}", file_format)
        assert_same_rows(open_tables(spark, tmp_path)[name], df)


def test_export_fails_if_path_exists(spark, tmp_path):
    export(spark.range(1), f"{tmp_path}/rows")
    with pytest.raises(PySparkException, match="already exists"):
        export(spark.range(2), f"{tmp_path}/rows")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table rental"):
        open_tables(spark, tmp_path)["rental"]
    with pytest.raises(FileNotFoundError, match="rental was not given"):
        Tables(spark)["rental"]


def test_schema_error_lists_missing_and_mistyped_columns(spark, awkward, tmp_path):
    store_df = (
        open_tables(spark, awkward)
        .store.drop("address_id")
        .withColumn("store_id", F.lit("1"))
    )
    export(store_df, f"{tmp_path}/store.parquet")
    for db in (open_tables(spark, tmp_path), Tables(spark, frames={"store": store_df})):
        with pytest.raises(
            SchemaError, match="store_id is string.*address_id is missing"
        ):
            db.check_columns("store")
