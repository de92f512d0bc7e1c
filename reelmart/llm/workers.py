"""Utilities for running this library's Python code on executors."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmart.sources import files
from reelmart.sources.scratch import get_checkpoint_folder

_shipped_applications: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if sc.applicationId in _shipped_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{files.create_temporary_folder(spark, get_checkpoint_folder(spark))}/reelmart-code.zip"
        files.create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)


def apply_text_udf(
    spark: SparkSession, func: Callable[[bytes], object], return_type: str, text: Column
) -> Column:
    """Apply `func` to each text's UTF-8 bytes in an Arrow UDF, treating null as empty."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    return text_udf(text.cast("binary"))
