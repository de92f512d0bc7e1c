"""Scratch storage for intermediate tables that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint folder.

    The setting is optional only in local mode, where all executors share one machine.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{_block_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the `with` block.

    Otherwise they remain until the application ends, which can be costly in a stream or notebook.
    """
    with files.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss. Unlike `checkpoint()`, it supports column
    pruning and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_folder = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_folder)
    with _application_folders_lock:
        if key not in _application_folders:
            _application_folders[key] = files.create_temporary_folder(
                spark, checkpoint_folder
            )
        return _application_folders[key]
