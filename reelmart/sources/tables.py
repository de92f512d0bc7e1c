"""Access to the input tables that every report and job reads."""

import hashlib
import os
from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import date
from functools import wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import truncate_to_month, month_start, in_time_range
from reelmart.operators.frames import create_literal_df
from reelmart.sources import files
from reelmart.sources.formats import TableFile
from reelmart.sources.schema import SPECS
from reelmart.sources.scratch import materialize
from reelmart.sources.spec import TableSpec, require_columns


class Tables:
    """Input tables, accessed by name: `db.rental` or `db["rental"]`.

    A table is taken from `frames` if present, and otherwise read from `folder`. Pass DataFrames
    to use catalog tables, a JDBC source or anything else that Spark can read. For jobs to resume
    across applications, also pass a `frames_id` that changes whenever their content does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        *,
        frames_id: str | None = None,
        shares_work: bool = False,
    ):
        self.spark = spark
        self.shares_work = shares_work
        self.folder = None if folder is None else os.fspath(folder).rstrip("/")
        self._frames = dict(frames or {})
        self._frames_id = frames_id or (uuid4().hex if frames else "")
        self._built: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return _select_declared_columns(self._stored(name), SPECS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SPECS:
            raise AttributeError(name)
        return self[name]

    def dated(self, name: str, *, start: date = date.min, end: date) -> DataFrame:
        """Return the rentals or payments from `start` (inclusive) to `end` (exclusive).

        If the table is partitioned by month, only the matching partitions are read.
        """
        df, spec = self._stored(name), SPECS[name]
        if spec.month_column in df.columns:
            df = df.where(in_time_range(spec.month_column, month_start(start), end))
        return _select_declared_columns(
            df.where(in_time_range(spec.dated_by, start, end)), spec
        )

    def with_month(self, name: str) -> DataFrame:
        """Return the rentals or payments with a `month` column that supports partition pruning."""
        df, spec = self._stored(name), SPECS[name]
        is_partitioned = spec.month_column in df.columns
        month = (
            F.col(spec.month_column)
            if is_partitioned
            else truncate_to_month(spec.dated_by)
        )
        return df.select(
            *_select_declared_columns(df, spec).columns, month.alias("month")
        )

    def kept(self, spec: TableSpec) -> DataFrame:
        """Return a state table from an earlier job's output; empty for any other source."""
        if spec.name in self._frames:
            return self[spec.name]
        return create_literal_df(self.spark, [], spec.schema.toDDL()).limit(0)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a table as a stream: the supplied streaming DataFrame, or else a file stream."""
        if name not in self._frames:
            return _select_declared_columns(
                self._file(name).read_stream(files_per_batch), SPECS[name]
            )
        if not self._frames[name].isStreaming:
            raise ValueError(f"table {name} must be a stream or be read from a folder")
        return self[name]

    def replacing(self, frames_id: str | None = None, **frames: DataFrame) -> "Tables":
        """Return a copy in which the given DataFrames override the tables of the same name."""
        return Tables(
            self.spark,
            self.folder,
            {**self._frames, **frames},
            frames_id=f"{self._frames_id} {frames_id or uuid4().hex}",
            shares_work=self.shares_work,
        )

    def sharing_work(self) -> "Tables":
        """Return a copy that materializes each `shared` step once for reuse across reports."""
        return Tables(
            self.spark,
            self.folder,
            self._frames,
            frames_id=self._frames_id,
            shares_work=True,
        )

    def check_columns(self, name: str) -> None:
        """Raise `SchemaError` if a declared column is missing or has the wrong type."""
        if name in self._frames:
            require_columns(SPECS[name], self._frames[name].schema)
        else:
            self._file(name).check_columns()

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a digest that a resumed job uses to detect changes to these inputs."""
        paths = [self._file(name).path for name in names if name not in self._frames]
        files_fingerprint = files.fingerprint_paths(self.spark, paths) if paths else ""
        return hashlib.sha256(
            f"{self._frames_id} {files_fingerprint}".encode()
        ).hexdigest()

    def once(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the DataFrame memoized under `key`, building it on first use. Thread-safe."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._built:
                self._built[key] = build()
            return self._built[key]

    def _stored(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return self.once(name, lambda: self._file(name).read())

    def _file(self, name: str) -> TableFile:
        if self.folder is None:
            raise FileNotFoundError(
                f"table {name} was not given, and there is no folder to read"
            )
        return TableFile.find(self.spark, self.folder, SPECS[name])


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a folder, or return `source` if it is already a `Tables` instance."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def shared(build: Callable[[Tables], DataFrame]) -> Callable[[Tables], DataFrame]:
    """Mark an expensive step that several reports depend on.

    For a single report, the step stays in the lazy query plan so that Spark can prune what the
    report does not need. With tables from `sharing_work`, it is materialized once and reused.
    """

    @wraps(build)
    def wrapper(db: Tables) -> DataFrame:
        if db.shares_work:
            return db.once(build, lambda: materialize(build(db)))
        return build(db)

    return wrapper


def _select_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop partition columns and other undeclared columns, which could collide with a report's."""
    extra_columns = [name for name in df.columns if name not in spec.columns]
    return df.drop(*extra_columns) if extra_columns else df
