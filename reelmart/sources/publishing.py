"""Atomic, versioned publishing of a job's output tables.

A job stages its tables as Parquet folders, then commits them by creating one small manifest that
lists them. Readers follow the latest manifest, so they never see a partially written table, and an
interrupted job leaves the previous version current:

    OUTPUT/_versions/0000000002.json
    OUTPUT/rental/0000000002-5f3a.../part-*.parquet
    OUTPUT/payment/0000000002-5f3a.../part-*.parquet

Nothing is overwritten. A long-running writer may call `retire` to delete its own old versions,
and `OutputFolder.superseded` lists the other folders that a retention job may delete.
"""

import json
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.changelog import IS_DELETED, latest_per_key, apply_changes
from reelmart.operators.frames import create_literal_df, union_all
from reelmart.session import map_concurrently
from reelmart.sources import files
from reelmart.sources.layout import BucketLayout
from reelmart.sources.schema import SPECS
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

Output = str | os.PathLike | None

# A patch is compacted into the preceding part unless that part has over this many times its rows.
# This keeps the patch count low, and a full rewrite needs changes proportional to the table's size.
COMPACTION_RATIO = 4


@dataclass(frozen=True)
class StoredTable:
    """A manifest entry: a table's base snapshot and the keyed patches written since."""

    schema: dict
    folder: str
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    layout: dict | None = None

    @property
    def folders(self) -> list[str]:
        """The base folder followed by the patch folders. Folder names are never reused."""
        return [self.folder, *self.patches]


class Version:
    """A consistent snapshot of the output tables, with the labels set by the job."""

    def __init__(
        self,
        output: "OutputFolder",
        number: int,
        tables: Mapping[str, StoredTable],
        labels: dict,
    ):
        self.output = output
        self.number = number
        self.tables = dict(tables)
        self.labels = labels

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        entry = self.tables[name]
        base_df = self._read_full_copy(entry)
        if not entry.patches:
            return base_df
        return apply_changes(
            base_df, self._read_patches(entry, entry.patches), entry.key
        )

    def get(self, name: str, schema_ddl: str) -> DataFrame:
        """Return a table, or an empty DataFrame with this schema if it is not written yet."""
        return (
            self[name]
            if name in self
            else create_literal_df(self.output.spark, [], schema_ddl)
        )

    def as_tables(self, over: Source | None = None) -> Tables:
        """Return these tables as a `source` for reports and jobs, falling back to `over`."""
        spark = self.output.spark
        frames = {name: self[name] for name in SPECS if name in self}
        folders = " ".join(
            folder for name in frames for folder in self.tables[name].folders
        )
        fallback_tables = Tables(spark) if over is None else open_tables(spark, over)
        return fallback_tables.replacing(frames_id=folders, **frames)

    def _read_full_copy(self, entry: StoredTable) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if entry.layout is None:
            return self._read(entry.folder, schema)
        location = self._location(entry.folder)
        return BucketLayout(**entry.layout).read(self.output.spark, location, schema)

    def _read_patches(self, entry: StoredTable, folders: Sequence[str]) -> DataFrame:
        """Read consecutive patches and return the latest change per key."""
        schema = StructType.fromJson(entry.schema).add(IS_DELETED, "boolean")
        if len(folders) == 1:
            return self._read(folders[0], schema)
        patches_df = union_all(
            self._read(folder, schema).withColumn("_patch", F.lit(patch_index))
            for patch_index, folder in enumerate(folders)
        )
        return latest_per_key(patches_df, entry.key, "_patch").drop("_patch")

    def _location(self, folder: str) -> str:
        return files.qualify_path(self.output.spark, f"{self.output.path}/{folder}")

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return self.output.spark.read.schema(schema).parquet(
            f"{self.output.path}/{folder}"
        )


class DraftVersion(Version):
    """An uncommitted version, visible only to its writer."""

    def put(
        self, name: str, df: DataFrame, layout: BucketLayout | None = None
    ) -> DataFrame:
        """Write a full table and return a DataFrame that reads the written files."""
        if layout is None:
            self.tables[name] = StoredTable(
                df.schema.jsonValue(), self._write(name, df)
            )
        else:
            df = layout.with_month(df)
            folder = self._new_folder(name)
            layout.write(df, self._location(folder))
            self.tables[name] = StoredTable(
                df.schema.jsonValue(), folder, layout=asdict(layout)
            )
        return self[name]

    def put_all(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, BucketLayout] | None = None,
    ) -> None:
        """Write several independent tables concurrently."""

        def write_table(name: str) -> None:
            self.put(name, tables[name], (layouts or {}).get(name))

        map_concurrently(self.output.spark, write_table, tables)

    def patch(self, name: str, changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert one row per key, or delete the key where the `IS_DELETED` column is true.

        Only the changes are written, so a small batch does not rewrite a large table. Returns the
        changes, read back from the written files.
        """
        input_columns = changes_df.columns
        if IS_DELETED not in input_columns:
            changes_df = changes_df.withColumn(IS_DELETED, F.lit(False))
        entry = self.tables[name]
        folder = self._write(name, changes_df.sortWithinPartitions(*key))
        self.tables[name] = replace(
            entry, key=list(key), patches=[*entry.patches, folder]
        )
        self._merge_small_parts(name)
        return self._read_patches(entry, [folder]).select(*input_columns)

    def publish(self, **labels: str | int) -> Version:
        """Commit this draft as the current version. Fails if another writer committed first."""
        tables = {name: asdict(entry) for name, entry in sorted(self.tables.items())}
        manifest = json.dumps({"labels": labels, "tables": tables}, indent=1)
        files.create_text(
            self.output.spark, self.output.manifest_path(self.number), manifest
        )
        log.info(
            "published version %d in %s: %s",
            self.number,
            self.output.path,
            ", ".join(tables),
        )
        version = Version(self.output, self.number, self.tables, labels)
        self.output.own_versions.append(version)
        return version

    def _merge_small_parts(self, name: str) -> None:
        entry = self.tables[name]
        *row_counts, merged_count = (
            self.output.row_count(folder) for folder in entry.folders
        )
        while row_counts and row_counts[-1] <= COMPACTION_RATIO * merged_count:
            merged_count += row_counts.pop()
        if not row_counts:
            self.put(
                name, self[name].hint("rebalance").sortWithinPartitions(*entry.key)
            )
        elif len(row_counts) < len(entry.patches):
            to_keep = entry.patches[: len(row_counts) - 1]
            to_compact = entry.patches[len(row_counts) - 1 :]
            compacted_df = self._read_patches(entry, to_compact).sortWithinPartitions(
                *entry.key
            )
            self.tables[name] = replace(
                entry, patches=[*to_keep, self._write(name, compacted_df)]
            )

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(f"{self.output.path}/{folder}")
        return folder

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/{self.number:010d}-{uuid4().hex}"
        self.output.own_folders.add(folder)
        return folder


class OutputFolder:
    """A folder of published versions, written by one job at a time.

    Without a path, it uses shared scratch storage and lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, path: Output = None):
        self.spark = spark
        self.path = (
            new_scratch_path(spark) if path is None else os.fspath(path).rstrip("/")
        )
        self.own_folders: set[str] = set()
        self.own_versions: list[Version] = []
        self._row_counts: dict[str, int] = {}

    def subfolder(self, name: str) -> "OutputFolder":
        """Return an independently versioned subfolder, such as one per run date."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def manifest_path(self, number: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.path}/_versions/{number:010d}.json"

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        file_names = files.list_names(self.spark, f"{self.path}/_versions")
        numbers = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        return self.version(max(numbers)) if numbers else Version(self, 0, {}, {})

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        manifest = json.loads(files.read_text(self.spark, self.manifest_path(number)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["labels"])

    def draft(self, extending: Version | None = None) -> DraftVersion:
        """Start the next version, either empty or with the tables of `extending`."""
        if extending is None:
            return DraftVersion(self, self.current().number + 1, {}, {})
        return DraftVersion(self, extending.number + 1, extending.tables, {})

    def publish(self, tables: Mapping[str, DataFrame], **labels: str | int) -> Version:
        """Write the tables and commit them atomically as the current version."""
        draft = self.draft()
        draft.put_all(tables)
        return draft.publish(**labels)

    def row_count(self, folder: str) -> int:
        """Return the row count of a table folder, read from the Parquet footers."""
        if folder not in self._row_counts:
            df = self.spark.read.schema(f"{IS_DELETED} boolean").parquet(
                f"{self.path}/{folder}"
            )
            self._row_counts[folder] = df.count()
        return self._row_counts[folder]

    def retire(self, keep: int) -> None:
        """Delete files written by this instance that its last `keep` versions do not use.

        Call this only between drafts. Files written by other runs are never deleted.
        """
        expired_versions, self.own_versions = (
            self.own_versions[:-keep],
            self.own_versions[-keep:],
        )
        for version in expired_versions:
            files.delete_owned_path(self.spark, self.manifest_path(version.number))
        live_entries = (
            entry for version in self.own_versions for entry in version.tables.values()
        )
        for folder in self.own_folders.difference(
            *(entry.folders for entry in live_entries)
        ):
            files.delete_owned_path(self.spark, f"{self.path}/{folder}")
            self.own_folders.remove(folder)
            self._row_counts.pop(folder, None)

    def superseded(self) -> list[str]:
        """List the current tables' folders that only older versions or abandoned drafts use."""
        current = self.current()
        return [
            f"{self.path}/{name}/{folder}"
            for name, entry in sorted(current.tables.items())
            for folder in sorted(files.list_names(self.spark, f"{self.path}/{name}"))
            if f"{name}/{folder}" not in entry.folders
            and folder < f"{current.number + 1:010d}"
        ]


def read_published(spark: SparkSession, output: str | os.PathLike) -> Version:
    """Return the current version of a job's output: `read_published(spark, folder)["rental"]`."""
    version = OutputFolder(spark, output).current()
    if not version.number:
        raise FileNotFoundError(f"nothing has been published in {output}")
    return version
