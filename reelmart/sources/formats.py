"""Read and write tables as Parquet, ORC, JSON Lines or CSV.

A table is a file, or a folder of files, named `NAME.FORMAT`. CSV follows database export
conventions: a header row, `\\N` for null, comma-separated arrays and hex-encoded binary values.
Values may contain line breaks, so CSV files are not splittable and each is read by a single task.
Export large tables as multiple files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from reelmart.functions.text import split_on_commas
from reelmart.sources import files
from reelmart.sources.spec import TableSpec, require_columns

_CSV_DIALECT = {"header": "true", "nullValue": r"\N", "escape": '"'}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
    },
}
WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FORMATS = tuple(READ_OPTIONS)


@dataclass(frozen=True)
class TableFile:
    """The storage location and file format of a declared table."""

    spark: SparkSession
    folder: str
    spec: TableSpec
    format: str

    @classmethod
    def find(cls, spark: SparkSession, folder: str, spec: TableSpec) -> "TableFile":
        """Locate a table in a folder, using the first of `FORMATS` that exists."""
        for candidate in (
            cls(spark, folder, spec, file_format) for file_format in FORMATS
        ):
            if files.exists(spark, candidate.path):
                return candidate
        raise FileNotFoundError(
            f"no table {spec.name} ({', '.join(FORMATS)}) in {folder}"
        )

    @property
    def path(self) -> str:
        """The path to the table's file or folder."""
        return f"{self.folder}/{self._name}"

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self._load(self.spark.read, self.path)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files added to its folder."""
        # By default Spark ignores files that are a week older than the newest it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_folder(self.spark, self.path):
            return self._load(reader, self.path)
        # Streaming sources require a folder or a glob, so use a glob that matches only this file.
        return self._load(reader, f"{self.folder}/{{{self._name}}}")

    def check_columns(self) -> None:
        """Raise `SchemaError` if a declared column is missing or has a different type.

        Text formats store no types, so they fail at read time instead, on the first value or CSV
        header that does not match the schema.
        """
        if self.format in ("parquet", "orc"):
            require_columns(
                self.spec, self.spark.read.format(self.format).load(self.path).schema
            )

    @property
    def _name(self) -> str:
        return f"{self.spec.name}.{self.format}"

    def _load(self, reader, path: str) -> DataFrame:
        reader = reader.format(self.format).options(**READ_OPTIONS[self.format])
        schema = self.spec.schema
        if self.format != "csv":
            return reader.schema(schema).load(path)
        csv_schema = StructType([_csv_field(field) for field in schema])
        return reader.schema(csv_schema).load(path).select(*map(_from_csv, schema))


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a new folder that `TableFile` can read back. Never overwrites."""
    if file_format == "csv":
        df = df.select(*map(_to_csv, df.schema))
    df.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(path)


def _csv_field(field: StructField) -> StructField:
    is_string_encoded = isinstance(field.dataType, ArrayType | BinaryType)
    return StructField(field.name, StringType()) if is_string_encoded else field


def _from_csv(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return split_on_commas(field.name).alias(field.name)
    if isinstance(field.dataType, BinaryType):
        return F.to_binary(field.name, F.lit("hex")).alias(field.name)
    return F.col(field.name)


def _to_csv(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return F.array_join(field.name, ",").alias(field.name)
    if isinstance(field.dataType, BinaryType):
        return F.hex(field.name).alias(field.name)
    return F.col(field.name)
