"""Types for declaring table schemas: columns, constraints, defaults and keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition. The audits and install job check its constraints; files do not.

    A column with a `parent` is a foreign key. It behaves as ON DELETE RESTRICT, or as
    ON DELETE SET NULL if `cleared_on_delete` is true.
    """

    name: str
    dtype: DataType
    nullable: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    members: tuple[str, ...] = ()
    default: object = None
    parent: str | None = None
    cleared_on_delete: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition, with a primary key and at most one additional unique key.

    For an event table, `dated_by` names the event-time column. The table may be partitioned by
    that column's month.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def month_column(self) -> str:
        """The name of the optional partition column, which holds the first day of the month."""
        return f"{self.name}_month"

    @property
    def columns(self) -> list[str]:
        """Column names in declared order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The read schema. Every column is nullable so that audits can detect nulls."""
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )


@dataclass(frozen=True)
class ForeignKey:
    """A child table column that references the key of a parent table."""

    child: str
    column: str
    parent: str
    parent_key: str
    cleared_on_delete: bool


def get_foreign_keys(specs: Sequence[TableSpec]) -> list[ForeignKey]:
    """Return every foreign key whose child and parent tables are both in `specs`."""
    primary_keys = {spec.name: spec.key[0] for spec in specs}
    return [
        ForeignKey(
            spec.name,
            field.name,
            field.parent,
            primary_keys[field.parent],
            field.cleared_on_delete,
        )
        for spec in specs
        for field in spec.fields
        if field.parent in primary_keys
    ]


def get_referencing_keys(
    foreign_keys: Iterable[ForeignKey], parent: str
) -> list[ForeignKey]:
    """Return the foreign keys that reference `parent`. Raises `ValueError` if there are none."""
    referencing_keys = [fk for fk in foreign_keys if fk.parent == parent]
    if not referencing_keys:
        raise ValueError(f"no foreign key points to table {parent}")
    return referencing_keys


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def require_columns(spec: TableSpec, actual_schema: StructType) -> None:
    """Raise `SchemaError` unless `actual_schema` has every declared column with the right type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dtype.simpleString()}"
        for field in spec.fields
        if actual_types.get(field.name) != field.dtype.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"table {spec.name}: {'; '.join(mismatches)}")
