"""Build small test tables row by row, using defaults for values a test does not specify."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.sources.schema import CHANGELOG_SPECS, SNAPSHOT_SPECS, SPECS
from reelmart.sources.spec import Field

_DEFAULT_VALUES = {
    LongType: 1,
    StringType: "x",
    BinaryType: b"",
    DecimalType: "1.00",
    TimestampNTZType: "2005-05-01",
}
_PARSERS = {DecimalType: Decimal, TimestampNTZType: datetime.fromisoformat}


class DatasetBuilder:
    """Builder that holds the rental chain's tables in memory as lists of rows.

    Primary keys default to the 1-based row number, and all other required IDs default to 1.
    Timestamps and decimals may be passed as strings.
    """

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = {spec.name: [] for spec in (*SNAPSHOT_SPECS, *CHANGELOG_SPECS)}

    def add(self, table: str, **values) -> int:
        """Add a row and return the value of its first primary key column."""
        spec = SPECS[table]
        assert set(values) <= set(spec.columns), f"unknown columns in {values}"
        values = {spec.key[0]: len(self.rows[table]) + 1, **values}
        self.rows[table].append(
            {field.name: _resolve_field_value(field, values) for field in spec.fields}
        )
        return values[spec.key[0]]

    def film(self, *categories: str, **values) -> int:
        """Add a film and one film_category row per category name."""
        film_id = self.add("film", **values)
        category_ids = {
            row["category"]: row["category_id"] for row in self.rows["film_category"]
        }
        for name in categories:
            category_id = category_ids.setdefault(name, len(category_ids) + 1)
            self.add(
                "film_category", film_id=film_id, category_id=category_id, category=name
            )
        return film_id

    def copy(self, film_id: int = 1, store_id: int = 1) -> int:
        return self.add("inventory", film_id=film_id, store_id=store_id)

    def customers(self, count: int, **values) -> list[int]:
        return [self.add("renter", **values) for _ in range(count)]

    def rental(self, *amounts: str, **values) -> int:
        """Add a rental and one payment per amount, using the rental's customer and date."""
        rental_id = self.add("rental", **values)
        rental = self.rows["rental"][-1]
        for amount in amounts:
            self.add(
                "payment",
                rental_id=rental_id,
                customer_id=rental["customer_id"],
                payment_date=rental["rental_date"],
                amount=amount,
            )
        return rental_id

    def write(self) -> Path:
        """Write each table as a Parquet folder and return the dataset's root folder."""
        for table, rows in self.rows.items():
            self.deliver(table, rows)
        return self.folder

    def deliver(self, table: str, rows: list[dict]) -> None:
        """Atomically add a Parquet file to a table's folder, simulating a streaming producer."""
        folder = self.folder / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        file_name = f"part-{len(list(folder.iterdir())):04d}.parquet"
        temp_path = folder / f".{file_name}"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SPECS[table].schema)), temp_path
        )
        temp_path.rename(folder / file_name)


def _resolve_field_value(field: Field, overrides: dict):
    data_type = type(field.dtype)
    if field.name in overrides:
        value = overrides[field.name]
    elif field.default is not None or field.nullable:
        value = field.default
    else:
        value = _DEFAULT_VALUES[data_type]
    return (
        _PARSERS[data_type](value)
        if data_type in _PARSERS and isinstance(value, str)
        else value
    )
