"""Conform loosely typed input to a declared table schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType

from reelmart.functions.columns import failed_checks
from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.functions.text import split_on_commas
from reelmart.sources.spec import Field, TableSpec

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Group 1 captures a JSON string's content; group 2 captures a JSON number not used as a key.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER_PATTERN = (
    r"((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*:)"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def conform_columns(raw_df: DataFrame, spec: TableSpec, update_date: date) -> DataFrame:
    """Cast a DataFrame to a table's schema, filling missing columns with their defaults.

    A missing `last_update` is set to `update_date`. Existing nulls are preserved, and array
    columns may be given as comma-separated strings.
    """
    input_types = dict(raw_df.dtypes)

    def resolve_column(field: Field) -> Column:
        if input_types.get(field.name) == "string" and isinstance(
            field.dtype, ArrayType
        ):
            return split_on_commas(field.name)
        if field.name in input_types:
            return F.col(field.name)
        return (
            timestamp_ntz_literal(update_date)
            if field.name == "last_update"
            else F.lit(field.default)
        )

    return raw_df.select(
        *(
            resolve_column(field).cast(field.dtype).alias(field.name)
            for field in spec.fields
        )
    )


def conform_json(
    raw_df: DataFrame, json_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Parse the JSON object in `json_col` and add one typed column per field.

    A missing key gets the field's default, an explicit null stays null, and a null document is
    treated as empty. An extra `reasons` column lists validation errors: a document that is not a
    single JSON object, or a number that is not a plain decimal fitting its type.
    """
    parsed = F.col("_given")
    checks = [(parsed.isNull(), f"{json_col}: not a JSON object")] + [
        (
            parsed[field.name].isNotNull() & F.isnull(field.name),
            f"{field.name}: not a valid number",
        )
        for field in fields
        if isinstance(field.dtype, NumericType)
    ]
    typed_cols = {
        field.name: F.when(
            F.map_contains_key(parsed, field.name),
            _parse_value(parsed[field.name], field.dtype),
        ).otherwise(F.lit(field.default).cast(field.dtype))
        for field in fields
    }
    return (
        raw_df.withColumn(
            "_given", _parse_json_object(F.coalesce(json_col, F.lit("{}")))
        )
        .withColumns(typed_cols)
        .withColumn("reasons", failed_checks(checks))
        .drop("_given")
    )


def json_keys(json_col: str) -> Column:
    """Return the keys of the JSON object in `json_col`, as parsed by `conform_json`."""
    return F.map_keys(_parse_json_object(F.coalesce(json_col, F.lit("{}"))))


def _parse_json_object(document: Column) -> Column:
    """Parse a JSON object into a map of strings, or return null for any other input.

    Numbers are quoted first, as Spark would otherwise convert them through a float. Spark also
    ignores trailing text after an object; wrapping it in an array of known length detects that.
    """
    quoted = F.regexp_replace(
        document, f"{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}", '"$1$2"'
    )
    wrapped = F.concat(F.lit("["), quoted, F.lit(",{}]"))
    items = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return F.when(F.size(items) == 2, F.get(items, 0))


def _parse_value(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return split_on_commas(text)
    if isinstance(dtype, NumericType):
        pattern = (
            _INTEGER_PATTERN if isinstance(dtype, IntegralType) else _DECIMAL_PATTERN
        )
        return F.when(text.rlike(pattern), text.try_cast(dtype))
    return text.cast(dtype)
