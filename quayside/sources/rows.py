"""Read and write tables as arrays of string fields.

A *row table* stores each row as one delimited ``line``, so the field count can vary between rows.
Lines are stored in a columnar file format, so fields can safely contain line breaks.

Typed tables with primitive columns are also supported. Columns are represented as strings, with
an empty string for null. Fields that would be rounded or padded by the cast are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quayside.catalog.description import (
    NAME_COLUMNS,
    ColumnDescription,
    TableDescription,
)
from quayside.catalog.table import Names, Table
from quayside.errors import InvalidConfiguration, UnsavableFields, raise_row_error
from quayside.functions import delimited
from quayside.functions.parsing import get_lossless_pattern, parse_strictly
from quayside.plans.fences import with_columns_once
from quayside.sources.columns import find_content_column
from quayside.sources.frames import read_frame, save_frame

LINE, FIELDS = "line", "field_values"


def row_table(name: str, **options) -> TableDescription:
    """Build a row table description, passing ``options`` to :class:`TableDescription`."""
    return TableDescription(name, [ColumnDescription(LINE, "string")], **options)


def read_rows(
    table: Table,
    pri_parts: Names = None,
    sub_parts: Names = None,
    *,
    decode: bool = True,
    with_names: bool = False,
) -> DataFrame:
    """Read the given partitions as ``field_values``: strings, or raw bytes if ``decode=False``."""
    df = read_frame(table, pri_parts, sub_parts, with_names=with_names)
    fields = extract_fields(
        table.schema, table.description.field_delimiter, decode=decode
    )
    return df.select(fields.alias(FIELDS), *df.columns[len(table.schema) :])


def save_rows(
    df: DataFrame,
    table: Table,
    pri_part: str | None = None,
    sub_part: str | None = None,
    *,
    overwrite: bool = True,
    lossless: bool = False,
    gather: bool | None = None,
) -> None:
    """Save field arrays with the partitioning and overwrite semantics of :func:`save_frame`.

    A null array or field fails the entire write. A field containing the table's delimiter is
    written unescaped and reads back as multiple fields; with ``lossless`` it fails the write too.
    """
    output_df = to_storage_schema(
        df, table.schema, table.description.field_delimiter, lossless=lossless
    )
    save_frame(output_df, table, pri_part, sub_part, overwrite=overwrite, gather=gather)


def _is_line_schema(schema: StructType) -> bool:
    return schema.names == [LINE] and schema[LINE].dataType == StringType()


def extract_fields(
    schema: StructType, delimiter: str, *, decode: bool = True
) -> Column:
    """Build an expression that extracts the field array from a row with the given schema."""
    if _is_line_schema(schema):
        split = delimited.split_fields if decode else delimited.split_raw_fields
        return split(F.col(LINE), delimiter)
    fields = F.array(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in schema.names)
    )
    return fields if decode else fields.cast("array<binary>")


def to_storage_schema(
    df: DataFrame, schema: StructType, delimiter: str, *, lossless: bool = False
) -> DataFrame:
    """Convert field arrays to the given schema, preserving any partition name columns."""
    fields = df[find_content_column(df, FIELDS, ArrayType).name].cast("array<string>")
    part_cols = [
        column for column in df.columns if column in {*NAME_COLUMNS} - {*schema.names}
    ]

    checks = F.when(
        ~delimited.is_joinable(fields),
        raise_row_error(UnsavableFields, "a field is null"),
    )
    if not _is_line_schema(schema):
        error = raise_row_error(
            UnsavableFields, f"a row doesn't have {len(schema)} fields"
        )
        checks = checks.when(F.size(fields) != len(schema), error)
        columns = [
            _cast_field(F.get("_fields", i), column) for i, column in enumerate(schema)
        ]
        return with_columns_once(df, _fields=checks.otherwise(fields)).select(
            *columns, *part_cols
        )
    if not delimiter:
        raise InvalidConfiguration(
            "fields joined without a delimiter couldn't be read back"
        )
    if lossless:
        error = raise_row_error(
            UnsavableFields, "a row is empty or a field holds the delimiter"
        )
        checks = checks.when(
            delimited.join_status(fields, delimiter) != delimited.OK, error
        )
    return df.select(
        checks.otherwise(F.array_join(fields, delimiter)).alias(LINE), *part_cols
    )


def _cast_field(text: Column, column: StructField) -> Column:
    error = raise_row_error(
        UnsavableFields, f"a field is no value of column {column.name}"
    )
    value = parse_strictly(text, column.dataType, get_lossless_pattern(column.dataType))
    return F.when(text != "", F.coalesce(value, error)).alias(column.name)
