"""Parse delimited lines into typed columns and serialize them back to text."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.delimited import DEFAULT_DELIMITER, split_fields
from quayside.functions.parsing import parse_strictly
from quayside.functions.times import seconds_text
from quayside.plans.fences import with_columns_once

STATUS_COLUMN = "status"
GOOD = "good"
BAD_UTF8 = "bad_utf8"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_NUMERIC_AND_TEMPORAL_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)
_NUMERIC_AND_TEMPORAL_CHARS = re.compile(r"[0-9A-Za-z .:+-]+")


class LineField(NamedTuple):
    """A field in a delimited line. ``pattern`` overrides the default regex for its type."""

    name: str
    type: DataType
    pattern: str | None = None
    required: bool = False


@dataclass(frozen=True)
class LineFormat:
    """The ordered fields of a delimited line. Empty fields are null; whitespace isn't trimmed."""

    fields: Sequence[LineField]
    delimiter: str = DEFAULT_DELIMITER

    @classmethod
    def of(cls, schema: StructType, delimiter: str = DEFAULT_DELIMITER) -> LineFormat:
        return cls(
            [LineField(column.name, column.dataType) for column in schema], delimiter
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def parse(self, df: DataFrame, line_column: str) -> DataFrame:
        """Add ``status`` and one typed column per field. Fields are null for invalid lines.

        The status is the first that applies: ``bad_utf8`` (the line is null, which is how text
        streams represent undecodable bodies), ``field_count``, ``bad_value`` or ``good``.
        """
        raw_values = [F.get("_texts", position) for position in range(len(self.fields))]
        values = [F.col("_values")[field.name] for field in self.fields]
        parse_exprs = (
            F.when(text != "", parse_strictly(text, field.type, field.pattern)).alias(
                field.name
            )
            for field, text in zip(self.fields, raw_values)
        )
        invalid_conditions = (
            value.isNull() if field.required else value.isNull() & (text != "")
            for field, text, value in zip(self.fields, raw_values, values)
        )
        status = (
            F.when(F.isnull("_texts"), BAD_UTF8)
            .when(F.size("_texts") != len(self.fields), FIELD_COUNT)
            .when(reduce(operator.or_, invalid_conditions), BAD_VALUE)
            .otherwise(GOOD)
        )
        split_df = with_columns_once(
            df, _texts=split_fields(line_column, self.delimiter)
        )
        parsed_df = with_columns_once(
            split_df, _values=F.struct(*parse_exprs)
        ).withColumn(STATUS_COLUMN, status)
        is_valid = F.col(STATUS_COLUMN) == GOOD
        columns = {
            field.name: F.when(is_valid, value)
            for field, value in zip(self.fields, values)
        }
        return parsed_df.withColumns(columns).drop("_texts", "_values")

    def line(self) -> Column:
        """Serialize a row as a delimited line, truncating timestamps to whole seconds."""
        return F.concat_ws(self.delimiter, *map(_format_field, self.fields))

    def holds_delimiter(self) -> Column:
        """Return whether any field contains the delimiter, which would add extra fields on read."""
        candidates = self.fields
        if not _NUMERIC_AND_TEMPORAL_CHARS.fullmatch(self.delimiter):
            candidates = [
                field
                for field in candidates
                if not isinstance(field.type, _NUMERIC_AND_TEMPORAL_TYPES)
            ]
        conditions = (
            _format_field(field).contains(self.delimiter) for field in candidates
        )
        return reduce(operator.or_, conditions, F.lit(False))


def _format_field(field: LineField) -> Column:
    is_timestamp = isinstance(field.type, (TimestampType, TimestampNTZType))
    text = (
        seconds_text(F.col(field.name))
        if is_timestamp
        else F.col(field.name).cast("string")
    )
    return F.coalesce(text, F.lit(""))
