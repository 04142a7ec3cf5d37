"""Table descriptions and their validation rules."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql.types import DataType, StructType

from quayside.catalog.partitions import LIST, RANGE
from quayside.errors import InvalidDescription
from quayside.functions.delimited import DEFAULT_DELIMITER
from quayside.naming import is_catalog_name


class FileFormat(NamedTuple):
    codec: str
    input_format: str
    output_format: str


# For each file format: the codec used for compressed tables, and the Apache Hive input and output
# format classes.
FILE_FORMATS = {
    "parquet": FileFormat(
        "snappy",
        "org.apache.hadoop.hive.ql.io.parquet.MapredParquetInputFormat",
        "org.apache.hadoop.hive.ql.io.parquet.MapredParquetOutputFormat",
    ),
    "orc": FileFormat(
        "zstd",
        "org.apache.hadoop.hive.ql.io.orc.OrcInputFormat",
        "org.apache.hadoop.hive.ql.io.orc.OrcOutputFormat",
    ),
}

NAME_COLUMNS = ("pri_part", "sub_part")
LOAD_COLUMN = "load_id"


class ColumnDescription(NamedTuple):
    name: str
    type: str
    comment: str | None = None


class PartitionLevel(NamedTuple):
    """Partitioning scheme for one level: by range or list on a field, or by name only."""

    kind: str | None = None
    field: str | None = None


BY_NAME = PartitionLevel()


def by_range(field: str) -> PartitionLevel:
    return PartitionLevel(RANGE, field)


def by_list(field: str) -> PartitionLevel:
    return PartitionLevel(LIST, field)


def columns_of(schema: StructType | str) -> tuple[ColumnDescription, ...]:
    """Build column descriptions from a Spark schema or DDL string."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return tuple(
        ColumnDescription(
            field.name, field.dataType.simpleString(), field.metadata.get("comment")
        )
        for field in struct
    )


@dataclass(frozen=True)
class TableDescription:
    """Schema, partitioning and storage options that are fixed at table creation.

    With ``tracks_loads``, each append is written to its own folders, so a retried append replaces
    the earlier attempt. Streaming sink tables need this idempotency to recover from a restart.

    ``partition_columns`` is discovered from the catalog and can't be set at creation. It applies
    to tables created by other tools, which are partitioned by some of their own columns.
    """

    name: str
    columns: Sequence[ColumnDescription]
    comment: str | None = None
    file_format: str = "parquet"
    compressed: bool = False
    primary: PartitionLevel | None = None
    sub: PartitionLevel | None = None
    field_delimiter: str = DEFAULT_DELIMITER
    tracks_loads: bool = False
    partition_columns: tuple[str, ...] = ()

    @property
    def levels(self) -> tuple[PartitionLevel, ...]:
        return tuple(level for level in (self.primary, self.sub) if level is not None)

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def name_columns(self) -> list[str]:
        """The Spark partition columns that hold the partition names, one for each level."""
        return self.folder_columns[: len(self.levels)]

    @property
    def folder_columns(self) -> list[str]:
        """All Spark partition columns of the table."""
        internal_columns = [
            *NAME_COLUMNS[: len(self.levels)],
            *([LOAD_COLUMN] if self.tracks_loads else []),
        ]
        return list(self.partition_columns or map(self._unused, internal_columns))

    def _unused(self, name: str) -> str:
        while name in self.column_names:
            name += "_"
        return name

    def validate(self, allowed_types: Collection[str] | None = None) -> None:
        """Raise on the first validation error. By default, any Spark type is allowed."""
        if not is_catalog_name(self.name):
            raise InvalidDescription("bad_name", f"{self.name!r} can't name a table")
        self._validate_columns(allowed_types)
        if self.file_format not in FILE_FORMATS:
            raise InvalidDescription(
                "bad_format", f"unknown file format {self.file_format!r}"
            )
        self._validate_levels()

    def _validate_columns(self, allowed_types: Collection[str] | None) -> None:
        if not self.columns:
            raise InvalidDescription("bad_columns", "a table needs a column")
        if len(set(self.column_names)) < len(self.columns):
            raise InvalidDescription("bad_columns", "a column name is used twice")
        for name in self.column_names:
            if not is_catalog_name(name):
                raise InvalidDescription("bad_columns", f"{name!r} can't name a column")
        for type_name in {column.type for column in self.columns}:
            if not (
                _is_valid_type(type_name)
                if allowed_types is None
                else type_name in allowed_types
            ):
                raise InvalidDescription("bad_columns", f"unknown type {type_name!r}")

    def _validate_levels(self) -> None:
        if self.primary is None and self.sub is not None:
            raise InvalidDescription(
                "bad_partitioning", "a sub level needs a primary level"
            )
        for level in self.levels:
            if level == BY_NAME:
                continue
            if level.kind not in (RANGE, LIST):
                raise InvalidDescription(
                    "bad_partitioning", f"can't partition by {level.kind!r}"
                )
            if level.field not in self.column_names:
                raise InvalidDescription(
                    "bad_partitioning", f"no column {level.field!r}"
                )


def _is_valid_type(type_name: str | None) -> bool:
    try:
        DataType.fromDDL(f"array<{type_name}>")
    except PySparkException:
        return False
    return True
