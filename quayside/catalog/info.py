"""Flat metadata record for a table's description and partitions."""

from __future__ import annotations

from typing import NamedTuple

from quayside.catalog.description import FILE_FORMATS, PartitionLevel, TableDescription
from quayside.catalog.partitions import Partition


class TableInfo(NamedTuple):
    """Catalog metadata for a table, excluding the library's internal columns."""

    db_name: str
    tbl_name: str
    input_format: str | None
    output_format: str | None
    col_names: list[str]
    col_types: list[str]
    col_comments: list[str | None]
    compressed: bool
    pri_part_field: str | None
    pri_part_type: str | None
    sub_part_field: str | None
    sub_part_type: str | None
    partitions: list[Partition]
    field_delimiter: str

    @classmethod
    def of(
        cls, database: str, table: TableDescription, partitions: list[Partition]
    ) -> TableInfo:
        file_format = FILE_FORMATS.get(table.file_format)
        levels = [
            PartitionLevel(field=column) for column in table.partition_columns
        ] or table.levels
        primary, sub, *_ = *levels, PartitionLevel(), PartitionLevel()
        return cls(
            db_name=database,
            tbl_name=table.name,
            input_format=file_format and file_format.input_format,
            output_format=file_format and file_format.output_format,
            col_names=table.column_names,
            col_types=[column.type for column in table.columns],
            col_comments=[column.comment for column in table.columns],
            compressed=table.compressed,
            pri_part_field=primary.field,
            pri_part_type=primary.kind,
            sub_part_field=sub.field,
            sub_part_type=sub.kind,
            partitions=partitions,
            field_delimiter=table.field_delimiter,
        )
