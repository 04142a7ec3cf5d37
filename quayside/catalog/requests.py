"""Process queues of unvalidated requests to create tables and declare partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from quayside.catalog.description import (
    BY_NAME,
    ColumnDescription,
    PartitionLevel,
    TableDescription,
)
from quayside.catalog.partitions import LIST, RANGE, Partition
from quayside.catalog.table import Table
from quayside.catalog.warehouse import Warehouse
from quayside.errors import InvalidDescription, TableExists
from quayside.plans.bounded import collect_metadata

_log = logging.getLogger(__name__)

# Column types allowed in requests. Tables created in code may use any Spark type.
REQUEST_TYPES = ("string", "int", "bigint", "double", "boolean", "binary", "date")


class RequestResult(NamedTuple):
    """The outcome of a request: ``created``, ``exists``, or the rejection reason."""

    desc_id: int
    outcome: str
    table: Table | None = None


def create_requested_tables(
    requests_df: DataFrame, open_warehouse: Callable[[str], Warehouse]
) -> list[RequestResult]:
    """Create tables in ``desc_id`` order. A rejected request has no side effects."""
    queue = sorted(
        collect_metadata(requests_df, "table requests"), key=lambda row: row.desc_id
    )
    return [_create_table(request, open_warehouse) for request in queue]


def _create_table(
    request: Row, open_warehouse: Callable[[str], Warehouse]
) -> RequestResult:
    try:
        warehouse = open_warehouse(request.db_name)
        description = _build_description(request)
        description.validate(REQUEST_TYPES)
        return RequestResult(
            request.desc_id, "created", warehouse.create_table(description)
        )
    except InvalidDescription as error:
        _log.info("request %d is refused: %s", request.desc_id, error)
        return RequestResult(request.desc_id, error.reason)
    except TableExists:
        return RequestResult(request.desc_id, "exists")


def _build_description(request: Row) -> TableDescription:
    def parse_level(kind: str | None, field: str | None) -> PartitionLevel | None:
        return (
            None
            if PartitionLevel(kind, field) == BY_NAME
            else PartitionLevel(kind, field)
        )

    options = {
        "comment": request.tbl_comment,
        "file_format": request.file_format,
        "compressed": request.compressed,
        "primary": parse_level(request.part_type, request.part_field),
        "sub": parse_level(request.sub_part_type, request.sub_part_field),
        "field_delimiter": request.field_delimiter,
    }
    columns = [
        ColumnDescription(*column or (None, None)) for column in request.cols or []
    ]
    overrides = {
        option: value for option, value in options.items() if value is not None
    }
    return TableDescription(request.tbl_name, columns, **overrides)


def parse_partition_specs(specs_df: DataFrame) -> dict[str, list[Partition]]:
    """Group the requested partitions by table in ``spec_id`` order, without validating them."""
    by_table: dict[str, list[Partition]] = {}
    for spec in sorted(
        collect_metadata(specs_df, "partition requests"), key=lambda row: row.spec_id
    ):
        raw_values = {RANGE: [spec.upper_bound], LIST: spec.list_values}.get(
            spec.kind
        ) or []
        values = tuple(value for value in raw_values if value is not None)
        partition = Partition(spec.part_level, spec.part_name, spec.kind, values)
        by_table.setdefault(spec.tbl_name, []).append(partition)
    return by_table


def merge_duplicate_partitions(partitions: Iterable[Partition]) -> list[Partition]:
    """Merge partitions by level and name. Duplicates add only values not yet seen at that level."""
    merged: dict[tuple[int, str], Partition] = {}
    seen_values: set[tuple[int, str]] = set()
    for partition in partitions:
        level, values = partition.level, partition.values
        if existing := merged.get((level, partition.name)):
            new_values = tuple(
                value for value in values if (level, value) not in seen_values
            )
            partition = replace(existing, values=existing.values + new_values)
        merged[level, partition.name] = partition
        seen_values.update((level, value) for value in values)
    return list(merged.values())
