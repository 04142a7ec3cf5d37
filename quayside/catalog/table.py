"""A Spark catalog table with up to two levels of named partitions.

Partition *names* are ordinary Spark partition columns, so reading by name is plain partition
pruning. The *declarations* (bounds, list values, defaults) are table properties. A declared
partition exists even when empty; a *folder* (partition directory) exists only once rows have been
written to it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, replace
from itertools import batched, pairwise
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quayside.catalog import properties
from quayside.catalog.description import (
    BY_NAME,
    PartitionLevel,
    TableDescription,
    columns_of,
)
from quayside.catalog.info import TableInfo
from quayside.catalog.partitions import (
    DEFAULT,
    DEFAULT_PARTITION_NAME,
    PRIMARY,
    RANGE,
    SUB,
    Partition,
)
from quayside.errors import (
    InvalidPartition,
    PartitionExists,
    PartitionNotFound,
    SchemaMismatch,
)
from quayside.functions.delimited import DEFAULT_DELIMITER
from quayside.functions.literals import is_one_of
from quayside.naming import digest, folder_name, quote_identifier
from quayside.plans.routing import build_sorted_rules, rank_values

Folder = tuple[str, ...]
Names = Collection[str] | None

_FOLDERS_PER_STATEMENT = 500


def build_layout_properties(description: TableDescription) -> dict[str, dict]:
    """Build table properties for the layout settings that the catalog can't store natively."""
    layout = {
        "levels": description.levels,
        "field_delimiter": description.field_delimiter,
        "tracks_loads": description.tracks_loads,
    }
    return {"layout": layout}


def _partition_property_key(partition: Partition) -> str:
    return f"partition.{partition.level}.{digest(partition.name)}"


class Table:
    """A handle to an existing table, obtained from a warehouse or a table address."""

    def __init__(
        self, spark: SparkSession, database: str, name: str, entry: dict[str, Any]
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.sql_name = quote_identifier(database, name)
        self.properties = properties.TableProperties(spark, self.sql_name)

        layout = next(iter(properties.get_documents_by_prefix(entry, "layout")), {})
        levels = [PartitionLevel(*level) for level in layout.get("levels", [])]
        tracks_loads = layout.get("tracks_loads", False)
        stored_fields = spark.table(self.sql_name).schema.fields
        codec = entry.get("storage_properties", {}).get("compression")

        self.location: str = entry.get("location")
        self.schema = StructType(
            stored_fields[: len(stored_fields) - len(levels) - tracks_loads]
        )
        self.description = TableDescription(
            name,
            columns_of(self.schema),
            comment=entry.get("comment"),
            file_format=entry.get("provider"),
            compressed=codec not in ("none", "uncompressed"),
            field_delimiter=layout.get("field_delimiter", DEFAULT_DELIMITER),
            tracks_loads=tracks_loads,
            **dict(zip(("primary", "sub"), levels)),
        )

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    def info(self) -> TableInfo:
        return TableInfo.of(self.database, self.description, self.partitions())

    def require_layout(self, description: TableDescription) -> None:
        """Raise ``SchemaMismatch`` if column names, partition levels or load tracking differ."""
        for attr in ("column_names", "levels", "tracks_loads"):
            actual = getattr(self.description, attr)
            expected = getattr(description, attr)
            if actual != expected:
                raise SchemaMismatch(f"{self} has {attr} {actual}, not {expected}")

    def level(self, level: int) -> PartitionLevel:
        if level not in range(len(self.description.levels)):
            raise InvalidPartition(f"{self} has no partition level {level}")
        return self.description.levels[level]

    def field(self, level: int) -> StructField:
        """Return the partition key field for a level."""
        if self.level(level) == BY_NAME:
            raise InvalidPartition(f"level {level} of {self} has no partition field")
        return self.schema[self.level(level).field]

    def field_type(self, level: int) -> DataType:
        return self.field(level).dataType

    def partitions(self, level: int | None = None) -> list[Partition]:
        """Return the declared partitions in declaration order, optionally filtered by level."""
        documents = self.properties.starting_with("partition.")
        return [
            Partition(**{**fields, "values": tuple(fields["values"])})
            for _, fields in sorted(documents, key=lambda document: document[0])
            if level in (None, fields["level"])
        ]

    def partition(self, name: str, level: int = PRIMARY) -> Partition:
        """Return a declared partition by name, or raise ``PartitionNotFound``."""
        return self._declared([name], level)[0]

    def _declared(self, names: Collection[str], level: int) -> list[Partition]:
        by_name = {partition.name: partition for partition in self.partitions(level)}
        if missing := [name for name in names if name not in by_name]:
            raise PartitionNotFound(
                f"{self} has no partition {missing[0]!r} at level {level}"
            )
        return [by_name[name] for name in names]

    def has_partition(self, name: str) -> bool:
        """Return whether a partition with this name is declared at any level."""
        return any(partition.name == name for partition in self.partitions())

    def has_partition_named_in(self, column_name: str) -> Column:
        """Build a column predicate equivalent to ``has_partition``. Nulls evaluate to false."""
        names = (partition.name for partition in self.partitions())
        return F.coalesce(is_one_of(column_name, names), F.lit(False))

    def declare(
        self, *partitions: Partition, if_missing: bool = False, check: bool = True
    ) -> None:
        """Declare partitions atomically.

        A name that already exists at its level raises an error, or is skipped with ``if_missing``.
        With ``check=False``, levels, kinds and values are stored without validation, which is useful
        for mirroring another catalog. Existing rows are not moved until the table is rerouted.
        """
        with properties.CHANGING:
            documents = self.properties.starting_with("partition.")
            seen_keys = {(fields["level"], fields["name"]) for _, fields in documents}
            new_partitions = []
            for partition in partitions:
                if (partition.level, partition.name) not in seen_keys:
                    seen_keys.add((partition.level, partition.name))
                    new_partitions.append(partition)
                elif not if_missing:
                    raise PartitionExists(f"{self} already has partition {partition}")
            if check:
                for level in {partition.level for partition in new_partitions}:
                    self._make_room(
                        level, [p for p in new_partitions if p.level == level]
                    )
            next_position = max((position for position, _ in documents), default=0) + 1
            self.properties.put(
                {
                    _partition_property_key(p): (position, asdict(p))
                    for position, p in enumerate(new_partitions, next_position)
                }
            )

    def declare_like(self, source: Table) -> None:
        """Add another table's partition declarations, so that its folders can be copied here."""
        partitions = source.partitions()
        self.declare(*partitions, if_missing=True, check=False)
        flagged = [partition for partition in partitions if partition.may_hold_strays]
        for level in {partition.level for partition in flagged}:
            self.flag_strays(level, [p.name for p in flagged if p.level == level])

    def declare_exactly_like(self, source: Table) -> None:
        """Replace all declarations with the source's. This table must contain only source rows."""
        declarations = {
            _partition_property_key(p): (i, asdict(p))
            for i, p in enumerate(source.partitions(), 1)
        }
        with properties.CHANGING:
            stale_keys = {
                _partition_property_key(partition) for partition in self.partitions()
            } - declarations.keys()
            self.properties.put(declarations)
            self.properties.discard(stale_keys)

    def _make_room(self, level: int, new_partitions: list[Partition]) -> None:
        """Validate a level's new partitions and flag the non-empty partitions that they split."""
        kind = self.level(level).kind
        if kind is None:
            return
        if mismatched := [
            str(p) for p in new_partitions if p.kind not in (kind, DEFAULT)
        ]:
            raise InvalidPartition(
                f"{self} takes {kind} partitions here, unlike {mismatched}"
            )
        values = [value for partition in new_partitions for value in partition.values]
        if (
            invalid_values := set(values)
            - rank_values(self.spark, values, self.field_type(level)).keys()
        ):
            raise InvalidPartition(
                f"{invalid_values} can't be values of {self.level(level).field}"
            )

        populated_folders = (
            {folder[level] for folder in self.folders()} if values else set()
        )
        if not populated_folders:
            return
        affected_names = {DEFAULT_PARTITION_NAME}
        if kind == RANGE:
            all_partitions = self.partitions(level) + new_partitions
            rules = build_sorted_rules(
                self.spark, all_partitions, RANGE, self.field_type(level)
            )
            new_names = {partition.name for partition in new_partitions}
            affected_names |= {
                upper.name
                for lower, upper in pairwise(rules)
                if lower.name in new_names
            }
        if names_to_flag := [
            name for name in affected_names if folder_name(name) in populated_folders
        ]:
            self.flag_strays(level, names_to_flag)

    def flag_strays(
        self, level: int, names: Collection[str], possible: bool = True
    ) -> None:
        """Record whether partitions may contain rows whose values map to another partition."""
        with properties.CHANGING:
            updates = {}
            for position, fields in self.properties.starting_with(
                f"partition.{level}."
            ):
                if fields["name"] in names and fields["may_hold_strays"] != possible:
                    partition = replace(Partition(**fields), may_hold_strays=possible)
                    updates[_partition_property_key(partition)] = (
                        position,
                        asdict(partition),
                    )
            self.properties.put(updates)

    def drop_partition(self, name: str, level: int = PRIMARY) -> None:
        """Drop a partition and its data. A subpartition is dropped from every primary partition."""
        self.drop_partitions([name], level)

    def drop_partitions(self, names: Collection[str], level: int = PRIMARY) -> None:
        """Drop several partitions at one level. If any is undeclared, raise and drop nothing."""
        if not names:
            return
        to_drop = self._declared(names, level)
        if level in range(len(self.description.levels)):
            folder_names = {self.folder_of(partition.name) for partition in to_drop}
            self.drop_folders(
                folder for folder in self.folders() if folder[level] in folder_names
            )
        self.properties.discard(
            {_partition_property_key(partition) for partition in to_drop}
        )

    def truncate_partition(self, name: str, sub_name: str | None = None) -> None:
        """Truncate a primary partition or one of its subpartitions, keeping its declaration."""
        self.partition(name, PRIMARY)
        if sub_name is not None:
            self.partition(sub_name, SUB)
        self.drop_folders(
            self.folders([name], None if sub_name is None else [sub_name])
        )

    def truncate(self) -> None:
        """Remove all rows and keep all declarations."""
        if self.description.folder_columns:
            self.drop_folders(self.folders())
        else:
            self.spark.sql(f"TRUNCATE TABLE {self.sql_name}")

    def folder_of(self, name: str) -> str:
        """Return the Spark partition column value that represents a partition name."""
        return folder_name(name)

    def lies_in(self, column_index: int, folder_names: Collection[str]) -> Column:
        """Build an ``IN`` predicate on a Spark partition column, enabling partition pruning."""
        return is_one_of(self.description.folder_columns[column_index], folder_names)

    def swapping_folders(self) -> AbstractContextManager:
        """Return a context for dynamic partition overwrite: only folders written to are replaced."""
        return nullcontext()

    def selection(self, pri_parts: Names, sub_parts: Names) -> dict[int, set[str]]:
        """Map each filtered level to the folder names of its requested partitions."""
        filters = {}
        for level, names in ((PRIMARY, pri_parts), (SUB, sub_parts)):
            if names is not None:
                self.level(level)
                partition_names = [names] if isinstance(names, str) else names
                filters[level] = {self.folder_of(name) for name in partition_names}
        return filters

    def folders(
        self,
        pri_parts: Names = None,
        sub_parts: Names = None,
        *,
        load: str | None = None,
    ) -> list[Folder]:
        """List the given partitions' existing folders as tuples of partition column values."""
        filters = self.selection(pri_parts, sub_parts)
        if not self.description.folder_columns:
            return []
        if load is not None:
            filters[len(self.description.levels)] = {load}
        # Only single-value filters can be pushed down to the catalog.
        pushed_filters = {
            i: min(names) for i, names in filters.items() if len(names) == 1
        }
        partition_clause = (
            self._partition_clause(pushed_filters.items()) if pushed_filters else ""
        )
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name} {partition_clause}"
        ).collect()
        paths = (path.split("/") for (path,) in rows)
        folders = [
            tuple(unquote(segment.split("=")[1]) for segment in segments)
            for segments in paths
        ]
        return [
            folder
            for folder in folders
            if all(folder[i] in names for i, names in filters.items())
        ]

    def path_of(self, folder: Sequence[str]) -> str:
        segments = (
            f"{name}={value}"
            for name, value in zip(self.description.folder_columns, folder)
        )
        return "/".join([self.location, *segments])

    def drop_folders(self, folders: Iterable[Folder]) -> None:
        """Drop folders and their data through the catalog, keeping partition declarations."""
        for batch in batched(folders, _FOLDERS_PER_STATEMENT):
            clauses = ", ".join(
                self._partition_clause(enumerate(folder)) for folder in batch
            )
            self.spark.sql(f"ALTER TABLE {self.sql_name} DROP IF EXISTS {clauses}")

    def _partition_clause(self, values: Iterable[tuple[int, str]]) -> str:
        columns = self.description.folder_columns
        predicates = (
            f"{quote_identifier(columns[i])} = {self._folder_sql(value)}"
            for i, value in values
        )
        return f"PARTITION ({', '.join(predicates)})"

    def _folder_sql(self, value: str) -> str:
        """Escape a partition value as a SQL string literal.

        Partition clauses accept only plain literals, and ``${`` would trigger variable substitution.
        """
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
