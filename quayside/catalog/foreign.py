"""Support for partitioned catalog tables created by other tools."""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayside.catalog import properties
from quayside.catalog.description import BY_NAME
from quayside.catalog.partitions import PRIMARY, SUB, Partition, named_partition
from quayside.catalog.table import Table
from quayside.errors import InvalidPartition, TableNotFound
from quayside.functions.literals import value_sql, values_sql
from quayside.naming import quote_identifier

# Partition name that the catalog uses for null partition values.
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_LOCK = threading.Lock()


class ForeignTable(Table):
    """A table with Hive-style partition columns, whose schema and layout are left unchanged.

    The string values of its first two partition columns serve as its primary and subpartition
    names. Partitions are not declared: they exist as long as the catalog lists them, and writes
    create them as needed.
    """

    def __init__(
        self, spark: SparkSession, database: str, name: str, entry: dict[str, Any]
    ):
        super().__init__(spark, database, name, entry)
        columns = tuple(entry["partition_columns"])
        levels = {level: BY_NAME for level, _ in zip(("primary", "sub"), columns)}
        self.description = replace(
            self.description, partition_columns=columns, **levels
        )

    def folder_of(self, name: str) -> str:
        return name

    def lies_in(self, column_index: int, folder_names: Collection[str]) -> Column:
        if not folder_names:
            return F.lit(False)
        column_sql = (
            f"string({quote_identifier(self.description.folder_columns[column_index])})"
        )
        if NULL_PARTITION_NAME in folder_names:
            column_sql = f"coalesce({column_sql}, {value_sql(NULL_PARTITION_NAME)})"
        return F.expr(f"{column_sql} IN ({values_sql(sorted(folder_names))})")

    def partitions(self, level: int | None = None) -> list[Partition]:
        depth = len(self.description.levels)
        names = sorted(
            {pair for folder in self.folders() for pair in enumerate(folder[:depth])}
        )
        return [
            named_partition(name, index)
            for index, name in names
            if level in (None, index)
        ]

    def declare(
        self, *partitions: Partition, if_missing: bool = False, check: bool = True
    ) -> None:
        if partitions:
            raise InvalidPartition(
                f"{self} takes no declarations; saves create its partitions"
            )

    def truncate_partition(self, name: str, sub_name: str | None = None) -> None:
        names = {PRIMARY: name} if sub_name is None else {PRIMARY: name, SUB: sub_name}
        for level, partition_name in names.items():
            self.partition(partition_name, level)
        self.spark.sql(
            f"TRUNCATE TABLE {self.sql_name} {self._partition_clause(names.items())}"
        )

    def truncate(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.sql_name}")

    def path_of(self, folder: Sequence[str]) -> str:
        partition_sql = f"{self.sql_name} {self._partition_clause(enumerate(folder))}"
        return properties.catalog_entry(self.spark, partition_sql)["location"]

    @contextmanager
    def swapping_folders(self) -> Iterator[None]:
        """Temporarily set dynamic partition overwrite on the session, since the table lacks it."""
        conf = self.spark.conf
        with _OVERWRITE_LOCK:
            previous_mode = conf.get(_OVERWRITE_MODE_KEY)
            conf.set(_OVERWRITE_MODE_KEY, "dynamic")
            try:
                yield
            finally:
                conf.set(_OVERWRITE_MODE_KEY, previous_mode)

    def _folder_sql(self, value: str) -> str:
        return "NULL" if value == NULL_PARTITION_NAME else super()._folder_sql(value)


def open_table(spark: SparkSession, database: str, name: str) -> Table:
    """Return a handle to a catalog table, whether created by Quayside or another tool."""
    if not spark.catalog.tableExists(quote_identifier(database, name)):
        raise TableNotFound(f"there is no table {database}.{name}")
    entry = properties.catalog_entry(spark, quote_identifier(database, name))
    is_foreign = entry.get(
        "partition_columns"
    ) and not properties.get_documents_by_prefix(entry, "layout")
    return (ForeignTable if is_foreign else Table)(spark, database, name, entry)
