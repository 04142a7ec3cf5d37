"""Loading and saving by a single address: a table, some of its partitions, or a path.

``db.table`` is a whole table, ``db.table/p1,p2`` two primary partitions, and ``db.table/*/tv`` one
subpartition across all primary partitions. Special characters in names are URL-encoded. Anything
else is a path, so write a relative one such as ``out.parquet`` as ``./out.parquet``.

A missing table is created on the first write; a partitioned table routes rows to its declared
partitions. A folder's file format is inferred from its files.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from quayside.catalog.foreign import open_table
from quayside.catalog.table import Table
from quayside.errors import InvalidConfiguration, raising_refusals
from quayside.functions.delimited import DEFAULT_DELIMITER
from quayside.naming import quote_identifier
from quayside.sources.columns import select_content
from quayside.sources.frames import read_frame, save_frame
from quayside.sources.paths import (
    COLUMNAR_FORMATS,
    TEXT,
    USUAL_FORMAT,
    read_path,
    write_path,
)
from quayside.sources.records import PAYLOAD, as_records
from quayside.sources.rows import (
    FIELDS,
    LINE,
    extract_fields,
    read_rows,
    save_rows,
    to_storage_schema,
)

_TABLE_ADDRESS_PATTERN = re.compile(
    r"(\w+)\.(\w+)(?:/([^/]+))?(?:/([^/]+))?/?", re.ASCII
)


class TableAddress(NamedTuple):
    """A table and the partitions selected at each level. None selects all partitions."""

    database: str
    name: str
    pri_parts: list[str] | None
    sub_parts: list[str] | None

    @classmethod
    def of(cls, address: str) -> TableAddress | None:
        """Parse a table address, or return None if it is a path."""
        if not address:
            raise InvalidConfiguration("an address is needed")
        if not (match := _TABLE_ADDRESS_PATTERN.fullmatch(address)):
            return None
        database, name, *specs = match.groups("*")
        names = (
            None if spec == "*" else [*map(unquote, spec.split(","))] for spec in specs
        )
        return cls(database, name, *names)

    @property
    def is_whole_table(self) -> bool:
        return self.pri_parts is None and self.sub_parts is None

    def table(self, spark: SparkSession) -> Table:
        return open_table(spark, self.database, self.name)

    def single_names(self) -> list[str | None]:
        """Return each level's partition name, or None. A write allows at most one per level."""
        names_by_level = (self.pri_parts or [None], self.sub_parts or [None])
        if any(len(names) > 1 for names in names_by_level):
            raise InvalidConfiguration(
                "only one partition per level can be written at a time"
            )
        return [name for (name,) in names_by_level]


def load_frame(
    spark: SparkSession, address: str, *, with_names: bool = False
) -> DataFrame:
    """Load the rows at an address with their stored schema. Text files yield a ``line`` column."""
    if table_address := TableAddress.of(address):
        return read_frame(
            table_address.table(spark),
            table_address.pri_parts,
            table_address.sub_parts,
            with_names=with_names,
        )
    return read_path(spark, address)


def store_frame(
    frame: DataFrame,
    address: str,
    *,
    overwrite: bool = True,
    file_format: str | None = None,
) -> None:
    """Save rows to an address in its existing format, else ``file_format`` (default Parquet)."""
    if file_format not in (None, TEXT, *COLUMNAR_FORMATS):
        raise InvalidConfiguration(f"unknown file format {file_format!r}")
    table_address = TableAddress.of(address)
    if table := _resolve_target_table(frame.sparkSession, table_address):
        save_frame(frame, table, *table_address.single_names(), overwrite=overwrite)
        return
    with raising_refusals():
        if table_address is None:
            write_path(frame, address, overwrite, file_format)
        elif file_format == TEXT:
            raise InvalidConfiguration("only a folder can hold text files")
        else:
            frame.write.saveAsTable(
                quote_identifier(table_address.database, table_address.name),
                file_format or USUAL_FORMAT,
            )


def load_rows(spark: SparkSession, address: str, *, decode: bool = True) -> DataFrame:
    """Load the rows at an address as ``field_values``: text, or bytes if ``decode`` is False."""
    if table_address := TableAddress.of(address):
        return read_rows(
            table_address.table(spark),
            table_address.pri_parts,
            table_address.sub_parts,
            decode=decode,
        )
    df = load_frame(spark, address)
    content = df.select(LINE) if LINE in df.columns else df
    return content.select(
        extract_fields(content.schema, DEFAULT_DELIMITER, decode=decode).alias(FIELDS)
    )


def load_lines(
    spark: SparkSession, address: str, *, with_names: bool = False
) -> DataFrame:
    """Load the row table at an address as an unparsed ``line`` column."""
    df = load_frame(spark, address, with_names=with_names)
    lines = select_content(df, LINE, StringType)
    return lines if with_names else lines.select(LINE)


def store_rows(
    rows: DataFrame,
    address: str,
    *,
    overwrite: bool = True,
    file_format: str | None = None,
) -> None:
    """Save a column of field arrays to an address. A null array or field fails the whole write."""
    table_address = TableAddress.of(address)
    if table := _resolve_target_table(rows.sparkSession, table_address):
        save_rows(rows, table, *table_address.single_names(), overwrite=overwrite)
        return
    lines = to_storage_schema(
        rows, StructType().add(LINE, StringType()), DEFAULT_DELIMITER
    )
    store_frame(
        lines.select(LINE), address, overwrite=overwrite, file_format=file_format
    )


def load_records(
    spark: SparkSession, address: str, *, with_names: bool = False
) -> DataFrame:
    """Load the serialized records at an address as a ``payload`` column."""
    records = as_records(load_frame(spark, address, with_names=with_names))
    return records if with_names else records.select(PAYLOAD)


def store_records(
    records: DataFrame,
    address: str,
    *,
    overwrite: bool = True,
    file_format: str | None = None,
) -> None:
    """Save a binary column to an address."""
    records = as_records(records)
    if not _resolve_target_table(records.sparkSession, TableAddress.of(address)):
        records = records.select(PAYLOAD)
    store_frame(records, address, overwrite=overwrite, file_format=file_format)


def _resolve_target_table(
    spark: SparkSession, table_address: TableAddress | None
) -> Table | None:
    """Return the target table, if any. It must exist if the address specifies partitions."""
    if table_address is None:
        return None
    if table_address.is_whole_table and not spark.catalog.tableExists(
        quote_identifier(table_address.database, table_address.name)
    ):
        return None
    return table_address.table(spark)
