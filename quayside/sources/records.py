"""Tables of serialized records, stored as opaque bytes and never decoded, concatenated or split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from quayside.catalog.description import ColumnDescription, TableDescription
from quayside.catalog.table import Names, Table
from quayside.sources.columns import select_content
from quayside.sources.frames import read_frame, save_frame

PAYLOAD = "payload"


def record_table(name: str, **options) -> TableDescription:
    """Build a record table description, passing ``options`` to :class:`TableDescription`."""
    return TableDescription(name, [ColumnDescription(PAYLOAD, "binary")], **options)


def as_records(df: DataFrame) -> DataFrame:
    """Select the binary column as ``payload``, along with any partition name columns."""
    return select_content(df, PAYLOAD, BinaryType)


def read_records(
    table: Table,
    pri_parts: Names = None,
    sub_parts: Names = None,
    *,
    with_names: bool = False,
) -> DataFrame:
    """Read records from the given partitions. See :func:`read_frame` for partition selection."""
    return as_records(read_frame(table, pri_parts, sub_parts, with_names=with_names))


def save_records(
    df: DataFrame,
    table: Table,
    pri_part: str | None = None,
    sub_part: str | None = None,
    *,
    overwrite: bool = True,
    gather: bool | None = None,
) -> None:
    """Save a binary column with the partitioning and overwrite semantics of :func:`save_frame`."""
    save_frame(
        as_records(df), table, pri_part, sub_part, overwrite=overwrite, gather=gather
    )
