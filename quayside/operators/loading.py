"""Full table loads, including table and partition creation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.catalog.description import TableDescription
from quayside.catalog.partitions import Partition
from quayside.catalog.table import Table
from quayside.catalog.warehouse import Warehouse
from quayside.sources.frames import save_frame
from quayside.sources.names import declare_names


def load_table(
    df: DataFrame,
    warehouse: Warehouse,
    description: TableDescription,
    partitions: Sequence[Partition] = (),
) -> Table:
    """Overwrite a table with ``df``, creating the table if needed. The load is idempotent.

    The given partitions are declared if missing, as are the partition names found in ``df`` for
    levels without a partition field.
    """
    table = warehouse.ensure_table(description)
    table.declare(*partitions, if_missing=True)
    declared = declare_names(df, table)
    save_frame(df, table, gather=declared.is_scattered)
    return table
