"""Migrate a table to a different file format, compression or partitioning scheme."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from quayside.catalog.partitions import Partition
from quayside.catalog.table import Table
from quayside.catalog.warehouse import Warehouse
from quayside.errors import CopyMismatch, InvalidConfiguration
from quayside.operators.loading import load_table
from quayside.operators.statistics import row_count
from quayside.sources.frames import read_frame


def migrate_table(
    warehouse: Warehouse,
    old_name: str,
    new_name: str,
    partitions: Sequence[Partition] = (),
    **overrides,
) -> Table:
    """Copy a table to a new one with ``overrides`` applied to its description, then drop the source.

    The source is dropped only if the row counts match. Until then, rerunning the migration
    restarts the copy from scratch.
    """
    if new_name == old_name:
        raise InvalidConfiguration("the new table needs a name of its own")
    source = warehouse.table(old_name)
    description = replace(source.description, name=new_name, **overrides)
    target = load_table(
        read_frame(source, with_names=True), warehouse, description, partitions
    )
    source_count = row_count(source)
    target_count = row_count(target)
    if source_count != target_count:
        raise CopyMismatch(
            f"{source} has {source_count} rows, but {target} has {target_count}"
        )
    warehouse.drop_table(old_name)
    return target
