"""Archive old daily partitions from a live table to an archive table."""

from __future__ import annotations

from datetime import date

from quayside.catalog.partitions import PRIMARY
from quayside.catalog.table import Table
from quayside.errors import CopyMismatch, InvalidConfiguration
from quayside.functions.times import format_day_partition, matches_day_partition_format
from quayside.operators.statistics import row_count, table_size
from quayside.sources.folders import (
    with_load_id,
    generate_load_id,
    require_folder_columns,
    scan,
    scan_folders,
    write_folders,
)
from quayside.sources.frames import require_load_tracking

_MARKER_KEY = "archiving"


def archive_partitions(live: Table, archive: Table, cutoff: date) -> int:
    """Move primary partitions dated before ``cutoff`` to the archive and return the bytes freed.

    The archive must track loads and match the live table's columns and partition levels. Each move
    gets its own load ID, so late-arriving rows are appended to an archived day and the next run
    completes an interrupted move. The copy needs no shuffle, and live partitions are dropped only
    if the row counts match.
    """
    require_folder_columns(live)
    require_load_tracking(archive)
    layouts = [
        (t.description.column_names, t.description.levels) for t in (live, archive)
    ]
    if layouts[0] != layouts[1] or live.sql_name == archive.sql_name:
        raise InvalidConfiguration(
            f"{archive} must be another table that is laid out as {live}"
        )
    days = (
        p.name for p in live.partitions(PRIMARY) if matches_day_partition_format(p.name)
    )
    expired = {name for name in days if name < format_day_partition(cutoff)}
    bytes_freed = 0
    if expired:
        bytes_freed = table_size(live, expired)
        _copy(live, archive, expired)
        live.drop_partitions(expired)
    live.properties.discard([_MARKER_KEY])
    return bytes_freed


def _copy(live: Table, archive: Table, names: set[str]) -> None:
    (load_id,) = live.properties.starting_with(_MARKER_KEY) or [generate_load_id()]
    live.properties.put({_MARKER_KEY: load_id})
    required_partitions = (
        p for p in live.partitions() if p.level != PRIMARY or p.name in names
    )
    archive.declare(*required_partitions, if_missing=True, check=False)
    write_folders(with_load_id(scan(live, names), archive, load_id), archive)

    source_keys = {
        folder[: len(live.description.levels)] for folder in live.folders(names)
    }
    archived = [
        folder for folder in archive.folders(load=load_id) if folder[:-1] in source_keys
    ]
    n_live = row_count(live, names)
    n_copied = scan_folders(archive, archived).count()
    if n_live != n_copied:
        raise CopyMismatch(
            f"{live} has {n_live} aged rows, but {archive} got {n_copied}"
        )
