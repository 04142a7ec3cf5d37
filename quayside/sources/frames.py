"""Reading and writing tables as typed DataFrames."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import files
from quayside.catalog.description import BY_NAME, NAME_COLUMNS
from quayside.catalog.foreign import NULL_PARTITION_NAME
from quayside.catalog.partitions import PRIMARY
from quayside.catalog.table import Names, Table
from quayside.errors import (
    InvalidConfiguration,
    SchemaMismatch,
    UnroutableRows,
    raising_refusals,
    raise_row_error,
)
from quayside.naming import folder_name
from quayside.plans.placement import (
    assign_partition_folder,
    place,
    encode_partition_name,
    decode_partition_names,
)
from quayside.plans.pruning import partitions_for_range, is_in_range
from quayside.scratch import staged
from quayside.sources.folders import (
    BASE_LOAD_ID,
    rebalance_by_folder,
    with_load_id,
    generate_load_id,
    scan,
    write_folders,
)
from quayside.sources.names import declare_written_names


def read_frame(
    table: Table,
    pri_parts: Names = None,
    sub_parts: Names = None,
    *,
    with_names: bool = False,
) -> DataFrame:
    """Read a table with its catalog schema, optionally including the partition name columns.

    A row must match both partition lists. None selects all partitions of a level and an empty list
    selects none. Names must match exactly; unknown names are ignored.
    """
    name_columns = table.description.name_columns if with_names else []
    columns = dict.fromkeys([*table.schema.names, *name_columns])
    return decode_partition_names(
        scan(table, pri_parts, sub_parts).select(*columns), table
    )


def read_range(
    table: Table,
    low: object = None,
    high: object = None,
    *,
    level: int = PRIMARY,
    with_names: bool = False,
) -> DataFrame:
    """Read the rows whose partition field is between ``low`` and ``high``, inclusive.

    Equivalent to filtering the whole table, but partitions that cannot match are pruned.
    None leaves that end unbounded; null values never match.
    """
    partition_names = partitions_for_range(table, level, low, high)
    pri_parts, sub_parts = (
        (partition_names, None) if level == PRIMARY else (None, partition_names)
    )
    df = read_frame(table, pri_parts, sub_parts, with_names=with_names)
    return df.filter(
        is_in_range(F.col(table.level(level).field), table.field_type(level), low, high)
    )


def save_frame(
    frame: DataFrame,
    table: Table,
    pri_part: str | None = None,
    sub_part: str | None = None,
    *,
    overwrite: bool = True,
    verify: bool = False,
    gather: bool | None = None,
) -> None:
    """Write rows to a table's declared partitions. A failed write leaves the table unchanged.

    If a level's partition is specified, all rows go to it regardless of their values; with
    ``verify``, a row that belongs elsewhere fails the write instead. Other levels are routed
    dynamically by partition field, or by the ``pri_part`` or ``sub_part`` column if there is none.

    Overwriting replaces everything under the specified partitions (the whole table if there are
    none), including partitions that receive no new rows. The input may be read from the same table.

    ``gather`` shuffles rows by partition to reduce the number of output files. It is on by default
    unless every level is specified, since each task then writes just one file.
    """
    static_partitions = {
        level: name
        for level, name in enumerate((pri_part, sub_part))
        if name is not None
    }
    df = assign_partitions(frame, table, static_partitions, verify=verify)
    if _should_rebalance(table, len(static_partitions), gather):
        df = rebalance_by_folder(df, table)
    if not table.description.folder_columns:
        _save_unpartitioned(df, table, overwrite)
    elif overwrite:
        replaced_folders = table.folders(pri_part, sub_part)
        write_folders(
            with_load_id(df, table, BASE_LOAD_ID), table, replacing=replaced_folders
        )
    else:
        append = not table.description.tracks_loads
        write_folders(with_load_id(df, table, generate_load_id()), table, append=append)


def append_once(
    frame: DataFrame,
    table: Table,
    load_id: str,
    *,
    any_name: bool = False,
    gather: bool | None = None,
) -> None:
    """Append idempotently, replacing rows written under ``load_id`` since the last compaction.

    With ``any_name``, undeclared partition names are accepted and declared after the write.
    """
    require_load_tracking(table)
    df = assign_partitions(frame, table, any_name=any_name)
    load_folder = folder_name(load_id)
    if _should_rebalance(table, 0, gather):
        df = rebalance_by_folder(df, table)
    write_folders(
        with_load_id(df, table, load_folder),
        table,
        replacing=table.folders(load=load_folder),
    )
    if any_name:
        declare_written_names(frame, table, table.folders(load=load_folder))


def require_load_tracking(*tables: Table) -> None:
    for table in tables:
        if not table.description.tracks_loads:
            raise InvalidConfiguration(
                f"{table} must be created with tracks_loads=True"
            )


def find_unroutable_rows(frame: DataFrame, table: Table) -> DataFrame:
    """Return the rows that match no partition and would fail a dynamically partitioned write."""
    df = _conform_to_schema(frame, table)
    for level in range(len(table.description.levels)):
        df = assign_partition_folder(df, table, level)
    is_unroutable = reduce(
        operator.or_, map(F.isnull, table.description.name_columns), F.lit(False)
    )
    return df.filter(is_unroutable).select(*table.schema.names)


def assign_partitions(
    frame: DataFrame,
    table: Table,
    static_partitions: dict[int, str] | None = None,
    *,
    verify: bool = False,
    any_name: bool = False,
) -> DataFrame:
    """Cast rows to the table's schema and assign each a partition folder at every level."""
    if table.description.partition_columns:
        return _assign_native_partitions(frame, table, static_partitions or {}, verify)
    with table.properties.remembering():
        return _assign_declared_partitions(
            frame, table, static_partitions or {}, verify, any_name
        )


def _assign_native_partitions(
    frame: DataFrame, table: Table, static_partitions: dict[int, str], verify: bool
) -> DataFrame:
    for level, name in static_partitions.items():
        table.level(level)
        column = table.description.name_columns[level]
        value = F.lit(None if name == NULL_PARTITION_NAME else name).cast(
            table.schema[column].dataType
        )
        if verify:
            error = raise_row_error(
                UnroutableRows, f"a row doesn't belong in partition {name} of {table}"
            )
            value = F.when(value.eqNullSafe(F.col(column)), value).otherwise(error)
        frame = frame.withColumn(column, value)
    return _conform_to_schema(frame, table)


def _assign_declared_partitions(
    frame: DataFrame,
    table: Table,
    static_partitions: dict[int, str],
    verify: bool,
    any_name: bool,
) -> DataFrame:
    folders = {
        level: table.partition(name, level).folder
        for level, name in static_partitions.items()
    }
    df = _conform_to_schema(frame, table)
    for level, column in enumerate(table.description.name_columns):
        has_field = table.level(level) != BY_NAME
        if level in static_partitions and not verify:
            df = df.withColumn(column, F.lit(folders[level]))
            if has_field:
                table.flag_strays(level, [static_partitions[level]])
        elif any_name and not has_field:
            df = encode_partition_name(df, column)
        else:
            df = place(df, table, level, only=folders.get(level))
    return df


def _conform_to_schema(frame: DataFrame, table: Table) -> DataFrame:
    """Match columns by name and cast them as an insert would, so routing uses the stored values."""
    expected = table.schema.names
    name_columns = table.description.name_columns
    missing = [column for column in expected if column not in frame.columns]
    unexpected = sorted(set(frame.columns) - {*expected, *name_columns, *NAME_COLUMNS})
    if missing or unexpected:
        raise SchemaMismatch(
            f"for {table}, columns {missing} are missing and {unexpected} unknown"
        )
    target_schema = table.schema.toNullable()
    for column in name_columns:
        if column in frame.columns and column not in expected:
            target_schema.add(column, "string")
    projected_df = frame.select(*target_schema.names)
    # DataFrame.to() rebuilds every array outside codegen, even if it already has the right type.
    return (
        projected_df
        if projected_df.schema.simpleString() == target_schema.simpleString()
        else frame.to(target_schema)
    )


def _should_rebalance(
    table: Table, n_static_levels: int, override: bool | None
) -> bool:
    return (
        n_static_levels < len(table.description.levels)
        if override is None
        else override
    )


def _save_unpartitioned(df: DataFrame, table: Table, overwrite: bool) -> None:
    if not overwrite or files.any_data_file(table.spark, table.location) is None:
        write_folders(df, table, append=not overwrite)
        return
    # Stage the new rows first: Spark clears an unpartitioned table before it computes them.
    with raising_refusals(), staged(df) as staged_df:
        write_folders(staged_df, table)
