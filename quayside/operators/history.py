"""As-of joins and SCD Type 2 history for tables whose primary partitions are full snapshots.

A snapshot is a partition whose name is a valid date. Duplicate keys within a snapshot are resolved
by keeping the row with the greatest state column values, with nulls ordered lowest.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.catalog.description import BY_NAME, TableDescription, columns_of
from quayside.catalog.partitions import PRIMARY, RANGE, named_partition, range_partition
from quayside.catalog.table import Table
from quayside.errors import InvalidPartition
from quayside.functions.times import parse_day_partition
from quayside.plans.lookup import Lookup, content_hash
from quayside.plans.routing import route_to_partitions
from quayside.sources.folders import write_folders
from quayside.sources.frames import read_frame

CURRENT = "current"


def list_snapshot_days(table: Table) -> dict[str, date]:
    """Map each snapshot partition name to its date, oldest first."""
    names = sorted(partition.name for partition in table.partitions(PRIMARY))
    return {name: day for name in names if (day := parse_day_partition(name))}


def _read_snapshot_states(
    table: Table, names: Collection[str], key: str, state_columns: Sequence[str]
) -> DataFrame:
    snapshot = F.col(table.description.name_columns[PRIMARY]).alias("snapshot_part")
    df = read_frame(table, names, with_names=True).filter(F.isnotnull(key))
    return df.groupBy(snapshot, key).agg(F.max(F.struct(*state_columns)).alias("state"))


def join_as_of(
    events_df: DataFrame,
    time_column: str,
    snapshots: Table,
    key: str,
    state_columns: Sequence[str],
) -> DataFrame:
    """Return one row per event with ``snapshot_part``, ``is_matched`` and its key's as-of state.

    A column expression picks the latest snapshot on or before the event date. This reduces the
    lookup to an equi-join, broadcast if the snapshots are small and otherwise salted against skew.
    """
    days = list_snapshot_days(snapshots)
    *earlier, latest = "", *days
    periods = [
        range_partition(name, end_date)
        for name, end_date in zip(earlier, days.values())
    ]
    dated_df = events_df.withColumn("_day", F.col(time_column).cast("date"))
    dated_df = route_to_partitions(
        dated_df, "_day", RANGE, periods, into="snapshot_part", otherwise=latest
    )
    effective_snapshot = F.when(
        F.isnotnull("_day"), F.nullif("snapshot_part", F.lit(""))
    )

    join_key = F.concat("snapshot_part", F.col(key).cast("string")).alias("_pair")
    is_matched = F.lit(True).alias("is_matched")
    lookup = Lookup(
        _read_snapshot_states(snapshots, days, key, state_columns).select(
            join_key, is_matched, "state.*"
        ),
        "_pair",
    )
    keyed_df = dated_df.withColumn("snapshot_part", effective_snapshot).select(
        "*", join_key
    )
    joined_df = lookup.left_join(keyed_df, content_hash(events_df))
    return joined_df.drop("_day", "_pair").fillna({"is_matched": False})


def describe_history_table(
    name: str, snapshots: Table, key: str, state_columns: Sequence[str]
) -> TableDescription:
    """Build the description of an SCD Type 2 table with one row per key and validity period.

    Open versions are stored in the ``current`` partition, and closed versions in a partition named
    after the snapshot that closed them, so a merge never reads or rewrites past versions.
    """
    fields = [snapshots.schema[column] for column in (key, *state_columns)]
    key_spec, *state_specs = columns_of(StructType(fields))
    columns = [key_spec, *columns_of("valid_from date, valid_to date"), *state_specs]
    return TableDescription(name, columns, compressed=True, primary=BY_NAME)


def merge_snapshot(history: Table, snapshots: Table, name: str) -> None:
    """Merge a snapshot into the history table, closing outdated versions and opening new ones.

    Snapshots must be merged in date order. Merging the latest one again changes nothing.
    """
    snapshot_date = list_snapshot_days(snapshots).get(name)
    if snapshot_date is None or name < max(list_snapshot_days(history), default=name):
        raise InvalidPartition(
            f"{name!r} is no snapshot, or {history} is already past it"
        )
    key, _, _, *state_columns = history.schema.names
    history.declare(named_partition(CURRENT), named_partition(name), if_missing=True)

    current_df = read_frame(history, [CURRENT]).select(
        key, "valid_from", F.struct(*state_columns).alias("held")
    )
    joined_df = current_df.join(
        _read_snapshot_states(snapshots, [name], key, state_columns), key, "full"
    )
    is_unchanged = F.col("held").eqNullSafe(F.col("state"))
    effective_date = F.lit(snapshot_date)
    versions = F.stack(
        F.lit(2),
        *(F.col("held"), F.col("valid_from"), F.when(~is_unchanged, effective_date)),
        *(F.when(~is_unchanged, F.col("state")), effective_date, F.lit(None)),
    ).alias("period", "valid_from", "valid_to")
    target_folder = F.when(F.isnull("valid_to"), CURRENT).otherwise(name)
    merged_df = (
        joined_df.select(key, versions)
        .filter(F.isnotnull("period"))
        .select(key, "valid_from", "valid_to", "period.*")
        .withColumn(history.description.name_columns[PRIMARY], target_folder)
    )
    write_folders(merged_df, history, replacing=[(CURRENT,)])
