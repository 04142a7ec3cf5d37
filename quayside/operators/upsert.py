"""Upsert new and updated rows into a table with one row per key."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quayside import files
from quayside.catalog.description import BY_NAME
from quayside.catalog.table import Table
from quayside.errors import (
    InvalidConfiguration,
    MissingKey,
    raising_refusals,
    raise_row_error,
)
from quayside.plans.pruning import is_in_range
from quayside.scratch import cached, staged
from quayside.session import MAX_OPEN_FILES_PER_TASK
from quayside.sources.folders import (
    collect_folders,
    rebalance_by_folder,
    with_load_id,
    generate_load_id,
    require_folder_columns,
    scan,
    scan_folders,
    write_folders,
)
from quayside.sources.frames import assign_partitions
from quayside.sources.names import (
    declare_names,
    declare_written_names,
    count_routable_folders,
)

_MAX_KEY_RANGES = 32
_KEY_CELLS = 4096


def upsert(
    rows: DataFrame,
    table: Table,
    key: Sequence[str],
    rank: Sequence[str],
    *,
    keep: Literal["greatest", "least"] = "greatest",
) -> None:
    """Merge ``rows`` into the table, keeping the top-ranked incoming or existing row per key.

    Rows are compared by the ``rank`` columns in order, with nulls sorting lowest. Ties keep the
    existing row. A null key fails the merge. A row whose partition changes is removed from its
    old partition.

    Only folders that lose or gain a row are written. If the table tracks loads, new rows go to
    new folders, so inserts alone don't rewrite an existing folder. The merge is idempotent:
    rerunning it with the same rows writes nothing, or completes an interrupted attempt.
    """
    require_folder_columns(table)
    if keep not in ("greatest", "least"):
        raise InvalidConfiguration(
            f"can keep the greatest or the least row, not the {keep}"
        )
    ranking = _Ranking(list(key), list(rank), greatest_wins=keep == "greatest")
    deduplicated_df = ranking.best_of(rows)
    if files.any_data_file(table.spark, table.location) is None:
        n_folders = (
            math.inf
            if BY_NAME in table.description.levels
            else count_routable_folders(table)
        )
        write_folders(
            _repartition_if_many_folders(
                _assign_to_new_load(deduplicated_df, table), table, n_folders
            ),
            table,
        )
        declare_written_names(rows, table, table.folders())
        return
    with raising_refusals(), staged(deduplicated_df) as incoming_df:
        declare_names(incoming_df, table)
        _merge(_assign_to_new_load(incoming_df, table), table, ranking)


class _Ranking(NamedTuple):
    key: list[str]
    rank: list[str]
    greatest_wins: bool

    def best_of(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the top-ranked row and failing on null keys.

        Spark picks each task's top row per key before the shuffle, so hot keys cause no skew.
        """
        order = map(
            F.desc_nulls_last if self.greatest_wins else F.asc_nulls_first, self.rank
        )
        row_number = F.row_number().over(Window.partitionBy(*self.key).orderBy(*order))
        deduplicated_df = (
            rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")
        )
        validated_keys = {
            name: F.coalesce(name, raise_row_error(MissingKey, f"{name} is null"))
            for name in self.key
        }
        return deduplicated_df.withColumns(validated_keys)

    def beats(self, rank: Column, other_rank: Column) -> Column:
        return rank > other_rank if self.greatest_wins else rank < other_rank


def _assign_to_new_load(rows: DataFrame, table: Table) -> DataFrame:
    return with_load_id(
        assign_partitions(rows, table, any_name=True), table, generate_load_id()
    )


def _repartition_if_many_folders(
    df: DataFrame, table: Table, n_folders: float
) -> DataFrame:
    """Rebalance to limit open files: after a shuffle by key, every task writes to every folder."""
    return rebalance_by_folder(df, table) if n_folders > MAX_OPEN_FILES_PER_TASK else df


def _merge(incoming_df: DataFrame, table: Table, ranking: _Ranking) -> None:
    """Resolve conflicts using only keys and ranks, then rewrite the affected folders.

    The matched rows are cached first, so their size is known. If there are few, as is typical for
    updates, Spark broadcasts them and the joins shuffle no full rows.
    """
    with cached(_find_matching_rows(incoming_df, table, ranking)) as matched_df:
        outdated_df = matched_df.filter("_is_outdated")
        current_df = matched_df.filter("NOT _is_outdated")
        changes_df = incoming_df.join(current_df, ranking.key, "left_anti")
        affected_folders = collect_folders(
            changes_df.unionByName(outdated_df, allowMissingColumns=True), table
        )
        if affected_folders:
            existing_df = scan_folders(table, affected_folders).withColumn(
                "_rank", F.struct(*ranking.rank)
            )
            unchanged_df = existing_df.join(
                outdated_df, [*ranking.key, "_rank"], "left_anti"
            ).drop("_rank")
            merged_df = _repartition_if_many_folders(
                changes_df.unionByName(unchanged_df), table, len(affected_folders)
            )
            write_folders(merged_df, table, replacing=affected_folders)


def _find_matching_rows(
    incoming_df: DataFrame, table: Table, ranking: _Ranking
) -> DataFrame:
    """Return the key, rank, folder and outdated flag of existing rows matching an incoming key.

    This is the only full table scan, and it reads only the key, rank and folder columns.
    """
    rank = F.struct(*ranking.rank)
    return (
        scan(table)
        .filter(_key_range_filter(incoming_df, table, ranking.key[0]))
        .select(*ranking.key, rank.alias("_rank"), *table.description.folder_columns)
        .join(incoming_df.select(*ranking.key, rank.alias("_offered")), ranking.key)
        .withColumn("_is_outdated", ranking.beats(F.col("_offered"), F.col("_rank")))
        .drop("_offered")
    )


def _key_range_filter(incoming_df: DataFrame, table: Table, column: str) -> Column:
    """Build a predicate that lets the scan skip row groups with no incoming key.

    With monotonically increasing ids, most row groups are skipped.
    """
    key = F.col(column)
    key_type = table.schema[column].dataType
    if isinstance(key_type, IntegralType):
        ranges = compute_covering_ranges(incoming_df, column)
    else:
        bucket = F.pmod(F.hash(*table.description.folder_columns), _MAX_KEY_RANGES)
        bounds_df = incoming_df.groupBy(bucket).agg(
            F.min(key).cast("string"), F.max(key).cast("string")
        )
        ranges = [(low, high) for _, low, high in bounds_df.collect()]
    return reduce(
        operator.or_,
        (is_in_range(key, key_type, *bounds) for bounds in ranges),
        F.lit(False),
    )


def compute_covering_ranges(rows: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return a few ranges that cover all values of an integer column, excluding its widest gaps.

    A single replayed old key then gets its own range instead of pulling in all later history.
    """
    min_max = F.min(column), F.max(column)
    min_value, max_value = rows.agg(*min_max).first()
    if min_value is None:
        return []
    bucket = F.floor(F.col(column) / ((max_value - min_value) // _KEY_CELLS + 1))
    bucket_bounds = sorted(
        row[1:] for row in rows.groupBy(bucket).agg(*min_max).collect()
    )
    gaps = [(lower[1], upper[0]) for lower, upper in pairwise(bucket_bounds)]
    wide_gaps = [
        gap
        for gap in gaps
        if (gap[1] - gap[0]) * _MAX_KEY_RANGES > max_value - min_value
    ]
    return list(
        zip(
            [min_value, *(gap[1] for gap in wide_gaps)],
            [*(gap[0] for gap in wide_gaps), max_value],
        )
    )
