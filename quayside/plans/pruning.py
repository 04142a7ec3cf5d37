"""Partition pruning for value ranges.

Folders are named after partitions rather than values, so a filter on the partition field prunes
nothing by itself. The partition declarations translate such a filter into partition names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside.catalog.partitions import DEFAULT_PARTITION_NAME, RANGE, Partition
from quayside.catalog.table import Table
from quayside.errors import InvalidConfiguration
from quayside.plans.routing import rank_values


def is_in_range(
    value: Column, data_type: DataType, low: object, high: object
) -> Column:
    """Build the predicate ``low <= value <= high``. None leaves that side unbounded."""
    predicate = value.isNotNull()
    if low is not None:
        predicate &= value >= F.lit(str(low)).cast(data_type)
    if high is not None:
        predicate &= value <= F.lit(str(high)).cast(data_type)
    return predicate


def partitions_for_range(
    table: Table, level: int, low: object, high: object
) -> list[str]:
    """Return the partitions of a level that may contain field values from ``low`` to ``high``."""
    partitions = table.partitions(level)
    name_by_rank, low_rank, high_rank = _rank_values_and_bounds(
        table, level, partitions, low, high
    )
    if table.level(level).kind == RANGE:
        # Upper bounds are exclusive, so `high` falls in the partition of the next bound, if any.
        next_bound = min(
            (rank for rank in name_by_rank if rank > high_rank), default=None
        )
        matching_names = {
            name for rank, name in name_by_rank.items() if low_rank < rank <= high_rank
        }
        matching_names.add(name_by_rank.get(next_bound, DEFAULT_PARTITION_NAME))
    else:
        matching_names = {
            name for rank, name in name_by_rank.items() if low_rank <= rank <= high_rank
        } | {DEFAULT_PARTITION_NAME}
    candidates = [
        partition.name
        for partition in partitions
        if partition.name in matching_names or partition.may_hold_strays
    ]
    return candidates if low_rank <= high_rank else []


def partitions_below(table: Table, level: int, limit: object) -> list[str]:
    """Return the range partitions of a level that accept only values below ``limit``."""
    name_by_rank, _, limit_rank = _rank_values_and_bounds(
        table, level, table.partitions(level), None, limit
    )
    excluded_names = {
        name for rank, name in name_by_rank.items() if rank > limit_rank
    } | {DEFAULT_PARTITION_NAME}
    ordered_names = dict.fromkeys(name_by_rank[rank] for rank in sorted(name_by_rank))
    return [name for name in ordered_names if name not in excluded_names]


def _rank_values_and_bounds(
    table: Table, level: int, partitions: list[Partition], low: object, high: object
) -> tuple[dict[int, str], int, int]:
    """Return partition names keyed by declared value rank, and the ranks of both bounds."""
    kind, field = table.level(level)
    matching_partitions = [
        partition for partition in reversed(partitions) if partition.kind == kind
    ]
    bounds = [str(bound) for bound in (low, high) if bound is not None]
    values = [value for partition in matching_partitions for value in partition.values]
    ranks = rank_values(table.spark, bounds + values, table.field_type(level))
    if invalid_bounds := [bound for bound in bounds if bound not in ranks]:
        raise InvalidConfiguration(f"{invalid_bounds} can't be values of {field}")
    name_by_rank = {
        ranks[value]: partition.name
        for partition in matching_partitions
        for value in partition.values
        if value in ranks
    }
    low_rank = -1 if low is None else ranks[str(low)]
    high_rank = len(ranks) if high is None else ranks[str(high)]
    return name_by_rank, low_rank, high_rank
