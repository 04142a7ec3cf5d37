"""Declarations of named partitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from quayside.errors import InvalidPartition
from quayside.naming import folder_name

PRIMARY, SUB = 0, 1
RANGE = "range"
LIST = "list"
DEFAULT = "default"
NAMED = "named"
DEFAULT_PARTITION_NAME = "default"


@dataclass(frozen=True)
class Partition:
    """A named partition at one level of a table, and the partition key values routed to it.

    ``values`` holds a range's exclusive upper bound or a list's values, as strings. The partition
    named ``default`` receives nulls and values that match no other partition at its level.

    ``may_hold_strays`` is maintained by the table. It is set when the partition may contain
    misplaced rows, whose values map to another partition, so that reads by value don't miss them.
    """

    level: int
    name: str
    kind: str = NAMED
    values: tuple[str, ...] = ()
    may_hold_strays: bool = field(default=False, compare=False)

    @property
    def folder(self) -> str:
        return folder_name(self.name)

    def __str__(self) -> str:
        """Format as ``level:name:v1,v2``. For display only, as nothing is escaped."""
        return f"{self.level}:{self.name}:{','.join(self.values)}"


def range_partition(name: str, upper_bound: object, level: int = PRIMARY) -> Partition:
    """Define a partition for values below ``upper_bound`` that no lower range covers."""
    if upper_bound is None:
        raise InvalidPartition(f"range partition {name!r} needs an upper bound")
    return Partition(level, name, RANGE, (str(upper_bound),))


def list_partition(
    name: str, values: Iterable[object], level: int = PRIMARY
) -> Partition:
    """Define a partition for exactly the given values. Nulls never match and are dropped."""
    values = [values] if isinstance(values, str) else values
    return Partition(
        level, name, LIST, tuple(str(value) for value in values if value is not None)
    )


def default_partition(level: int = PRIMARY) -> Partition:
    return Partition(level, DEFAULT_PARTITION_NAME, DEFAULT)


def named_partition(name: str, level: int = PRIMARY) -> Partition:
    """Define a partition for a level with no partition key; writes target it by name."""
    return Partition(level, name, NAMED)
