"""A small events table with two partition levels, shared by most table tests."""

from __future__ import annotations

from quayside import (
    SUB,
    TableDescription,
    by_list,
    by_range,
    columns_of,
    default_partition,
    list_partition,
    range_partition,
)
from tests.helpers import make_df

EVENT_SCHEMA = "id bigint, day int, kind string"
EVENT_PARTITIONS = (
    range_partition("early", 10),
    range_partition("late", 20),
    default_partition(),
    list_partition("ab", ["a", "b"], SUB),
    default_partition(SUB),
)
EVENTS_WITH_PARTITIONS = [
    (1, 9, "a", "early", "ab"),
    (2, 9, "z", "early", "default"),
    (3, 10, "b", "late", "ab"),
    (4, 19, None, "late", "default"),
    (5, 20, "a", "default", "ab"),
    (6, None, "A", "default", "default"),
]
EVENTS = [event[:3] for event in EVENTS_WITH_PARTITIONS]


def make_event_description(name="events", **options):
    partitioning = {"primary": by_range("day"), "sub": by_list("kind")}
    return TableDescription(name, columns_of(EVENT_SCHEMA), **(partitioning | options))


def make_events_df(spark, rows):
    return make_df(spark, EVENT_SCHEMA, rows)
