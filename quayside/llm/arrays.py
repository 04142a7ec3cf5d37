"""Building blocks for work on arrays inside one row, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body or a lambda names it."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def indices(values: Column) -> Column:
    return F.transform(values, lambda _, index: index)


def total(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda so_far, number: so_far + number
    )


def prefix_scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For n integers, the n + 1 results of merging the first 0, 1, ... n of them into zero.

    Arrays are immutable, so appending n results would copy n² elements. Working in blocks of √n
    copies n·√n.
    """

    def appended(values: Column, start: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda done, value: F.concat(
                done, F.array(merge(F.element_at(done, -1), value))
            ),
        )

    def in_blocks(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1
        firsts = F.sequence(F.lit(1), F.size(values) + 1, width)
        return F.transform(firsts, lambda first: F.slice(values, first, width))

    def scanned(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge))
        starts = F.slice(appended(whole, F.lit(0)), 1, F.size(blocks))
        results = F.zip_with(
            blocks,
            starts,
            lambda block, start: F.slice(appended(block, start), 2, F.size(block)),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(results))

    return bound(bound(numbers, in_blocks), scanned)


def bisect_bounds(value: Column, bounds: Sequence[float]) -> Column:
    """How many of the ascending bounds are at most the value, found by bisection."""
    if not bounds:
        return F.lit(0)
    table = F.lit(list(bounds))
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(
            F.get(table, at + step - 1) <= value, at + step
        ).otherwise(at),
    )
