"""Incrementally refresh a summary table from its source, one primary partition at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from quayside.catalog.partitions import named_partition
from quayside.catalog.table import Names, Table
from quayside.sources.frames import read_frame, save_frame


def roll_up_partition(
    source: Table,
    summary: Table,
    pri_part: str,
    *,
    by: Sequence[str],
    totals: Sequence[Column],
    sub_parts: Names = None,
) -> None:
    """Aggregate one source partition and overwrite the summary partition of the same name."""
    summary.declare(named_partition(pri_part), if_missing=True)
    df = read_frame(source, [pri_part], sub_parts)
    save_frame(df.groupBy(*by).agg(*totals), summary, pri_part)
