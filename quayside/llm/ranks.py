"""Ranks, running totals and minima within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.plans.skew import HotKeys


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    *,
    draw: Column,
    within: Sequence[str] = (),
    priority: Column | None = None,
) -> DataFrame:
    """Add or replace ``output_col`` with the exclusive prefix sum of ``amount`` in each group.

    Rows are ordered by ascending ``priority``, which should have low cardinality, and then by
    ``draw``, a 64-bit hash. To avoid sending a whole group to one task, rows are bucketed by the
    hash's leading bits. Buckets are summed independently and only their totals are combined. The
    input is read twice, so materialise it first.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = n_partitions.bit_length() + 1
    bucketed = df.select(
        F.struct("*").alias("row"),
        (F.struct(*within) if within else F.lit(0)).alias("group"),
        (F.lit(0) if priority is None else priority).alias("priority"),
        F.shiftright(draw, 64 - bucket_bits).alias("slice"),
        draw.alias("draw"),
        amount.alias("amount"),
    )

    def prefix_sum(keys: Sequence[str], *order: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - F.col("amount")

    bucket_keys = ["group", "priority", "slice"]
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum("amount").alias("amount"))
    offsets = totals.select(
        *bucket_keys, prefix_sum(["group"], "priority", "slice").alias("start")
    )
    input_cols = [
        F.col("row")[column].alias(column) for column in df.drop(output_col).columns
    ]
    total = F.col("start") + prefix_sum(bucket_keys, "draw")
    return bucketed.join(offsets, bucket_keys).select(
        *input_cols, total.alias(output_col)
    )


def with_rank(
    df: DataFrame, output_col: str, *, draw: Column, within: Sequence[str]
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group, ordered by ``draw``."""
    return with_prefix_sum(df, output_col, F.lit(1), draw=draw, within=within)


def with_group_minimum(
    df: DataFrame, output_col: str, value_col: str, *, group: str
) -> DataFrame:
    """Add the minimum of ``value_col`` within each group, dropping rows whose group is null.

    Minima are partially aggregated before the shuffle, and hot groups are salted by ``value_col``
    when the result is joined back. The input is read several times, so materialise it first.
    """
    minima = df.groupBy(group).agg(F.min(value_col).alias(output_col))
    return HotKeys(df, group).join(df, minima, spread_by=F.col(value_col))
