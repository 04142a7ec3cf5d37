"""Derive partition bounds and find heavy hitters to distribute skewed data evenly."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of each bound is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def compute_balanced_bounds(df: DataFrame, column: str, n_partitions: int) -> list[str]:
    """Return bounds that split a numeric or temporal column into ranges with similar row counts.

    There are ``n_partitions - 1`` bounds, since the last range is the default partition, or none
    if the column is entirely null. Bounds repeat when a single value spans more than one range.
    They come from a fixed-size, mergeable quantile sketch, so rows are neither sorted nor shuffled.
    """
    quantiles = [i / n_partitions for i in range(1, n_partitions)]
    approx_bounds = F.percentile_approx(column, quantiles, _ACCURACY).cast(
        "array<string>"
    )
    estimates = df.agg(approx_bounds).first()[0] if quantiles else None
    if not estimates:
        return []

    # The sketch uses doubles, which lose precision for large IDs and extreme timestamps.
    def find_nearest_value(estimate_str: str) -> Column:
        value = F.col(column)
        estimate = F.lit(estimate_str).cast(df.schema[column].dataType)
        lower = F.max(F.when(value <= estimate, value))
        upper = F.min(F.when(value >= estimate, value))
        lower_delta = F.try_subtract(estimate, lower)
        upper_delta = F.try_subtract(upper, estimate)
        is_upper_closer = lower_delta.isNull() | (upper_delta < lower_delta)
        return F.when(is_upper_closer, upper).otherwise(lower).cast("string")

    return list(df.agg(*map(find_nearest_value, estimates)).first())


def find_heavy_hitters(
    df: DataFrame, column: str, min_fraction: Fraction
) -> dict[str, int]:
    """Return exact counts of the non-null values found in at least ``min_fraction`` of all rows.

    The result has at most ``1 / min_fraction`` entries, in descending order of frequency.
    """
    counts_df = df.groupBy(F.col(column).cast("string").alias("value")).count()
    total = counts_df.agg(F.sum("count")).scalar()
    is_heavy_hitter = (
        F.col("count") * min_fraction.denominator >= total * min_fraction.numerator
    )
    heavy_hitters = counts_df.filter(is_heavy_hitter).collect()
    ranked = sorted(
        (-count, value) for value, count in heavy_hitters if value is not None
    )
    return {value: -count for count, value in ranked}
