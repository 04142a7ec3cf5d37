"""Manage the lifecycle of daily partitions: add new ones and drop those past their retention."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from quayside.catalog.partitions import PRIMARY, range_partition
from quayside.catalog.table import Table
from quayside.errors import InvalidConfiguration
from quayside.functions.delimited import field_at
from quayside.functions.parsing import is_full_match, get_default_pattern
from quayside.functions.times import format_day_partition, is_on_day
from quayside.plans.pruning import partitions_below
from quayside.scratch import create_scratch_folder
from quayside.sources.frames import save_frame

RETENTION_DAYS = 7

_DAY_COLUMN = "_day"


def roll_over(
    table: Table,
    source: DataFrame,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
) -> list[str]:
    """Load one day into a table range-partitioned by day and return the dropped partition names.

    Declares the partition for ``run_date`` if missing, overwrites it with that day's rows from
    ``source``, and drops partitions that end before the ``retention_days`` window begins.
    """
    if retention_days < 1:
        raise InvalidConfiguration("at least the run day has to be kept")
    name = format_day_partition(run_date)
    next_day = run_date + timedelta(days=1)
    with table.properties.remembering():
        table.declare(range_partition(name, next_day), if_missing=True)
        save_frame(
            source.filter(is_on_day(table.field(PRIMARY), run_date)),
            table,
            name,
            verify=True,
        )
        expired = partitions_below(
            table, PRIMARY, next_day - timedelta(days=retention_days)
        )
        table.drop_partitions(expired)
    return expired


@contextmanager
def split_by_day(
    source: DataFrame, field: str, days: Collection[date]
) -> Iterator[dict[date, DataFrame]]:
    """Stage rows by day and yield a DataFrame per day, so a backfill reads the source only once."""
    spark = source.sparkSession
    day_column = F.col(_DAY_COLUMN)
    dated_df = source.withColumn(_DAY_COLUMN, F.col(field).cast("date")).filter(
        day_column.isin(*days)
    )
    staging_folder = create_scratch_folder(spark, "days")
    try:
        dated_df.write.partitionBy(_DAY_COLUMN).parquet(
            staging_folder.path, mode="append"
        )
        staged_df = spark.read.schema(dated_df.schema).parquet(staging_folder.path)
        yield {
            day: staged_df.filter(day_column == day).drop(_DAY_COLUMN) for day in days
        }
    finally:
        staging_folder.remove()


def find_expired_partitions(catalog_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the expired daily partitions in a catalog dump of ``tbl_name`` and ``part_text``.

    A primary partition with a date bound is expired if that bound is on or before ``cutoff``.
    Duplicate entries resolve to their maximum bound. The partitions with a table's latest bound
    are always retained, so no table loses all of its partitions.
    """
    part_text = F.col("part_text")
    has_date_bound = is_full_match(
        part_text, f"0:[^:]+:{get_default_pattern(DateType())}"
    )
    parsed_df = catalog_df.filter(F.isnotnull("tbl_name") & has_date_bound).select(
        "tbl_name",
        field_at(part_text, 1, ":").alias("part_name"),
        F.substring_index(part_text, ":", -1).try_cast("date").alias("bound"),
    )
    bounds_df = parsed_df.groupBy("tbl_name", "part_name").agg(
        F.max("bound").alias("upper_bound")
    )
    # Including the bound in the join key avoids skew from tables with very many partitions.
    latest_df = bounds_df.groupBy("tbl_name").agg(
        F.max("upper_bound").alias("upper_bound")
    )
    return (
        bounds_df.filter(F.col("upper_bound") <= cutoff)
        .join(latest_df, ["tbl_name", "upper_bound"], "left_anti")
        .select("tbl_name", "part_name", "upper_bound")
    )
