"""File skipping for daily reads from a source that isn't partitioned by day.

Spark doesn't push filters on timestamps without a time zone down to the Parquet reader, so a
nightly job would decode every column of the whole source to find one day. However, files that
arrive incrementally are clustered by time. One scan of the time column finds each day's range of
file paths and modification times, and Spark then skips all files outside that span.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import is_on_day


def split_by_day(
    source_df: DataFrame, field: str, days: Collection[date]
) -> dict[date, DataFrame]:
    """Map each day to exactly the rows whose ``field`` falls on it. Requires a file source."""
    file_metadata = source_df.metadataColumn("_metadata")
    row_date = F.col(field).cast("date")
    path = file_metadata.file_path
    mtime = F.unix_micros(file_metadata.file_modification_time)
    spans_df = (
        source_df.select(F.when(row_date.isin(*days), row_date), path, mtime)
        .toDF("day", "path", "written")
        .distinct()
        .groupBy("day")
        .agg(F.min("path"), F.max("path"), F.min("written"), F.max("written"))
    )
    spans = {day: tuple(span) for day, *span in spans_df.collect()}

    def build_file_filter(day: date) -> Column:
        if day not in spans or len(set(spans.values())) == 1:
            # Spark also evaluates this filter per row, which is wasted if no file can be skipped.
            return F.lit(day in spans)
        min_path, max_path, min_mtime, max_mtime = spans[day]
        return path.between(min_path, max_path) & mtime.between(min_mtime, max_mtime)

    return {
        day: source_df.filter(
            is_on_day(source_df.schema[field], day) & build_file_filter(day)
        )
        for day in days
    }
