"""Read and write files outside the catalog, inferring their format and partition layout."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import files
from quayside.errors import SchemaMismatch, UnsavableFields, raise_row_error
from quayside.functions.delimited import is_text_file_safe
from quayside.scratch import staged
from quayside.sources.rows import LINE

# Supported columnar formats and their magic bytes.
COLUMNAR_FORMATS = {"parquet": b"PAR1", "orc": b"ORC"}
USUAL_FORMAT, TEXT = "parquet", "text"


class _Layout(NamedTuple):
    """A directory's file format and Hive-style (``column=value``) partition columns."""

    file_format: str = USUAL_FORMAT
    partition_columns: tuple[str, ...] = ()


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory. Text files are loaded into a ``line`` column."""
    layout = _detect_layout(spark, path) or _Layout()
    df = spark.read.load(path, layout.file_format)
    return df.withColumnRenamed("value", LINE) if layout.file_format == TEXT else df


def write_path(
    df: DataFrame, path: str, overwrite: bool, file_format: str | None
) -> None:
    """Write to a directory, preserving its partitioning and, by default, its file format."""
    spark = df.sparkSession
    existing = _detect_layout(spark, path)
    layout = existing or _Layout()
    file_format = file_format or layout.file_format
    partition_columns = [
        name for name in layout.partition_columns if name in df.columns
    ]
    if file_format == TEXT:
        df = _validate_text_lines(df, partition_columns)

    def write(output_df: DataFrame, mode: str) -> None:
        # Force static mode: a dynamic overwrite would keep partitions that receive no new rows.
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.save(path, file_format, mode, partition_columns)

    if existing is None:
        write(df, "append")
    elif overwrite:
        # Stage first: Spark clears the target before running a query that may fail or read from it.
        with staged(df) as staged_df:
            write(staged_df, "overwrite")
    elif file_format == existing.file_format and {*df.dtypes} == {
        *read_path(spark, path).dtypes
    }:
        write(df, "append")
    else:
        raise SchemaMismatch(
            f"{path} holds other columns or another format than the new rows"
        )


def _detect_layout(spark: SparkSession, path: str) -> _Layout | None:
    file_path = files.any_data_file(spark, path)
    if file_path is None:
        return None
    subdirs = file_path.removeprefix(files.qualify_path(spark, path)).split("/")[:-1]
    partition_columns = tuple(name.partition("=")[0] for name in subdirs if "=" in name)
    return _Layout(_detect_file_format(spark, file_path), partition_columns)


def _detect_file_format(spark: SparkSession, file_path: str) -> str:
    if not file_path.endswith(".txt"):
        header = files.read_head(
            spark, file_path, max(map(len, COLUMNAR_FORMATS.values()))
        )
        for file_format, magic in COLUMNAR_FORMATS.items():
            if header.startswith(magic):
                return file_format
    return TEXT


def _validate_text_lines(df: DataFrame, partition_columns: list[str]) -> DataFrame:
    if {*df.columns} != {LINE, *partition_columns}:
        raise SchemaMismatch("only rows of fields can be saved as text files")
    line = F.col(LINE)
    error = raise_row_error(
        UnsavableFields, "a row has a line break or a leading byte order mark"
    )
    return df.withColumn(LINE, F.when(is_text_file_safe(line), line).otherwise(error))
