"""Helpers to materialise and join intermediate tables on shared storage and resample documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.files import ManagedFolder
from quayside.llm.arrays import make_struct
from quayside.plans.skew import HotKeys
from quayside.scratch import create_scratch_folder

WORD = r"[^\x20\x09-\x0D]+"
NARROW_ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
NARROW_ROW_BYTES = 96


def materialise(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Write ``df`` to shared storage and reload it, to truncate lineage and survive executor loss.

    ``n_rows`` is the approximate number of narrow rows in the final stage. It is used to coalesce
    the output and avoid many small files.
    """
    return _write_and_reload(
        df, create_scratch_folder(df.sparkSession, "table"), n_rows
    )


class ScratchSpace:
    """Context manager that stores temporary tables and deletes them on exit."""

    def __init__(self):
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        self._folders.append(create_scratch_folder(df.sparkSession, "step"))
        return _write_and_reload(df, self._folders[-1], n_rows)


def _write_and_reload(
    df: DataFrame, folder: ManagedFolder, n_rows: int | None
) -> DataFrame:
    spark = df.sparkSession
    if n_rows is not None:
        parallelism = spark.sparkContext.defaultParallelism
        df = df.coalesce(max(parallelism, math.ceil(n_rows / NARROW_ROWS_PER_TASK)))
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def _is_broadcastable(table: DataFrame, row_bytes: Column | int) -> bool:
    return (table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    table: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialised table, if it is small enough, to avoid a shuffle."""
    return F.broadcast(table) if _is_broadcastable(table, row_bytes) else table


def join_materialised(
    rows: DataFrame,
    table: DataFrame,
    *join_keys: str,
    how: str = "inner",
    row_bytes: Column | int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join a materialised table, broadcasting it if small enough and salting hot keys otherwise.

    Rows with a hot key may be identical in every column, so the partition id is used as the salt.
    """
    if _is_broadcastable(table, row_bytes):
        return rows.join(F.broadcast(table), [*join_keys], how)
    return HotKeys(rows, *join_keys).join(rows, table, F.spark_partition_id(), how)


def row_key(*columns: str) -> Column:
    """Build a join key from the id and a content hash, since ids may be null or duplicated."""
    content_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return make_struct(doc_id=F.col("doc_id"), content=content_hash)


def resample_by_key(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Resample ``docs`` so that each ``key`` in ``wanted`` goes from ``n_rows`` to ``copies`` rows.

    Only keys whose count changes are joined, which avoids shuffling the texts if there are few.
    """
    changes = materialise(wanted.filter(F.col("copies") != F.col("n_rows")))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    joined = join_materialised(keyed, changes, "key", how="left")
    is_divisible = F.col("copies") % F.col("n_rows") == 0
    copies_per_row = F.when(~is_divisible, 0).otherwise(
        F.expr("coalesce(copies div n_rows, 1)")
    )
    with_copies = joined.select("row", copies_per_row.alias("copies"))
    if not (indivisible := changes.filter(~is_divisible)).isEmpty():
        deduplicated = join_materialised(keyed, indivisible, "key").dropDuplicates(
            ["key"]
        )
        with_copies = with_copies.union(deduplicated.select("row", "copies"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_copies.select("row", repeats).select("row.*")
