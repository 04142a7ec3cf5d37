"""Skew-tolerant joins against a lookup table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from quayside.naming import quote_identifier
from quayside.plans.bounded import MAX_BROADCAST_BYTES
from quayside.plans.skew import HotKeys
from quayside.scratch import create_scratch_folder

_ESTIMATED_BYTES_PER_VALUE = 16


def content_hash(df: DataFrame) -> Column:
    """Hash the atomic-typed columns, for salting rows that have no id."""
    atomic_columns = (
        quote_identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    return F.xxhash64(*atomic_columns)


class Lookup:
    """A lookup table with at most one row per key, materialized once and reused across joins.

    Its measured size determines the join strategy. A small table is broadcast. A large one uses a
    shuffle join in which hot and null keys are salted to spread their rows across tasks.
    """

    def __init__(
        self, df: DataFrame, key: str, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        spark = df.sparkSession
        path = create_scratch_folder(spark, "lookup").path
        df.write.mode("append").parquet(path)
        self.key = key
        self._rows = spark.read.schema(df.schema).parquet(path)

        values = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
        row_bytes = F.octet_length(values) + _ESTIMATED_BYTES_PER_VALUE * len(
            df.columns
        )
        self.is_broadcast = (
            self._rows.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= broadcast_bytes

    def left_join(self, df: DataFrame, spread_by: Column) -> DataFrame:
        """Left join ``df`` to the lookup. ``spread_by`` seeds the salt and should vary by row."""
        if self.is_broadcast:
            return df.join(F.broadcast(self._rows), self.key, "left")
        return HotKeys(df, self.key).join(df, self._rows, spread_by, "left")
