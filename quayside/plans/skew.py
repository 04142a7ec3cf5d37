"""Salted shuffle joins that spread the rows of hot keys across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salt buckets are hashed to tasks, so load only balances if each is much smaller than a task.
_SPLITS_PER_TASK_SHARE = 16


class HotKeys:
    """Skewed join keys, each with more than half the average number of rows per task.

    This threshold yields fewer than two hot keys per task. They are detected once and reused
    across joins. Keys are identified by hash, so they may be composite, of any type, or null.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_schema = rows.select(*keys).schema.toNullable()
        self._keys = list(keys)
        # Cast first, because equal numbers of different types hash differently.
        self._hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
        )
        counts = rows.groupBy(self._hash.alias("hash")).count()
        task_shares = F.col("count") * n_tasks / counts.agg(F.sum("count")).scalar()
        hot_keys_df = counts.filter(task_shares > 0.5).select(
            "hash", F.ceil(task_shares * _SPLITS_PER_TASK_SHARE)
        )
        self._pieces = dict(hot_keys_df.collect())

    def join(
        self, rows: DataFrame, other: DataFrame, spread_by: Column, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on the keys. ``spread_by`` seeds the salt and should vary by row.

        Each hot key in ``rows`` is split into salt buckets, and its matches in ``other`` are
        replicated to every bucket.
        """
        if not self._pieces:
            return rows.join(other, self._keys, how)
        buckets_by_hash = F.create_map(
            *(F.lit(number) for pair in self._pieces.items() for number in pair)
        )
        n_buckets = F.when(
            self._hash.isin(*self._pieces), buckets_by_hash[self._hash]
        ).otherwise(1)
        salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), n_buckets))
        replicated_df = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")
