"""Delete all rows for a set of keys, such as closed accounts, from a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.catalog.table import Table
from quayside.plans.lookup import Lookup, content_hash
from quayside.sources.folders import (
    collect_folders,
    require_folder_columns,
    scan,
    scan_folders,
    write_folders,
)

_KEY, _LISTED = "_erased_key", "_is_listed"


class Erasure:
    """Keys to delete, materialized once from a single-column DataFrame for reuse across tables."""

    def __init__(self, keys_df: DataFrame):
        distinct_keys_df = keys_df.toDF(_KEY).dropna().distinct()
        self._keys = Lookup(distinct_keys_df.withColumn(_LISTED, F.lit(True)), _KEY)

    def apply(self, table: Table, key: Column) -> int:
        """Delete the rows with a matching ``key`` and return the number of folders rewritten.

        A key-only scan finds the folders with matching rows, and only those are rewritten. Rows
        with a null key and all partition declarations are preserved. The operation is idempotent.
        """
        require_folder_columns(table)
        columns = table.description.folder_columns
        keys_df = scan(table).select(*columns, key.alias(_KEY))
        if not self._keys.is_broadcast:
            keys_df = keys_df.distinct()
        affected = collect_folders(
            self._keys.left_join(keys_df, F.hash(*columns)).filter(_LISTED), table
        )
        if affected:
            df = scan_folders(table, affected)
            flagged_df = self._keys.left_join(
                df.withColumn(_KEY, key), content_hash(df)
            )
            write_folders(
                flagged_df.filter(F.isnull(_LISTED)), table, replacing=affected
            )
        return len(affected)
