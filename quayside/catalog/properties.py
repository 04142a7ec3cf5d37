"""JSON documents stored in table properties, so that they share the table's lifecycle.

When listing properties, Spark redacts any that contain words such as "token" or "url", which
would corrupt a partition named ``token_refresh``. Documents are therefore hex-encoded, and keys
consist only of fixed words and digests.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_NAMESPACE = "quayside."

# Spark updates a property by rewriting the whole table entry, so concurrent threads could lose
# updates even when they change different properties.
CHANGING = threading.RLock()


def to_tblproperties_sql(documents: Mapping[str, Any]) -> str:
    """Serialise the documents as the body of a ``TBLPROPERTIES (...)`` clause."""
    return ", ".join(
        f"'{_NAMESPACE}{key}' = '{json.dumps(document).encode().hex()}'"
        for key, document in documents.items()
    )


def catalog_entry(spark: SparkSession, sql_name: str) -> dict[str, Any]:
    """Fetch a table's metadata from the catalog."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {sql_name} AS JSON").collect()[0][0]
    )


def get_documents_by_prefix(entry: Mapping[str, Any], prefix: str) -> list[Any]:
    """Return the documents in a catalog entry whose keys start with ``prefix``."""
    return [
        json.loads(bytes.fromhex(value))
        for key, value in entry.get("table_properties", {}).items()
        if key.startswith(_NAMESPACE + prefix)
    ]


class _EntryCache(threading.local):
    depth = 0
    entry: dict[str, Any] | None = None


class TableProperties:
    """Reads and writes one table's documents. Reads are cached only within ``remembering``."""

    def __init__(self, spark: SparkSession, sql_name: str):
        self._spark = spark
        self._sql_name = sql_name
        self._memory = _EntryCache()

    @contextmanager
    def remembering(self) -> Iterator[None]:
        """Cache the catalog entry for this thread within the block; its own writes invalidate it."""
        self._memory.depth += 1
        try:
            yield
        finally:
            self._memory.depth -= 1
            if not self._memory.depth:
                self._memory.entry = None

    def starting_with(self, prefix: str) -> list[Any]:
        entry = self._memory.entry or catalog_entry(self._spark, self._sql_name)
        if self._memory.depth:
            self._memory.entry = entry
        return get_documents_by_prefix(entry, prefix)

    def put(self, documents: Mapping[str, Any]) -> None:
        if documents:
            self._alter(f"SET TBLPROPERTIES ({to_tblproperties_sql(documents)})")

    def discard(self, keys: Iterable[str]) -> None:
        if keys_sql := ", ".join(f"'{_NAMESPACE}{key}'" for key in keys):
            self._alter(f"UNSET TBLPROPERTIES IF EXISTS ({keys_sql})")

    def _alter(self, clause: str) -> None:
        self._memory.entry = None
        with CHANGING:
            self._spark.sql(f"ALTER TABLE {self._sql_name} {clause}")
