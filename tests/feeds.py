"""A message log that tests populate one file at a time."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import AttributeReceiver, ConsumerGroups, MessageLog

EARLIEST_RECEIVER = AttributeReceiver("group", "t", from_max=False)
SINGLE_FILE_RECEIVER = AttributeReceiver("group", "t", from_max=False, fetch_bytes=1)


class Feed:
    def __init__(self, spark: SparkSession, folder: Path):
        self._folder = folder / "log"
        self._folder.mkdir(parents=True)
        self._next_seq = 1
        self.groups = ConsumerGroups(
            MessageLog(spark, str(self._folder)), str(folder / "progress")
        )

    def add(self, *messages: bytes | dict, day: int = 0) -> None:
        """Append one Parquet file. Each message is a raw body or a dict of column overrides."""
        defaults = {"topic": "t", "body": b"", "ts": datetime(2025, 3, 1)}
        rows = [
            {
                **defaults,
                "seq": seq,
                **({"body": message} if isinstance(message, bytes) else message),
            }
            for seq, message in enumerate(messages, start=self._next_seq)
        ]
        schema = to_arrow_schema(StructType.fromDDL(self.groups.log.schema))
        staging_path = self._folder / ".draft"
        pq.write_table(pa.Table.from_pylist(rows, schema), staging_path)
        # Files are read in modification time order, so each needs a distinct mtime.
        mtime = day * 24 * 3600 + self._next_seq
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self._folder / f"{self._next_seq}.parquet")
        self._next_seq += len(rows)
