"""An isolated workspace for one query's tables, topics and streaming progress."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.table import Table
from quayside.catalog.warehouse import Warehouse
from quayside.naming import folder_name
from quayside.scratch import create_scratch_folder
from quayside.session import enable_concurrent_writers
from quayside.sources.addresses import load_lines, load_records
from quayside.streaming.config import BatchedReceiver, Receiver
from quayside.streaming.jobs import FolderDelivery, StreamJob
from quayside.streaming.logs import (
    ATTRIBUTE_MESSAGE_SCHEMA,
    BATCHED_MESSAGE_SCHEMA,
    MessageLog,
    Topic,
)
from quayside.streaming.receiving import ConsumerGroups, Subscription
from quayside.streaming.rejects import reject_table


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, name))


def union_with_labels(label_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's key as a label column."""
    labeled_dfs = (
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


JobRunner = Callable[[Callable[[], StreamJob]], None]


def run_to_end(build_job: Callable[[], StreamJob]) -> None:
    """Run a streaming job over all available data. Other runners may rebuild it after a stop."""
    build_job().run_available()


class Workspace:
    """A new folder on shared storage and a new database in it, isolating runs from each other.

    Neither is cleaned up, since the DataFrame that a query returns still reads from them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = enable_concurrent_writers(spark)
        self.data_dir = data_dir
        self.path = create_scratch_folder(spark, "run").path
        self._prefix = f"run_{uuid.uuid4().hex[:12]}_"
        self.warehouse = self.open_warehouse("work")
        self._sources: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        if name not in self._sources:
            self._sources[name] = source(self.spark, self.data_dir, name)
        return self._sources[name]

    def lines(self) -> DataFrame:
        """Read the source row table in place, including its partition names."""
        return load_lines(
            self.spark, source_path(self.data_dir, "row_lines"), with_names=True
        )

    def records(self) -> DataFrame:
        """Read the source record table in place, including its partition names."""
        path = source_path(self.data_dir, "binary_records")
        return load_records(self.spark, path, with_names=True)

    def open_warehouse(self, database: str) -> Warehouse:
        return Warehouse(self.spark, database, root=self.path, prefix=self._prefix)

    def rejects(self, name: str) -> Table:
        return self.warehouse.ensure_table(reject_table(name))

    def topic(self, name: str, max_body_bytes: int | None = None) -> Topic:
        return Topic(self.spark, f"{self.path}/bus", name, max_body_bytes)

    def delivery(self, subscription: Subscription, name: str) -> FolderDelivery:
        return FolderDelivery(
            subscription, f"{self.path}/delivered/to-{folder_name(name)}"
        )

    def bus_of(self, receiver: Receiver) -> ConsumerGroups:
        """Return the consumer groups for the receiver's bus type. The log is read in place."""
        if isinstance(receiver, BatchedReceiver):
            name = "batch_messages"
            schema = BATCHED_MESSAGE_SCHEMA
        else:
            name = "bus_messages"
            schema = ATTRIBUTE_MESSAGE_SCHEMA
        log = MessageLog(self.spark, source_path(self.data_dir, name), schema)
        return ConsumerGroups(log, f"{self.path}/progress/{name}")
