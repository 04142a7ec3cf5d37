"""Partitioned warehouse tables and message streams for PySpark."""

from quayside.catalog.description import (
    BY_NAME,
    ColumnDescription,
    TableDescription,
    by_list,
    by_range,
    columns_of,
)
from quayside.catalog.info import TableInfo
from quayside.catalog.partitions import (
    PRIMARY,
    SUB,
    Partition,
    default_partition,
    list_partition,
    named_partition,
    range_partition,
)
from quayside.catalog.table import Table
from quayside.catalog.warehouse import Warehouse
from quayside.errors import QuaysideError
from quayside.operators.statistics import row_count, table_size
from quayside.sources.addresses import (
    load_frame,
    load_lines,
    load_records,
    load_rows,
    store_frame,
    store_records,
    store_rows,
)
from quayside.sources.frames import append_once, read_frame, read_range, save_frame
from quayside.sources.names import declare_names
from quayside.sources.records import read_records, record_table, save_records
from quayside.sources.rows import read_rows, row_table, save_rows
from quayside.streaming.config import AttributeReceiver, BatchedReceiver, Sender, Topics
from quayside.streaming.jobs import FolderDelivery, StreamJob
from quayside.streaming.logs import MessageLog, Topic
from quayside.streaming.receiving import ConsumerGroups, Subscription
from quayside.streaming.rejects import reject_table
from quayside.streaming.sending import Publisher

__all__ = [
    "BY_NAME",
    "PRIMARY",
    "SUB",
    "AttributeReceiver",
    "BatchedReceiver",
    "ColumnDescription",
    "ConsumerGroups",
    "FolderDelivery",
    "MessageLog",
    "Partition",
    "Publisher",
    "QuaysideError",
    "Sender",
    "StreamJob",
    "Subscription",
    "Table",
    "TableDescription",
    "TableInfo",
    "Topic",
    "Topics",
    "Warehouse",
    "append_once",
    "by_list",
    "by_range",
    "columns_of",
    "declare_names",
    "default_partition",
    "list_partition",
    "load_frame",
    "load_lines",
    "load_records",
    "load_rows",
    "named_partition",
    "range_partition",
    "read_frame",
    "read_range",
    "read_records",
    "read_rows",
    "record_table",
    "reject_table",
    "row_count",
    "row_table",
    "save_frame",
    "save_records",
    "save_rows",
    "store_frame",
    "store_records",
    "store_rows",
    "table_size",
]
