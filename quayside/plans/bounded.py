"""Transfer metadata between Python and Spark, with size limits on collects and broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.errors import TooMuchMetadata

MAX_METADATA_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def collect_metadata(
    df: DataFrame, label: str, at_most: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect a metadata DataFrame, raising rather than truncating above ``at_most`` rows."""
    rows = df.take(at_most + 1)
    if len(rows) > at_most:
        raise TooMuchMetadata(f"more than {at_most} {label}")
    return rows


def create_metadata_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str,
    *,
    for_lookup: bool = False,
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so reading it needs no Spark task.

    With ``for_lookup``, add a broadcast hint if the measured size is within the broadcast limit.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    df = spark.createDataFrame(arrow_table, spark_schema)
    return (
        F.broadcast(df)
        if for_lookup and arrow_table.nbytes <= MAX_BROADCAST_BYTES
        else df
    )
