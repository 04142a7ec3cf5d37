"""Helpers for building Arrow UDFs that process text in chunks of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch has several off-heap copies and can reach 64 MB by default. DataFrames are evaluated
    lazily, so the setting must remain on the session. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        # A batch includes the text that crosses the limit, so leave headroom to fit in one chunk.
        spark.conf.set(BATCH_BYTES_KEY, CHUNK_BYTES * 7 // 8)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``CHUNK_BYTES``, replacing nulls with empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = (np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1).tolist()
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end].fill_null("")
        # Allocators retain freed memory, and executors keep idle workers alive between jobs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def make_chunk_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``func`` on each chunk to compute one result per text.

    ``func`` is broadcast along with any model it references, so the model must have a bounded size.
    Each Python worker deserialises it once, and anything it caches persists across tasks.
    """
    limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(func)})
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        payload = broadcast.value
        if "work" not in payload:
            payload["work"] = pickle.loads(payload["packed"])
        results = map(payload["work"], iter_chunks(texts))
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    udf = F.arrow_udf(process_batch, spark_type)
    return lambda text: udf(text.cast("string"))


def make_text_udf(
    spark: SparkSession, func: Callable[[str], object], result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF like ``make_chunk_udf``, but call ``func`` on one text at a time."""
    return make_chunk_udf(
        spark, lambda chunk: [*map(func, chunk.to_pylist())], result_type
    )
