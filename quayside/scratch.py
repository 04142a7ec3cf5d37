"""Intermediate results kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import InvalidConfiguration
from quayside.files import ManagedFolder
from quayside.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise InvalidConfiguration(
                f"set {SHARED_FOLDER_SETTING} to a shared folder"
            )
        folder = tempfile.mkdtemp(prefix="quayside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(spark, get_shared_folder(spark), f"quayside-{label}")


def materialize_snapshot(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that later changes to its source tables don't affect it."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet and yield the copy for the duration of a ``with`` block.

    If the block fails, the staged data is kept, since it may be the only remaining copy.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "staged")
    try:
        frame.write.mode("append").parquet(folder.path)
    except Exception:
        folder.remove()
        raise
    try:
        yield spark.read.schema(frame.schema).parquet(folder.path)
    except Exception as exc:
        exc.add_note(f"the rows to be written are kept in {folder.path}")
        raise
    folder.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across several actions. Lineage is kept, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
