"""File system operations that Spark's readers and writers don't provide.

These use the session's Hadoop FileSystem API, so they support any path Spark can read.
"""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    """Return Hadoop's Path class and configuration.

    Cached because the lookup costs more than most file operations.
    """
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _is_hidden(name: str) -> bool:
    """Return whether the name is a marker, checksum or temporary output, which Spark also skips."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in file listings."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, folder = _resolve(spark, path)
    if not file_system.mkdirs(folder):
        raise OSError(f"can't create {path}")


def matching(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern."""
    file_system, folder = _resolve(spark, path)
    entries = file_system.globStatus(folder.suffix(f"/{pattern}"))
    return [entry.getPath().toString() for entry in entries or ()]


def any_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first data file found at or under a path, or None. Avoids a full listing."""
    file_system, folder = _resolve(spark, path)
    if not file_system.exists(folder):
        return None
    entries = file_system.listStatusIterator(folder)
    while entries.hasNext():
        entry = entries.next()
        child = entry.getPath().toString()
        if _is_hidden(child.rpartition("/")[2]):
            continue
        if data_file := (child if entry.isFile() else any_data_file(spark, child)):
            return data_file
    return None


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file."""
    file_system, file = _resolve(spark, path)
    with closing(file_system.open(file)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, file = _resolve(spark, path)
    with closing(file_system.open(file)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    file_system, file = _resolve(spark, path)
    _, temp_file = _resolve(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_file, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_file, file):
        raise OSError(f"can't create {path}")


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Try to atomically claim a path and store ``text`` there, returning True on success.

    Exactly one caller succeeds across all processes. This uses a directory rename, which never
    replaces a non-empty directory, whereas a file rename may overwrite its target.
    """
    token = uuid.uuid4().hex
    file_system, target = _resolve(spark, path)
    with closing(file_system.create(target.suffix(f".{token}/claim"), False)) as stream:
        stream.write(f"{token} {text}".encode())
    file_system.rename(target.suffix(f".{token}"), target)
    return read_text(spark, f"{path}/claim").startswith(token)


def read_claim(spark: SparkSession, path: str) -> str:
    return read_text(spark, f"{path}/claim").partition(" ")[2]


class ManagedFolder:
    """A new, uniquely named directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def remove(self) -> None:
        file_system, folder = _resolve(self._spark, self.path)
        file_system.delete(folder, True)
