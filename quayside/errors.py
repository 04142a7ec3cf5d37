"""Library exceptions and helpers for raising them from inside a Spark task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F


class QuaysideError(Exception):
    """Base class for all Quayside exceptions."""


class InvalidConfiguration(QuaysideError):
    """A receiver, sender, job or session setting is missing or invalid."""


class InvalidDescription(QuaysideError):
    """A table definition is invalid; ``reason`` is a short, stable error code."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


class InvalidPartition(QuaysideError):
    """A partition doesn't match the table's partition levels."""


class TableExists(QuaysideError):
    """The table to create already exists."""


class TableNotFound(QuaysideError):
    """The specified table doesn't exist."""


class PartitionExists(QuaysideError):
    """A partition with this name is already declared at the given level."""


class PartitionNotFound(QuaysideError):
    """No partition with this name is declared at the given level."""


class SchemaMismatch(QuaysideError):
    """A DataFrame's columns don't match the target schema."""


class TooMuchMetadata(QuaysideError):
    """A metadata list, such as partition names or settings, exceeds its size limit."""


class CopyMismatch(QuaysideError):
    """Copied data doesn't match its source."""


class TopicUnavailable(QuaysideError):
    """A topic's underlying storage is unreachable."""


class RowsRefused(QuaysideError):
    """A write encountered invalid rows and was aborted without changing any data."""


class UnroutableRows(RowsRefused):
    """Rows don't match any declared partition."""


class UnsavableFields(RowsRefused):
    """Field arrays are null, contain a null, or wouldn't round-trip unchanged."""


class MissingKey(RowsRefused):
    """Rows have a null in their merge key, so later merges could never match them."""


class SendRefused(RowsRefused):
    """The target topic rejected a message."""


_RAISED_IN_TASK = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (\w+): (.*?) SQLSTATE", re.DOTALL
)


def raise_row_error(error_class: type[RowsRefused], detail: str | Column) -> Column:
    """Return an expression that fails the job on the first row it is evaluated for.

    Validating rows during the write avoids a separate pass over the data.
    """
    return F.raise_error(F.concat_ws(": ", F.lit(error_class.__name__), F.lit(detail)))


@contextmanager
def raising_refusals() -> Iterator[None]:
    """Re-raise a job failure caused by :func:`raise_row_error` as the matching library error."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        match = _RAISED_IN_TASK.search(str(exc))
        error_classes = {cls.__name__: cls for cls in RowsRefused.__subclasses__()}
        if match and match[1] in error_classes:
            raise error_classes[match[1]](match[2]) from exc
        raise
