"""Naming rules for catalog objects, SQL identifiers and paths."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.parsing import is_full_match

_CATALOG_NAME = re.compile(r"[a-z][a-z0-9_]{0,63}")
_PLAIN_FOLDER_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,127}")
_NON_ALPHANUMERIC = re.compile(r"[^A-Za-z0-9]+")
_STUB_LENGTH, _DIGEST_LENGTH = 40, 20


def is_catalog_name(name: object) -> bool:
    """Return whether every catalog preserves this database, table or column name unchanged."""
    return isinstance(name, str) and _CATALOG_NAME.fullmatch(name) is not None


def digest(name: str) -> str:
    """Return a short, stable hash (truncated SHA-256) of a name of any length."""
    return hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]


def folder_name(name: str) -> str:
    """Return a safe folder name for a partition, topic or group name.

    Safe names are returned unchanged. Any other (empty, too long, non-ASCII, containing ``/`` or
    ``=``) becomes a readable slug plus a digest, so a folder name never needs escaping in a path or
    in SQL. The leading underscore prevents collisions between sanitised and unchanged names.
    """
    if _PLAIN_FOLDER_NAME.fullmatch(name):
        return name
    return f"_{_NON_ALPHANUMERIC.sub('_', name)[:_STUB_LENGTH]}_{digest(name)}"


def folder_name_expr(name: Column) -> Column:
    """Return the column expression equivalent of :func:`folder_name`."""
    slug = F.substring(
        F.regexp_replace(name, _NON_ALPHANUMERIC.pattern, "_"), 1, _STUB_LENGTH
    )
    sanitised = F.concat_ws(
        "_", F.lit(""), slug, F.substring(F.sha2(name, 256), 1, _DIGEST_LENGTH)
    )
    return F.when(
        ~is_full_match(name, _PLAIN_FOLDER_NAME.pattern), sanitised
    ).otherwise(name)


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier, joining multiple parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
