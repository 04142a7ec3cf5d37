"""Extract attributes from message bus records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attributes stored in dedicated columns: the stream ID and the interface name.
TID, INAME = "tid", "iname"


def attribute(key: str | None) -> Column:
    """Return the value of a message attribute, or null if it is missing.

    Attributes other than ``tid`` and ``iname`` are stored in ``attrs`` as ``&``-separated
    ``key=value`` pairs. The first matching pair is used; its value may be empty or contain ``=``.
    """
    if key in (TID, INAME):
        return F.col(key)
    if key is None or "&" in key:
        return F.lit(None).cast("string")
    start = F.instr(F.concat(F.lit("&"), F.col("attrs")), f"&{key}=")
    return F.when(
        start > 0, F.substring_index(F.substr("attrs", start + len(f"{key}=")), "&", 1)
    )
