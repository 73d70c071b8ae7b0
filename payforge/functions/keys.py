"""Surrogate keys for fact rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _content(*cols: str) -> Column:
    """Text that is equal for two rows exactly when every value is equal (null equal to null).

    Each value is written as 'n' when null and as 'v<length>:<text>' otherwise,
    joined with a separator.
    """
    parts = []
    for c in cols:
        text = F.col(c).cast("string")
        # Null text makes the whole concat null; without a condition around it, Spark writes each value as text only once.
        parts.append(F.coalesce(F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text), F.lit("n")))
    return F.concat_ws("|", *parts)


def content_key(*cols: str) -> Column:
    """32-character lower-case hex md5 of the given columns' values.

    The key depends on content only, not on run, time or partitioning.
    """
    return F.md5(_content(*cols))


def content_digest(*cols: str) -> Column:
    """SHA-256 of the given columns' values as 32 bytes, which stand for a wide row when rows are compared."""
    return F.unhex(F.sha2(_content(*cols), 256))
