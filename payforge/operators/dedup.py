"""De-duplication operators that stay correct and balanced under skew.

Keep-first and distinct are written as aggregations, so Spark combines rows
map-side before the shuffle: a key or a group of identical lines that holds a
large share of all rows shrinks to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, group: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per `group` value: the row with the smallest `order`, nulls in `group` forming one group.

    `order` must be unique within a group for the result to be deterministic.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_first")
    return df.groupBy(*group).agg(first).select(
        *group, *[F.col(f"_first.{c}").alias(c) for c in order], *[F.col(f"_first.{c}").alias(c) for c in payload]
    )


def distinct_with_first(df: DataFrame, group: list[str], order: str = "line_no") -> DataFrame:
    """Distinct rows over `group` (nulls equal) with the smallest `order` value and the number of copies."""
    return df.groupBy(*group).agg(F.min(order).alias(order), F.count(F.lit(1)).alias("copies"))


def repeated_keys(df: DataFrame, group: list[str], key: str) -> DataFrame:
    """Key values (null included) occurring more than once per `group`, with repeats = occurrences - 1."""
    return (
        df.groupBy(*group, key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(*group, key, (F.col("occurrences") - 1).alias("repeats"))
    )
