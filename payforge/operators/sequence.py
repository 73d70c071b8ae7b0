"""Gap-free numbering of rows within a group, in a given order, without one task per group.

A window over a whole group would put a very large group (a file holding a
third of all rows) into one task.  Instead rows are cut into fixed-size blocks
of the order value; each block is numbered by its own window, and the block's
offset is the running count of the earlier blocks of its group, computed on
the small table of block sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, order: str, name: str = "seq", block: int = 1 << 20) -> DataFrame:
    """Add `name`: 1, 2, 3 ... within each `group` value in ascending integer `order` (unique per group)."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)).cast("long"))
    sizes = blocked.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_block", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group, "_block").orderBy(order)
    numbered = blocked.withColumn("_local", F.row_number().over(local))
    return numbered.join(offsets, [group, "_block"]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name)
    )
