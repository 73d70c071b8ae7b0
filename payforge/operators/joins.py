"""Join helpers: size-checked broadcast, materialized small sides, anti joins.

A side is broadcast only after it has been materialized and counted, and only
when its row count is within a bound; larger sides take a shuffle join, where
adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payforge.schemas import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster configured (spark.checkpoint.dir or one set on
    the context); only when none is set does it fall back to a folder under the
    session's warehouse directory, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads the written files instead
    of recomputing the input.  Unlike an eager RDD checkpoint, which runs the
    plan once to count and again to save unless it is cached, this is one job.
    """
    return materialize_counted(df)[0]


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """`materialize`, also returning the row count, observed while the rows are written."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/payforge-{uuid.uuid4().hex}"
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(obs.get["rows"])


def run_together(spark: SparkSession, tasks: list[Callable[[], object]]) -> list:
    """Run independent Spark jobs side by side and return their results in order; the first error is raised."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [f.result() for f in [pool.submit(inherit(task)) for task in tasks]]


def anti_not_exists(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows with no target row equal on `keys` (NOT EXISTS); a null source key always passes."""
    t = target.select(*keys).distinct()
    return source.join(t, on=keys, how="left_anti")


def anti_not_in(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose `key` is NOT IN the target's keys, with SQL null semantics.

    One null target key rejects every row; a null source key passes only an
    empty target.  The two facts about the target are read as scalars, so the
    row work stays a hash anti join instead of a nested-loop join.
    """
    stats = target.agg(F.count_if(F.col(key).isNull()).alias("nulls"), F.count(F.lit(1)).alias("n")).first()
    if stats["nulls"] > 0:
        return source.limit(0)
    if stats["n"] == 0:
        return source
    kept = source.filter(F.col(key).isNotNull())
    return kept.join(target.select(key).filter(F.col(key).isNotNull()).distinct(), on=key, how="left_anti")


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def row_bytes(schema: T.StructType) -> int:
    """A rough in-memory width of one row, for bounding what is broadcast."""
    size = 0
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            size += 40
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            size += 200
        elif isinstance(t, T.DecimalType):
            size += 16
        else:
            size += 8
    return size


class SmallTable:
    """A materialized derived table with a proven row count.

    `side()` returns the table (or a filter or projection of it, which is no
    larger) marked for broadcast when its row count and estimated size are
    within the bounds; otherwise it is joined by shuffle.
    """

    def __init__(self, df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES):
        self.df, self.rows = materialize_counted(df)
        self.small = self.rows <= max_rows and self.rows * row_bytes(self.df.schema) <= max_bytes

    def side(self, view: DataFrame | None = None) -> DataFrame:
        d = self.df if view is None else view
        return F.broadcast(d) if self.small else d
