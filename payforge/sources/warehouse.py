"""Warehouse tables stored as Parquet folders under one root.

Append, replace, insert-only and upsert writes for staging, dimension, fact and
mart tables.  Parquet has no MERGE, so a replace or upsert writes the whole new
content to a folder of its own, `<table>@<version>`, and marks it complete as the
last step.  Readers take the last complete version, so a write that fails midway
leaves the table as it was, and DataFrames over an earlier version stay readable.
This assumes a single writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payforge.operators.joins import materialize, null_safe_condition


#: Marks a version as complete; Parquet readers skip names that begin with an underscore.
COMPLETE = "_complete"


def default_root(spark: SparkSession, name: str = "payforge") -> str:
    """A fresh folder for one run under the session's warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/{name}/run-{uuid.uuid4().hex[:12]}"


class DuplicateKeyError(ValueError):
    """A merge source holds the same key more than once."""


class Warehouse:
    """Path-based Parquet tables: `<root>/<table>`, and `<root>/<table>@<version>` once replaced."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        # A fresh run folder holds only the tables this object writes, so their
        # existence is known without probing storage.
        self.fresh = root is None
        self.root = (root or default_root(spark)).rstrip("/")
        self.written: set[str] = set()
        # An empty partitioned table has no file to carry its schema.
        self.schemas: dict[str, T.StructType] = {}

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _storage(self):
        return self._hadoop_path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self, table: str) -> int:
        """Number of the last complete version; 0 for a table that was never replaced."""
        marks = self._storage().globStatus(self._hadoop_path(f"{self.root}/{table}@*/{COMPLETE}"))
        return max((int(m.getPath().getParent().getName().rsplit("@", 1)[1]) for m in marks or ()), default=0)

    def path(self, table: str, version: int | None = None) -> str:
        version = self.version(table) if version is None else version
        return f"{self.root}/{table}@{version}" if version else f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        if table in self.written:
            return True
        if self.fresh:
            return False
        folder, storage = self._hadoop_path(self.path(table)), self._storage()
        return storage.exists(folder) and any(f.getPath().getName()[0] not in "_." for f in storage.listStatus(folder))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The table's last complete version, or an earlier one."""
        reader = self.spark.read.schema(self.schemas[table]) if table in self.schemas else self.spark.read
        return reader.parquet(self.path(table, version))

    def _write(self, df: DataFrame, table: str, path: str, mode: str, partition_by: list[str] | None) -> int:
        obs = Observation()
        w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
            self.schemas[table] = df.schema
        w.parquet(path)
        self.written.add(table)
        return int(obs.get["rows"])

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
        """Append rows, creating the table when absent; returns the number of rows written.

        Rows already stored never change.  The count is observed while the rows
        are written, so it costs no second pass.
        """
        return self._write(df, table, self.path(table), "append", partition_by)

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Replace the table's whole content with `df` (which may read the same table)."""
        path = self.path(table, self.version(table) + 1)
        # A folder without a mark is left from a write that failed.
        self._write(df, table, path, "overwrite", partition_by)
        self._storage().createNewFile(self._hadoop_path(f"{path}/{COMPLETE}"))

    def insert_new(self, df: DataFrame, table: str, keys: list[str], partition_by: list[str] | None = None) -> int:
        """Insert-only load: append the rows of `df` whose key is not stored yet.

        Builds the table on the first run.  A null key never matches a stored
        key, so it is inserted.  Returns the number of rows appended.  The
        stored files are listed when the plan is made, so the rows appended by
        this write are not read back by it.
        """
        if self.exists(table):
            stored = self.read(table).select(*keys).distinct()
            df = df.join(stored, on=keys, how="left_anti")
        return self.append(df, table, partition_by)

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: list[str],
        partition_by: list[str] | None = None,
        *,
        verify_keys: bool = True,
    ) -> None:
        """Merge `df` into the table on `keys`, matching null-safely column by column.

        Matched rows are replaced whole, new keys inserted, other stored rows
        kept.  A source with a repeated key is rejected; `verify_keys=False`
        skips that check (one aggregation of the source) for sources grouped
        on exactly these keys.
        """
        exists = self.exists(table)
        if verify_keys or exists:
            df = materialize(df)  # computed once for the check, the join and the write
        if verify_keys and df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count():
            raise DuplicateKeyError(f"merge source for {table} repeats a key of {keys}")
        if exists:
            stored = self.read(table)
            src_keys = df.select(*keys)
            kept = stored.join(src_keys, null_safe_condition(stored, src_keys, keys), "left_anti")
            df = kept.unionByName(df, allowMissingColumns=True).select(*stored.columns)
        self.replace(df, table, partition_by)


def create_tables(wh: Warehouse, schemas: dict[str, str], partitioned: tuple[str, ...] = ()) -> list[str]:
    """Create empty tables with the given DDL schemas where they do not exist yet; returns those created.

    An empty partitioned Parquet table has no data file to carry its schema, so
    tables named in `partitioned` are left to be created by their first load.
    """
    created = []
    for table, ddl in schemas.items():
        if table in partitioned or wh.exists(table):
            continue
        wh.spark.createDataFrame([], ddl).write.mode("append").parquet(wh.path(table))
        wh.written.add(table)
        created.append(table)
    return created
