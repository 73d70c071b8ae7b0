"""Landed raw tables: payroll lines, file list, master lines and prior warehouse state.

Each table is a Parquet dataset named after the table inside one folder.  Only
the columns a job selects are read: Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "pay_records",
    "pay_files",
    "employee_master",
    "agency_master",
    "title_master",
    "prior_employees",
    "prior_agency_totals",
)


class Landed:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def pay_records(self) -> DataFrame:
        return self.table("pay_records")

    @property
    def pay_files(self) -> DataFrame:
        return self.table("pay_files")

    @property
    def employee_master(self) -> DataFrame:
        return self.table("employee_master")

    @property
    def agency_master(self) -> DataFrame:
        return self.table("agency_master")

    @property
    def title_master(self) -> DataFrame:
        return self.table("title_master")

    @property
    def prior_employees(self) -> DataFrame:
        return self.table("prior_employees")

    @property
    def prior_agency_totals(self) -> DataFrame:
        return self.table("prior_agency_totals")

    def master(self, kind: str) -> DataFrame:
        return self.table(kind)


class LandedTables(Landed):
    """Landed tables that are DataFrames already, such as those read from CSV files."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        return self.tables[name]
