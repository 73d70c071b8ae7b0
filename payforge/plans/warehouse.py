"""Star schema builders: employee, agency, title and date dimensions and the pay-record fact.

Dimensions are insert-only: the first-arriving staged row per key wins (masters
before payroll files, then landing time, file and line) and stored rows never
change.  The fact holds one row per distinct pay-record content, keyed by a
content hash, with the first calendar day of its fiscal year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.functions import content_key, fiscal_year_of, sql_initcap, truncate
from payforge.operators.dedup import keep_first
from payforge.schemas import (
    BOROUGH_WIDTH,
    CALENDAR_DAYS,
    CALENDAR_START,
    DEFAULT_START_DATE,
    FACT_FEED,
    FISCAL_FIRST_MONTH,
    LEAVE_STATUS_WIDTH,
)

ARRIVAL = ["origin", "landed_at", "src_file", "line_no"]

FACT_COLUMNS = (
    "PayrollID",
    "PayrollNumber",
    "EmployeeID",
    "AgencyID",
    "TitleCode",
    "DateID",
    "FiscalYear",
    "BaseSalary",
    "RegularHours",
    "RegularGrossPaid",
    "OTHours",
    "TotalOTPaid",
    "TotalOtherPay",
    "WorkLocationBorough",
)


def first_arrival(staged: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """One row per non-null `key`: the first-arriving staged row."""
    return keep_first(staged.filter(F.col(key).isNotNull()), [key], ARRIVAL, payload).select(key, *payload)


def employee_rows(staged_employees: DataFrame) -> DataFrame:
    """Dimension rows for every staged employee key: names initcapped, status defaulted and cut."""
    first = first_arrival(staged_employees, "EmployeeID", ["FirstName", "LastName", "LeaveStatusasofJune30"])
    status = truncate(F.coalesce(F.col("LeaveStatusasofJune30"), F.lit("")), LEAVE_STATUS_WIDTH)
    return first.select(
        F.col("EmployeeID").cast("bigint").alias("EmployeeID"),
        sql_initcap("FirstName").alias("FirstName"),
        sql_initcap("LastName").alias("LastName"),
        status.alias("LeaveStatusasofJune30"),
    )


def stored_employees(prior_employees: DataFrame) -> DataFrame:
    """An employee dimension left by an earlier load, in dimension column names."""
    return prior_employees.select(
        F.col("employee_id").cast("bigint").alias("EmployeeID"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("leave_status").alias("LeaveStatusasofJune30"),
    )


def load_dim_employee(staged_employees: DataFrame, stored: DataFrame) -> DataFrame:
    """The employee dimension after an insert-only load: stored rows plus rows of unseen keys."""
    new = employee_rows(staged_employees).join(
        stored.select("EmployeeID").filter(F.col("EmployeeID").isNotNull()).distinct(), "EmployeeID", "left_anti"
    )
    return stored.unionByName(new)


def agency_rows(staged_agencies: DataFrame) -> DataFrame:
    """One row per agency key: name initcapped, missing start date defaulted."""
    first = first_arrival(staged_agencies, "AgencyID", ["AgencyName", "AgencyStartDate"])
    return first.select(
        F.col("AgencyID").cast("int").alias("AgencyID"),
        sql_initcap("AgencyName").alias("AgencyName"),
        F.coalesce(F.col("AgencyStartDate"), F.lit(DEFAULT_START_DATE).cast("date")).alias("AgencyStartDate"),
    )


def title_rows(staged_titles: DataFrame) -> DataFrame:
    """One row per title code: description as staged, null becoming empty text."""
    first = first_arrival(staged_titles, "TitleCode", ["TitleDescription"])
    return first.select(
        F.col("TitleCode").cast("int").alias("TitleCode"),
        F.coalesce(F.col("TitleDescription"), F.lit("")).alias("TitleDescription"),
    )


def build_dim_date(
    spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS, first_month: int = FISCAL_FIRST_MONTH
) -> DataFrame:
    """Calendar of `days` days from `start`, DateID from 1, with fiscal year and names."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select((F.col("id") + 1).cast("int").alias("DateID"), d.alias("Date"))
        .select(
            "DateID",
            "Date",
            F.year("Date").alias("Year"),
            F.month("Date").alias("Month"),
            F.dayofmonth("Date").alias("Day"),
            fiscal_year_of("Date", first_month).cast("int").alias("FiscalYear"),
            F.quarter("Date").alias("Quarter"),
            F.date_format("Date", "MMM").alias("MonthName"),
            F.date_format("Date", "EEEE").alias("DayOfWeek"),
        )
    )


def fiscal_year_starts(dim_date: DataFrame) -> DataFrame:
    """First DateID of each fiscal year in the calendar (one row per year)."""
    return dim_date.groupBy("FiscalYear").agg(F.min("DateID").alias("DateID"))


def with_fiscal_date(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Attach the DateID of the first day of each row's fiscal year; null when the calendar lacks it.

    The lookup has one row per calendar year, bounded by the calendar length,
    so it is broadcast and the fact rows do not move.
    """
    return facts.join(F.broadcast(fiscal_year_starts(dim_date)), "FiscalYear", "left")


def fact_rows(staged_facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows: payroll number present, district cut to its width, one row per distinct content."""
    cols = [F.col(c) for c in FACT_FEED if c != "WorkLocationBorough"]
    facts = (
        staged_facts.filter(F.col("PayrollNumber").isNotNull())
        .select(*cols, truncate("WorkLocationBorough", BOROUGH_WIDTH).alias("WorkLocationBorough"))
        .distinct()
    )
    facts = with_fiscal_date(facts, dim_date)
    return facts.select(content_key(*FACT_FEED).alias("PayrollID"), *FACT_COLUMNS[1:])


def fact_content(staged_facts: DataFrame) -> DataFrame:
    """Content key of every staged fact row (district cut as stored) with its number of copies."""
    cols = [F.col(c) for c in FACT_FEED if c != "WorkLocationBorough"]
    cut = staged_facts.select(*cols, truncate("WorkLocationBorough", BOROUGH_WIDTH).alias("WorkLocationBorough"))
    return cut.groupBy(content_key(*FACT_FEED).alias("PayrollID")).agg(F.count(F.lit(1)).alias("copies"))


def fact_layout(facts: DataFrame) -> DataFrame:
    """Order fact rows for a FiscalYear-partitioned write, sorted by agency and employee.

    Range partitioning on (FiscalYear, AgencyID, EmployeeID) splits a large
    year over several tasks while each task writes few year folders.  The
    number of ranges is left to the session (shuffle partitions), so adaptive
    execution can merge small ranges; the sort within each range already
    starts with the partition column, so the write adds no sort of its own.
    """
    return facts.repartitionByRange("FiscalYear", "AgencyID", "EmployeeID").sortWithinPartitions(
        "FiscalYear", "AgencyID", "EmployeeID"
    )


# Warehouse tables and their column types, for creating an empty warehouse.
WAREHOUSE_DDL = {
    "dim_employee": "EmployeeID bigint, FirstName string, LastName string, LeaveStatusasofJune30 string",
    "dim_agency": "AgencyID int, AgencyName string, AgencyStartDate date",
    "dim_title": "TitleCode int, TitleDescription string",
    "dim_date": "DateID int, Date date, Year int, Month int, Day int, FiscalYear int, Quarter int, MonthName string, DayOfWeek string",
    "fact_payroll": (
        "PayrollID string, PayrollNumber int, EmployeeID int, AgencyID int, TitleCode int, DateID int, FiscalYear int, "
        "BaseSalary decimal(10,2), RegularHours decimal(10,2), RegularGrossPaid decimal(10,2), OTHours decimal(10,2), "
        "TotalOTPaid decimal(10,2), TotalOtherPay decimal(10,2), WorkLocationBorough string"
    ),
    "payroll_aggregate_by_agency": (
        "AgencyID bigint, AgencyName string, FiscalYear int, TotalBaseSalary decimal(20,2), "
        "TotalRegularGrossPaid decimal(20,2), TotalOTHours decimal(20,2), TotalOTPaid decimal(20,2), "
        "TotalOtherPay decimal(20,2), TotalSupplementalPay decimal(20,2), TotalEmployees bigint"
    ),
    "overtime_by_employee_and_agency": (
        "EmployeeID int, AgencyID int, TitleCode int, TotalOTHours decimal(20,2), TotalOTPaid decimal(20,2)"
    ),
}
