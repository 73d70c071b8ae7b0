"""Marts and the overtime report.

The agency mart totals pay per agency and fiscal year over distinct staged pay
records, with the agency name of the first-arriving staged agency row.  Totals
are aggregated before the join (one agency row per key makes the two orders
equal), so only one row per agency and year meets the agency table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.functions import percentage
from payforge.plans.warehouse import first_arrival
from payforge.schemas import FACT_FEED

MART_COLUMNS = (
    "AgencyID",
    "AgencyName",
    "FiscalYear",
    "TotalBaseSalary",
    "TotalRegularGrossPaid",
    "TotalOTHours",
    "TotalOTPaid",
    "TotalOtherPay",
    "TotalSupplementalPay",
    "TotalEmployees",
)


def _total(c: str) -> F.Column:
    return F.sum(c).cast("decimal(20,2)")


def payroll_by_agency(staged_facts: DataFrame, staged_agencies: DataFrame) -> DataFrame:
    """Totals, supplemental pay and headcount per agency and fiscal year (null year a group)."""
    facts = staged_facts.select(*FACT_FEED).distinct().filter(F.col("AgencyID").isNotNull())
    both = F.col("TotalOTPaid").isNotNull() & F.col("TotalOtherPay").isNotNull()
    totals = facts.groupBy("AgencyID", "FiscalYear").agg(
        _total("BaseSalary").alias("TotalBaseSalary"),
        _total("RegularGrossPaid").alias("TotalRegularGrossPaid"),
        _total("OTHours").alias("TotalOTHours"),
        _total("TotalOTPaid").alias("TotalOTPaid"),
        _total("TotalOtherPay").alias("TotalOtherPay"),
        F.sum(F.when(both, F.col("TotalOTPaid") + F.col("TotalOtherPay"))).cast("decimal(20,2)").alias("TotalSupplementalPay"),
        F.count_distinct("EmployeeID").cast("bigint").alias("TotalEmployees"),
    )
    agencies = first_arrival(staged_agencies, "AgencyID", ["AgencyName"])
    return totals.join(agencies, "AgencyID").select(
        F.col("AgencyID").cast("int").alias("AgencyID"), "AgencyName", F.col("FiscalYear").cast("int").alias("FiscalYear"), *MART_COLUMNS[3:]
    )


def overtime_by_employee(facts: DataFrame) -> DataFrame:
    """Overtime hours and pay per employee, agency and title (null values form their own groups)."""
    return facts.groupBy("EmployeeID", "AgencyID", "TitleCode").agg(
        _total("OTHours").alias("TotalOTHours"), _total("TotalOTPaid").alias("TotalOTPaid")
    )


def filter_fiscal_year(mart: DataFrame, year: int) -> DataFrame:
    """Mart rows of one fiscal year; null years never match."""
    return mart.filter(F.col("FiscalYear") == F.lit(year))


def overtime_share(mart: DataFrame, year: int) -> DataFrame:
    """Agencies of one fiscal year ranked by overtime paid as a percentage of regular gross pay."""
    rows = filter_fiscal_year(mart, year)
    pct = percentage("TotalOTPaid", "TotalRegularGrossPaid")
    return rows.select(
        "AgencyID",
        "AgencyName",
        "FiscalYear",
        "TotalBaseSalary",
        "TotalRegularGrossPaid",
        "TotalOTPaid",
        "TotalSupplementalPay",
        pct.alias("OvertimePercentage"),
    ).orderBy(F.col("OvertimePercentage").desc_nulls_last(), F.col("AgencyID").asc())
