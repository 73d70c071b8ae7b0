"""Workforce reports: years of service, staff movements, and the mart behind drill-down dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.operators.joins import materialize
from payforge.schemas import CANONICAL_COLUMNS

CUBE_DIMENSIONS = ("FiscalYear", "AgencyID", "WorkLocationBorough", "TitleCode")
PAY = {"regular_gross": "RegularGrossPaid", "overtime": "TotalOTPaid", "other_pay": "TotalOtherPay"}


def _sums(columns: dict[str, str]) -> list:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(name) for name, c in columns.items()]


def employee_tenure_bands(records: DataFrame, width: int = 5) -> DataFrame:
    """Headcount and pay per agency, fiscal year and band of completed years of service on June 30.

    An employee's service in an agency and year counts from the earliest start
    date among their records there, so each is in one band.  Records without an
    employee use their own date.  The band is null when the start or the year is
    missing or the start is later.  Re-sent records count once.
    """
    rows = records.select(*CANONICAL_COLUMNS).distinct()
    own = F.when(F.col("EmployeeID").isNull(), F.col("AgencyStartDate")).alias("own_start")
    people = rows.groupBy("AgencyID", "FiscalYear", "EmployeeID", own).agg(F.min("AgencyStartDate").alias("start"), *_sums(PAY))
    after_june = (F.month("start") > 6).cast("int")
    years = F.col("FiscalYear") - F.year("start") - after_june
    banded = people.withColumn("band_start", F.when(years >= 0, years - years % width).cast("int"))
    sums = banded.groupBy("AgencyID", "FiscalYear", "band_start").agg(F.count("EmployeeID").alias("employees"), *_sums({c: c for c in PAY}))
    return sums.withColumn("total_pay", sum((F.col(c) for c in PAY), F.lit(0)).cast("decimal(20,2)"))


def payroll_cube(facts: DataFrame) -> DataFrame:
    """Records, exact headcount and pay for every combination of values of every set of dimensions.

    `level` names the set, and dimensions outside it are null.  Pay is summed per
    combination of all four before it is added up for the other sets.  Only
    distinct employees per combination, without their pay, are counted again for
    each set.
    """
    dims = list(CUBE_DIMENSIONS)
    finest = facts.groupBy(*dims).agg(F.count(F.lit(1)).alias("records"), *_sums(PAY))
    people = facts.filter(F.col("EmployeeID").isNotNull()).select(*dims, "EmployeeID").distinct()
    totals = finest.cube(*dims).agg(
        F.grouping_id().alias("set"), F.sum("records").alias("records"), F.lit(0).cast("long").alias("employees"), *_sums({c: c for c in PAY})
    )
    heads = people.cube(*dims).agg(F.grouping_id().alias("set"), F.count_distinct("EmployeeID").alias("employees"))
    both = totals.unionByName(heads, allowMissingColumns=True)
    # Bits of `set`, the first dimension highest, are on for dimensions that are left out.
    names = {sum(8 >> dims.index(d) for d in dims if d not in kept): ",".join(kept) for n in range(5) for kept in combinations(dims, n)}
    level = F.element_at(F.array(*[F.lit(names[i]) for i in range(16)]), (F.col("set") + 1).cast("int"))
    summed = both.groupBy("set", *dims).agg(F.sum("records").alias("records"), F.sum("employees").alias("employees"), *_sums({c: c for c in PAY}))
    # Without facts, Spark still makes a row for the grand total.
    return summed.filter("records > 0").select(level.alias("level"), *dims, "records", "employees", *PAY)


def agency_workforce_flow(facts: DataFrame) -> DataFrame:
    """Per agency and fiscal year, how many employees stayed, came or went, by who paid them a year before and after.

    One shuffle brings the distinct agencies and years of an employee together;
    they are as many as an employee has, and not as their records.
    """
    paid = facts.filter("EmployeeID IS NOT NULL AND AgencyID IS NOT NULL AND FiscalYear IS NOT NULL")
    people = paid.groupBy("EmployeeID").agg(F.collect_set(F.struct("FiscalYear", "AgencyID")).alias("jobs"))
    agencies_in = "transform(filter(jobs, j -> j.FiscalYear = y), j -> j.AgencyID)"
    years = people.select(F.expr(f"map_from_entries(transform(array_distinct(jobs.FiscalYear), y -> struct(y, {agencies_in})))").alias("years"))
    jobs = years.select("years", F.explode("years").alias("FiscalYear", "agencies")).select(
        "FiscalYear", F.explode("agencies").alias("AgencyID"),
        F.try_element_at("years", F.col("FiscalYear") - 1).alias("before"), F.try_element_at("years", F.col("FiscalYear") + 1).alias("after"),
    )
    same_before, same_after = F.array_contains("before", F.col("AgencyID")), F.array_contains("after", F.col("AgencyID"))
    flow = materialize(jobs.groupBy("AgencyID", "FiscalYear").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(same_before).alias("stayed"), F.count_if(~same_before).alias("transferred_in"), F.count_if(F.col("before").isNull()).alias("joined"),
        F.count_if(~same_after).alias("transferred_out"), F.count_if(F.col("after").isNull()).alias("left_payroll"),
    ))
    known = F.broadcast(flow.agg(F.collect_set("FiscalYear").alias("known")))  # one row with at most as many years as are valid
    had, has = F.array_contains("known", F.col("FiscalYear") - 1), F.array_contains("known", F.col("FiscalYear") + 1)
    return flow.join(known).select(
        "AgencyID", "FiscalYear", "employees",
        *[F.when(had, F.col(c)).alias(c) for c in ("stayed", "transferred_in", "joined")],
        *[F.when(has, F.col(c)).alias(c) for c in ("transferred_out", "left_payroll")],
    )
