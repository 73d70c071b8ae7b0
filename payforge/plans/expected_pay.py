"""A model of regular gross pay, so that auditors can look at records that differ most from what is usual.

A random forest learns from the records of four in five employees.  The others
are held out, which tells how far off its expectations are for people it has
never seen.
"""

from __future__ import annotations

from pyspark.ml.feature import TargetEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.operators.joins import materialize
from payforge.schemas import CANONICAL_COLUMNS

#: Every n-th employee number is held out.
HELD_OUT = 5
HOURS_OF_DAY = 8

#: What the base rate comes to for the hours worked, in pay a year for yearly rates.
_BY_RATE = f"""CASE WHEN PayBasis LIKE '%HOUR%' THEN BaseSalary * RegularHours
    WHEN PayBasis LIKE '%DAY%' THEN BaseSalary * RegularHours / {HOURS_OF_DAY} ELSE BaseSalary END"""
NUMBERS = {
    "by_rate": _BY_RATE,
    "rate": "BaseSalary",
    "hours": "RegularHours",
    "overtime_hours": "OTHours",
    "overtime_paid": "TotalOTPaid",
    "other_paid": "TotalOtherPay",
    "year": "FiscalYear",
    "service": "FiscalYear - year(AgencyStartDate)",
    "hourly": "int(PayBasis LIKE '%HOUR%')",
    "daily": "int(PayBasis LIKE '%DAY%')",
    "active": "int(LeaveStatusasofJune30 = 'ACTIVE')",
}
#: Codes stand for the mean pay that goes with them; codes never learned, and missing ones, for the mean of all.
CODES = {"title": "TitleCode", "agency": "AgencyID"}


def expected_pay(records: DataFrame, trees: int = 20, depth: int = 8, share: float = 0.5, seed: int = 1) -> DataFrame:
    """Expected regular gross pay of each record with an employee and a pay, and the gap to what was paid.

    Expectations rest on rates, hours, title, agency, year and service, never on
    the pay itself, the employee or the name.  Missing numbers count as -1.
    Re-sent records count once.  Pay is learned as a logarithm, so a few huge
    amounts do not bend the expectations of others.  Each tree sees a `share` of
    the learning records.
    """
    rows = records.select(*CANONICAL_COLUMNS).distinct().filter("EmployeeID IS NOT NULL AND RegularGrossPaid IS NOT NULL")
    known = materialize(rows.select(
        "EmployeeID", "AgencyID", "TitleCode", "FiscalYear", "RegularGrossPaid",
        (F.col("EmployeeID") % HELD_OUT == 0).alias("held_out"),
        F.log1p(F.col("RegularGrossPaid").cast("double")).alias("label"),
        *[F.coalesce(F.expr(e).cast("double"), F.lit(-1.0)).alias(name) for name, e in NUMBERS.items()],
        *[F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).alias(name) for name, c in CODES.items()],
    ))
    learned = known.filter("NOT held_out")
    if learned.isEmpty():
        made = known.withColumn("prediction", F.lit(0.0))
    else:
        levels = [f"{c}_pay" for c in CODES]
        encoder = TargetEncoder(inputCols=list(CODES), outputCols=levels, labelCol="label", targetType="continuous", handleInvalid="keep", smoothing=20.0)
        # Adding 0 makes plain numbers of the encoded columns, which are else marked as categories.
        encoded = encoder.fit(learned).transform(known).withColumns({c: F.col(c) + 0.0 for c in levels})
        known = VectorAssembler(inputCols=[*NUMBERS, *levels], outputCol="features").transform(encoded)
        forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, maxBins=128, subsamplingRate=share, featureSubsetStrategy="0.7", seed=seed)
        made = forest.fit(known.filter("NOT held_out")).transform(known)
    pay = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return made.select(
        "EmployeeID", "AgencyID", "TitleCode", "FiscalYear", "RegularGrossPaid", "held_out", pay.alias("expected_pay"),
        (F.col("RegularGrossPaid").cast("double") - pay).alias("gap"),
    )
