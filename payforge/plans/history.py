"""History and lineage: employees by year, the agency mart after every load, and what became of each payroll line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payforge.functions import content_key, truncate
from payforge.functions.sql_text import quote
from payforge.operators.cleaning import CleanedPayroll, cleaned_value, line_rules
from payforge.operators.joins import materialize
from payforge.plans.marts import MART_COLUMNS
from payforge.plans.warehouse import ARRIVAL
from payforge.schemas import BOROUGH_WIDTH, CANONICAL_COLUMNS, COLUMN_TYPES, FACT_FEED

EMPLOYEE_STATE = ("FirstName", "LastName", "AgencyID", "TitleCode", "LeaveStatusasofJune30")
#: Totals of the agency mart, each with what it adds up per pay record.
MART_SUMS = {
    "TotalBaseSalary": "BaseSalary",
    "TotalRegularGrossPaid": "RegularGrossPaid",
    "TotalOTHours": "OTHours",
    "TotalOTPaid": "TotalOTPaid",
    "TotalOtherPay": "TotalOtherPay",
    "TotalSupplementalPay": "TotalOTPaid + TotalOtherPay",
}
#: Position of a payroll line in the order of arrival.
LINE_ARRIVAL = ("landed_at", "src_file", "line_no")


def employee_history(records: DataFrame) -> DataFrame:
    """Versions of each employee's name, agency, title and leave status, with the years they are valid for.

    The last record to arrive for a year gives the employee's state in it, so the
    order of loads does not matter.  A version lasts until the next recorded year
    with another state; `valid_to` is null for the last one.  Records without an
    employee or year are left out.
    """
    known = records.filter("EmployeeID IS NOT NULL AND FiscalYear IS NOT NULL")
    states = known.groupBy("EmployeeID", "FiscalYear").agg(F.max_by(F.struct(*EMPLOYEE_STATE), F.struct(*LINE_ARRIVAL)).alias("state"))
    by_year = Window.partitionBy("EmployeeID").orderBy("FiscalYear")
    changes = states.withColumn("before", F.lag("state").over(by_year)).filter("NOT state <=> before")
    valid_to = (F.lead("FiscalYear").over(by_year) - 1).alias("valid_to")
    return changes.select("EmployeeID", F.col("FiscalYear").alias("valid_from"), valid_to, "state.*")


def _first_names(staged_agencies: DataFrame) -> DataFrame:
    """Each agency's name after every load that changed which staged row gives it.

    Masters go before payroll files, and later rows never go before earlier ones
    of the same kind, so an agency has at most one change per kind of file.
    """
    loads = staged_agencies.filter("AgencyID IS NOT NULL").groupBy("AgencyID", F.col("landed_at").alias("as_of"))
    firsts = loads.agg(F.min(F.struct(*ARRIVAL, "AgencyName")).alias("row"))
    in_order = Window.partitionBy("AgencyID").orderBy("as_of")
    best = firsts.withColumn("best", F.min("row").over(in_order)).withColumn("before", F.lag("best").over(in_order))
    return best.filter("NOT best <=> before").select("AgencyID", "as_of", F.struct("best.AgencyName").alias("name"))


def agency_totals_history(staged_facts: DataFrame, staged_agencies: DataFrame) -> DataFrame:
    """The agency mart after every load: a row per agency, year and load (`as_of`) that changed the mart's row.

    Every distinct pay record counts from the first load that brought it, and
    every employee from the first load that named them, so each load adds to
    the totals of the one before and none is computed from all records again.
    """
    keys = ["AgencyID", "FiscalYear"]
    facts = staged_facts.filter("AgencyID IS NOT NULL").groupBy(*FACT_FEED).agg(F.min("landed_at").alias("as_of"))
    people = facts.groupBy(*keys, "EmployeeID", "as_of").agg(*[F.sum(F.expr(c)).alias(total) for total, c in MART_SUMS.items()])
    first_load = F.min("as_of").over(Window.partitionBy(*keys, "EmployeeID"))
    people = people.withColumn("new", (F.col("EmployeeID").isNotNull() & (F.col("as_of") == first_load)).cast("long"))
    added = people.groupBy(*keys, "as_of").agg(*[F.sum(c).alias(c) for c in MART_SUMS], F.sum("new").alias("TotalEmployees"))
    added = materialize(added)  # small, and read for the groups and for the totals

    names = added.select(*keys).distinct().join(_first_names(staged_agencies), "AgencyID")
    events = added.withColumn("facts", F.lit(True)).unionByName(names, allowMissingColumns=True)
    steps = events.groupBy(*keys, "as_of").agg(
        *[F.sum(c).alias(c) for c in (*MART_SUMS, "TotalEmployees")], F.max("facts").alias("facts"), F.max("name").alias("name")
    )
    in_order = Window.partitionBy(*keys).orderBy("as_of")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = steps.select(
        "as_of",
        *keys,
        F.last("name", ignorenulls=True).over(so_far).alias("name"),
        *[F.sum(c).over(so_far).cast("decimal(20,2)").alias(c) for c in MART_SUMS],
        F.sum("TotalEmployees").over(so_far).alias("TotalEmployees"),
        F.max("facts").over(so_far).alias("facts"),
    ).filter("facts AND name IS NOT NULL")
    rows = after.select("as_of", F.struct("AgencyID", "name.AgencyName", *MART_COLUMNS[2:]).alias("row"), *keys)
    changed = rows.withColumn("before", F.lag("row").over(in_order)).filter("NOT row <=> before")
    return changed.select("as_of", "row.*")


def agency_totals_at(history: DataFrame, as_of) -> DataFrame:
    """The agency mart as it stood at a time, from `agency_totals_history`."""
    columns = [c for c in history.columns if c != "as_of"]
    past = history.filter(F.col("as_of") <= F.lit(as_of)).groupBy("AgencyID", "FiscalYear")
    return past.agg(F.max_by(F.struct(*columns), "as_of").alias("row")).select("row.*")


def line_outcomes(cleaned: CleanedPayroll) -> DataFrame:
    """What became of every payroll line: the fact row it was loaded as, or the rule that kept it out.

    The first that applies: unlisted_file (no payroll file of that name is
    listed), rejected_file (with the column that failed), dropped_null (with the
    first column whose null drops the line), no_payroll_number, repeated (an
    earlier line holds the same fact values) and loaded.  The last two carry the
    PayrollID of their fact row.
    """
    verdicts = cleaned.profile.side(cleaned.profile.df.select("src_file", "accepted", F.col("column").alias("failed")))
    lines = cleaned.lines.join(verdicts, "src_file", "left").join(cleaned.plan.side(line_rules(cleaned.plan.df)), "src_file", "left")
    dropping = "CASE " + " ".join(f"WHEN needs__{c} AND {c} IS NULL THEN {quote(c)}" for c in CANONICAL_COLUMNS) + " END"
    values = [F.expr(f"CAST({cleaned_value(c)} AS {COLUMN_TYPES[c]}) AS {c}") for c in FACT_FEED]
    read = lines.select(*LINE_ARRIVAL, "accepted", "failed", F.expr(dropping).alias("dropping"), *values)
    read = read.withColumn("WorkLocationBorough", truncate("WorkLocationBorough", BOROUGH_WIDTH))
    kept_out = F.expr(
        "CASE WHEN accepted IS NULL THEN 'unlisted_file' WHEN NOT accepted THEN 'rejected_file'"
        " WHEN dropping IS NOT NULL THEN 'dropped_null' WHEN PayrollNumber IS NULL THEN 'no_payroll_number' END"
    )
    column = F.expr("CASE WHEN NOT accepted THEN failed WHEN accepted THEN dropping END")
    judged = materialize(
        read.withColumn("kept_out", kept_out).select(
            *LINE_ARRIVAL, "kept_out", column.alias("column"), F.when(F.col("kept_out").isNull(), content_key(*FACT_FEED)).alias("PayrollID")
        )
    )
    # Joined by line, not by content: a content that very many lines share stays spread over the tasks.
    firsts = judged.filter("PayrollID IS NOT NULL").groupBy("PayrollID").agg(F.min(F.struct(*LINE_ARRIVAL)).alias("line"))
    firsts = firsts.select("line.src_file", "line.line_no", F.lit("loaded").alias("loaded"))
    outcome = F.coalesce("kept_out", "loaded", F.lit("repeated")).alias("outcome")
    return judged.join(firsts, ["src_file", "line_no"], "left").select("src_file", "line_no", outcome, "column", "PayrollID")
