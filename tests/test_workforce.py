import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payforge import jobs
from payforge.plans.expected_pay import expected_pay
from payforge.plans.workforce import agency_workforce_flow, employee_tenure_bands, payroll_cube
from payforge.schemas import CANONICAL_COLUMNS, COLUMN_TYPES

FACTS = "EmployeeID int, AgencyID int, FiscalYear int, WorkLocationBorough string, TitleCode int, RegularGrossPaid decimal(10,2), TotalOTPaid decimal(10,2), TotalOtherPay decimal(10,2)"


def records(spark, rows):
    """Cleaned records from dictionaries; columns not named are null."""
    schema = "src_file string, " + ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in CANONICAL_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in ("src_file", *CANONICAL_COLUMNS)) for r in rows], schema)


def test_tenure_counts_completed_years_on_june_30(spark):
    # Invented staff of agency 1 in 2020.
    def row(employee, start, pay=10, year=2020, file="a"):
        return {"src_file": file, "AgencyID": 1, "FiscalYear": year, "EmployeeID": employee, "AgencyStartDate": start, "RegularGrossPaid": Decimal(pay)}

    rows = [
        row(1, dt.date(2015, 6, 30)),                                     # five years on that very day
        row(2, dt.date(2015, 7, 1)),                                      # a day short of five
        row(3, dt.date(2019, 1, 1), 1), row(3, dt.date(2009, 1, 1), 2),   # the earlier start counts for both
        row(4, dt.date(2020, 7, 1)), row(5, None), row(6, dt.date(2000, 1, 1), year=None),
        row(None, dt.date(2015, 1, 1), 3), row(None, None, 4),            # own dates
        row(1, dt.date(2015, 6, 30), file="sent again"),
    ]
    got = {(r.FiscalYear, r.band_start): (r.employees, r.regular_gross, r.overtime, r.total_pay) for r in employee_tenure_bands(records(spark, rows)).collect()}
    assert got == {
        (2020, 5): (1, 13, 0, 13), (2020, 0): (1, 10, 0, 10), (2020, 10): (1, 3, 0, 3), (2020, None): (2, 24, 0, 24), (None, None): (1, 10, 0, 10),
    }


def test_cube_has_every_level_and_counts_people_once(spark):
    rows = [(1, 10, 2020, "BRONX", 7, 5, 1, None), (1, 20, 2020, "BRONX", 7, 6, 1, 1), (2, 10, 2021, None, 7, 7, 1, 1), (None, 10, 2021, None, None, 8, 1, 1)]
    facts = spark.createDataFrame([(*r[:5], *[None if x is None else Decimal(x) for x in r[5:]]) for r in rows], FACTS)
    cube = payroll_cube(facts).collect()
    got = {tuple(r)[:5]: (r.records, r.employees, r.regular_gross, r.other_pay) for r in cube}
    assert len(got) == len(cube) and len({r.level for r in cube}) == 16
    assert got["", None, None, None, None] == (4, 2, 26, 3)
    assert got["AgencyID", None, 10, None, None] == (3, 2, 20, 2)
    assert got["WorkLocationBorough", None, None, "BRONX", None] == (2, 1, 11, 1)
    assert got["WorkLocationBorough", None, None, None, None] == (2, 1, 15, 2)
    assert got["FiscalYear,TitleCode", 2021, None, None, None] == (1, 0, 8, 1)
    assert payroll_cube(facts.limit(0)).isEmpty()


def test_cube_levels_add_up_over_a_load(spark, data_dir, tmp_path):
    cube = jobs.payroll_cube_mart(spark, f"{data_dir}/sf0.001")
    totals = cube.groupBy("level").agg(*[F.sum(c) for c in ("records", "regular_gross", "overtime", "other_pay")]).collect()
    assert len(totals) == 16 and len({tuple(r)[1:] for r in totals}) == 1


def test_flow_compares_with_the_years_beside(spark):
    # Invented careers: employee, and the agencies that paid them in each year.
    careers = {
        1: {2020: [1], 2021: [1], 2022: [1]}, 2: {2020: [1], 2021: [2]}, 3: {2021: [1, 2], 2022: [2]}, 4: {2020: [1, 2], 2021: [2]}, 5: {2022: [1]}, 6: {2024: [3]},
    }
    rows = [(e, a, y, None, None, None, None, None) for e, years in careers.items() for y, agencies in years.items() for a in agencies]
    rows += [rows[0], (None, 1, 2020, *[None] * 5), (9, None, 2020, *[None] * 5), (9, 1, None, *[None] * 5)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in agency_workforce_flow(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {
        # employees, stayed, transferred in, joined, transferred out, left the payroll
        (1, 2020): (3, None, None, None, 2, 0), (2, 2020): (1, None, None, None, 0, 0),
        (1, 2021): (2, 1, 0, 1, 1, 0), (2, 2021): (3, 1, 1, 1, 0, 2),
        (1, 2022): (2, 1, 0, 1, None, None), (2, 2022): (1, 1, 0, 0, None, None), (3, 2024): (1, None, None, None, None, None),
    }


def test_flow_laws_hold_over_a_load(spark, data_dir):
    flow = {tuple(r)[:2]: r for r in jobs.agency_workforce_flow(spark, f"{data_dir}/sf0.001").collect()}
    assert flow
    for (agency, year), r in flow.items():
        if r.stayed is not None:
            assert r.employees == r.stayed + r.transferred_in + r.joined
        if r.left_payroll is not None:
            following = flow.get((agency, year + 1))
            assert r.employees - r.transferred_out - r.left_payroll == (following.stayed if following else 0)


def test_expected_pay_is_learned_without_the_held_out(spark, data_dir):
    cleaned = jobs.clean_payroll_records(spark, f"{data_dir}/sf0.01")
    rows = expected_pay(cleaned)
    middle = rows.filter("NOT held_out").selectExpr("double(median(RegularGrossPaid))").first()[0]
    n, gap, of_median, least, missing = rows.selectExpr(
        "count_if(held_out)", "avg(if(held_out, abs(gap), null))", f"avg(if(held_out, abs(RegularGrossPaid - {middle}), null))",
        "min(expected_pay)", "count_if(expected_pay IS NULL OR isnan(expected_pay))",
    ).first()
    assert n >= 1000 and gap <= 0.7 * float(of_median) and least >= 0 and missing == 0
    assert expected_pay(cleaned.limit(0)).isEmpty()


def test_pay_of_the_held_out_changes_no_expectation(spark, data_dir):
    cleaned = jobs.clean_payroll_records(spark, f"{data_dir}/sf0.001")
    other = cleaned.withColumn("RegularGrossPaid", F.when(F.col("EmployeeID") % 5 == 0, F.lit(1).cast("decimal(10,2)")).otherwise(F.col("RegularGrossPaid")))
    # One tree over all records, as a sample would depend on their order.
    totals = [expected_pay(x, trees=1, share=1.0).selectExpr("round(sum(if(held_out, 0, expected_pay)))").first() for x in (cleaned, other)]
    assert totals[0] == totals[1]
