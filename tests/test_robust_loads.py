"""Odd numbers, missing columns and wide files, with expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from payforge.functions.numbers import to_int, to_measure
from payforge.functions.sql_text import integer, measure
from payforge.operators.cleaning import clean_payroll
from payforge.plans.ingest import clean_master
from tests.helpers import landed_tables, line, payroll_file


@pytest.mark.parametrize(
    "odd", [{"EmployeeID": "123456789"}, {"FiscalYear": "99999999999"}, {"EmployeeID": "1e30"}, {"AgencyID": "1e40"}]
)
def test_one_file_with_huge_numbers_leaves_the_others_alone(spark, odd):
    good = payroll_file("good.csv", [line(EmployeeID=str(i)) for i in range(5)])
    bad = payroll_file("odd.csv", [line(**odd, PayrollNumber=str(i)) for i in range(5)])
    rows = clean_payroll(*landed_tables(spark, [good, bad])).records.filter("src_file = 'good.csv'")
    assert sorted(r.EmployeeID for r in rows.collect()) == [0, 1, 2, 3, 4]


def test_numbers_are_rounded_once(spark):
    df = spark.createDataFrame([("12.4999996", "1.0049999"), ("12.5", "1.005"), ("-12.5", "-1.005")], "a string, b string")
    rows = df.select(to_int("a"), to_measure("b"), F.expr(integer("a")), F.expr(measure("b"))).collect()
    assert [(r[0], str(r[1]), r[2], str(r[3])) for r in rows] == [
        (12, "1.00", 12, "1.00"), (13, "1.01", 13, "1.01"), (-13, "-1.01", -13, "-1.01")
    ]


def test_a_master_file_without_names_keeps_its_keys(spark):
    files = spark.createDataFrame(
        [("m.csv", "employee_master", ["EmployeeID", "FirstName"]), ("n.csv", "employee_master", ["LastName"])],
        "src_file string, kind string, header array<string>",
    ).withColumn("landed_at", F.lit("2020-01-01").cast("timestamp"))
    master = spark.createDataFrame(
        [("m.csv", 2, "7", None, "JO"), ("n.csv", 2, None, "DOE", None)],
        "src_file string, line_no long, employee_id string, last_name string, first_name string",
    )
    rows = clean_master(master, files, "employee_master").collect()
    assert [(r.EmployeeID, r.LastName, r.FirstName) for r in rows] == [(7, None, "Jo")]
