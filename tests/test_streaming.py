import collections
import datetime as dt
import threading

from payforge.operators.joins import run_together
from payforge.plans.ingest import FEEDS
from payforge.plans.marts import payroll_by_agency
from tests.helpers import line, payroll_file

# Invented payroll files (made up for the test), landing a day apart; the
# third is a re-sent copy of the first under another name.
FILES = [
    payroll_file("a.csv", [line(EmployeeID=str(i), AgencyID="10") for i in range(40)], landed=dt.datetime(2021, 8, 1)),
    payroll_file(
        "b.csv",
        [line(EmployeeID=str(i), AgencyID="20", FiscalYear="2020", FirstName=None if i < 9 else "X") for i in range(40)],
        landed=dt.datetime(2021, 8, 2),
    ),
    payroll_file("a_resent.csv", [line(EmployeeID=str(i), AgencyID="10") for i in range(40)], landed=dt.datetime(2021, 8, 3)),
]


def staged_rows(wh):
    cols = ["src_file", *FEEDS["fact"][1]]
    return collections.Counter(map(tuple, wh.read(FEEDS["fact"][0]).select(*cols).collect()))


def mart_rows(df):
    return sorted(map(tuple, df.select("AgencyID", "AgencyName", "FiscalYear", "TotalRegularGrossPaid", "TotalEmployees").collect()))


def test_tables_of_a_batch_are_written_side_by_side(spark):
    both = threading.Barrier(2, timeout=30)
    assert sorted(run_together(spark, [both.wait, both.wait])) == [0, 1]
