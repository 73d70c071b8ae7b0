import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from payforge.operators.cleaning import clean_payroll
from payforge.plans.history import agency_totals_at, agency_totals_history, employee_history, line_outcomes
from payforge.plans.marts import payroll_by_agency
from payforge.schemas import COLUMN_TYPES, FACT_FEED
from tests.helpers import landed_tables, line, payroll_file

DAY = dt.datetime(2022, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_employee_versions(spark):
    schema = "EmployeeID int, FiscalYear int, FirstName string, LastName string, AgencyID int, TitleCode int, LeaveStatusasofJune30 string, landed_at timestamp, src_file string, line_no long"
    # Invented employees; the columns are employee, year, agency, load, file and line.
    rows = [
        (1, 2018, 10, 1, "b", 2), (1, 2019, 10, 1, "b", 3), (1, 2021, None, 1, "b", 4), (1, 2022, None, 1, "b", 5), (1, 2023, 10, 1, "b", 6),
        (2, 2020, 10, 2, "a", 9), (2, 2020, 20, 1, "z", 1), (2, 2021, 30, 2, "a", 3), (2, 2021, 40, 2, "a", 4), (2, 2022, 40, 2, "b", 1), (2, 2022, 50, 2, "a", 7),
        (None, 2020, 1, 1, "a", 1), (3, None, 1, 1, "a", 2),
    ]
    data = [(e, y, "Jo", None, agency, 7, "ACTIVE", day(load), f, n) for e, y, agency, load, f, n in rows]
    random.Random(1).shuffle(data)
    records = spark.createDataFrame(data, schema)
    got = sorted((r.EmployeeID, r.valid_from, r.valid_to, r.AgencyID) for r in employee_history(records).collect())
    assert got == [(1, 2018, 2020, 10), (1, 2021, 2022, None), (1, 2023, None, 10), (2, 2020, 2020, 10), (2, 2021, None, 40)]
    assert employee_history(records.limit(0)).isEmpty()


def test_agency_totals_equal_the_mart_after_every_load(spark):
    rng = random.Random(5)
    lineage = "src_file string, line_no long, landed_at timestamp, origin int"
    facts, agencies = [], []
    for load in range(8):
        for n in range(rng.choice([0, 1, 12])):
            pay = {c: rng.choice([None, Decimal("0.00"), Decimal("1.25")]) for c in ("BaseSalary", "TotalOTPaid", "TotalOtherPay")}
            row = {"PayrollNumber": 1, "EmployeeID": rng.choice([None, 1, 2]), "AgencyID": rng.choice([None, 1, 2, 3]), "FiscalYear": rng.choice([None, 2020]), **pay}
            facts.append((*[row.get(c) for c in FACT_FEED], f"f{load}", n, day(load), 1))
            agencies.append((row["AgencyID"], f"name {rng.randrange(3)}", f"f{load}", n, day(load), 1))
    # Masters go first, also when they arrive late; one of them has no name, and one an agency without pay.
    agencies += [(1, "Master", "m", 1, day(5), 0), (2, None, "m", 2, day(6), 0), (1, "Later", "n", 1, day(7), 0), (9, "Idle", "n", 2, day(0), 0)]
    facts = spark.createDataFrame(facts, ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in FACT_FEED) + ", " + lineage).cache()
    agencies = spark.createDataFrame(agencies, "AgencyID int, AgencyName string, " + lineage).cache()
    history = agency_totals_history(facts, agencies).cache()
    previous = set()
    for load in range(8):
        until = F.col("landed_at") <= F.lit(day(load))
        mart = set(map(tuple, payroll_by_agency(facts.filter(until), agencies.filter(until)).collect()))
        assert set(map(tuple, agency_totals_at(history, day(load)).collect())) == mart
        assert {tuple(r)[1:] for r in history.filter(F.col("as_of") == F.lit(day(load))).collect()} == mart - previous
        previous = mart
    assert len(previous) > 4
    assert agency_totals_history(facts.limit(0), agencies).isEmpty()


def test_line_outcomes(spark):
    # Invented payroll lines: 40 in the first file, so that a single null drops its line.
    plain = [line(EmployeeID=str(i)) for i in range(37)]
    first = payroll_file("a", [*plain, plain[0], line(LastName=None, FirstName=None), line(EmployeeID="1", PayBasis="per Day")], landed=day(2))
    earlier = payroll_file("b", [plain[5]], landed=day(1))
    rejected = payroll_file("c", [line(OTHours="much")])
    numberless = payroll_file("d", [line(PayrollNumber="x7" if i == 0 else "3", EmployeeID=str(i)) for i in range(3)], landed=day(3))
    unlisted, _ = payroll_file("e", [line()])
    records, files = landed_tables(spark, [first, earlier, rejected, numberless, (unlisted, ("other", "title_master", [], day(1)))])
    cleaned = clean_payroll(records, files)
    got = {(r.src_file, r.line_no): r for r in line_outcomes(cleaned).collect()}
    assert len(got) == records.count()
    outcome = {k: (r.outcome, r.column) for k, r in got.items()}
    assert outcome["a", 2] == ("loaded", None) and outcome["a", 39] == ("repeated", None) and got["a", 2].PayrollID == got["a", 39].PayrollID
    assert outcome["a", 7] == ("repeated", None) and outcome["b", 2] == ("loaded", None) and got["a", 7].PayrollID == got["b", 2].PayrollID
    assert outcome["a", 40] == ("dropped_null", "LastName") and got["a", 40].PayrollID is None
    assert outcome["a", 41] == ("repeated", None)  # the pay basis is not part of a fact
    assert outcome["c", 2] == ("rejected_file", "OTHours") and outcome["e", 2] == ("unlisted_file", None)
    assert outcome["d", 2] == ("no_payroll_number", None) and outcome["d", 3] == ("loaded", None)
