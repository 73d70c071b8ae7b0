"""Marts, the overtime report and the calendar against values worked out by hand, over invented pay records."""

import datetime as dt
from decimal import Decimal

from payforge.plans.marts import overtime_by_employee, overtime_share, payroll_by_agency
from payforge.plans.warehouse import build_dim_date
from payforge.schemas import COLUMN_TYPES, FACT_FEED

LINEAGE = "src_file string, line_no long, landed_at timestamp, origin int"


def staged_facts(spark, rows):
    columns = ("EmployeeID", "AgencyID", "TitleCode", "FiscalYear", "BaseSalary", "RegularGrossPaid", "OTHours", "TotalOTPaid", "TotalOtherPay")
    values = [dict(zip(columns, r)) for r in rows]
    data = [
        tuple(Decimal(v[c]) if isinstance(v.get(c), str) else v.get(c) for c in FACT_FEED) + ("f", n, dt.datetime(2022, 1, 1), 1)
        for n, v in enumerate(values)
    ]
    return spark.createDataFrame(data, ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in FACT_FEED) + ", " + LINEAGE)


def staged_agencies(spark, names):
    data = [(key, name, f"f{origin}", n, dt.datetime(2022, 1, 2 - origin), origin) for n, (key, name, origin) in enumerate(names)]
    return spark.createDataFrame(data, "AgencyID int, AgencyName string, " + LINEAGE)


def test_agency_mart_totals(spark):
    facts = staged_facts(spark, [
        (1, 10, 5, 2023, "100.10", "50.00", "1.00", "10.00", "2.50"),
        (1, 10, 5, 2023, "100.10", "50.00", "1.00", "10.00", "2.50"),  # sent twice, counts once
        (1, 10, 6, 2023, "200.20", None, "2.50", "20.00", None),       # no supplemental pay without both parts
        (2, 10, 5, 2023, None, "25.25", None, None, "4.00"),
        (None, 10, 5, None, "1.00", "1.00", "1.00", "1.00", "1.00"),
        (3, None, 5, 2023, "9.00", "9.00", "9.00", "9.00", "9.00"),
        (3, 77, 5, 2023, "9.00", "9.00", "9.00", "9.00", "9.00"),      # an agency that no file names
    ])
    # The master's name goes first, though its file landed later.
    agencies = staged_agencies(spark, [(10, "PARKS DEPT", 1), (10, "Parks", 0), (None, "None", 0)])
    got = {r.FiscalYear: tuple(r) for r in payroll_by_agency(facts, agencies).collect()}
    d = Decimal
    assert got == {
        2023: (10, "Parks", 2023, d("300.30"), d("75.25"), d("3.50"), d("30.00"), d("6.50"), d("12.50"), 2),
        None: (10, "Parks", None, d("1.00"), d("1.00"), d("1.00"), d("1.00"), d("1.00"), d("2.00"), 0),
    }


def test_overtime_report_order_and_ties(spark):
    # Agencies 30 and 20 tie at a quarter; 40 has no regular pay, so no share.
    rows = [(1, a, 5, 2023, "1.00", regular, "1.00", overtime, "0.00") for a, regular, overtime in
            [(30, "400.00", "100.00"), (20, "40.00", "10.00"), (40, "0.00", "5.00"), (10, "300.00", "1.00"), (50, "100.00", "90.00")]]
    facts = staged_facts(spark, [*rows, (1, 60, 5, 2022, "1.00", "1.00", "1.00", "1.00", "0.00")])
    agencies = staged_agencies(spark, [(a, f"Agency {a}", 0) for a in (10, 20, 30, 40, 50, 60)])
    report = overtime_share(payroll_by_agency(facts, agencies), 2023).collect()
    assert [r.AgencyID for r in report] == [50, 20, 30, 10, 40]
    assert [r.OvertimePercentage and round(float(r.OvertimePercentage), 2) for r in report] == [90.0, 25.0, 25.0, 0.33, None]


def test_overtime_by_employee_groups_nulls(spark):
    facts = staged_facts(spark, [(1, 10, 5, 2022, None, None, "1.50", "3.00", None), (1, 10, 5, 2023, None, None, "2.00", None, None), (None, 10, 5, 2023, None, None, None, None, None)])
    got = {tuple(r) for r in overtime_by_employee(facts).collect()}
    assert got == {(1, 10, 5, Decimal("3.50"), Decimal("3.00")), (None, 10, 5, None, None)}


def test_calendar_names_and_fiscal_years(spark):
    days = build_dim_date(spark, "2023-12-31", 93, first_month=4).collect()
    by_date = {r.Date: tuple(r)[:1] + tuple(r)[2:] for r in days}
    assert by_date[dt.date(2023, 12, 31)] == (1, 2023, 12, 31, 2023, 4, "Dec", "Sunday")
    assert by_date[dt.date(2024, 2, 29)] == (61, 2024, 2, 29, 2023, 1, "Feb", "Thursday")
    assert by_date[dt.date(2024, 3, 31)] == (92, 2024, 3, 31, 2023, 1, "Mar", "Sunday")
    assert by_date[dt.date(2024, 4, 1)] == (93, 2024, 4, 1, 2024, 2, "Apr", "Monday")
