"""Builders for small landed tables in the pay_records / pay_files layout."""

from __future__ import annotations

import datetime as dt

from payforge.schemas import CANONICAL_COLUMNS, RAW_COLUMNS

PAY_RECORD_FIELDS = [
    "src_file", "line_no", "fiscal_year", "payroll_number", "agency_id", "agency_code", "agency_name",
    "employee_id", "last_name", "first_name", "agency_start_date", "work_location_borough", "title_code",
    "title_description", "leave_status", "base_salary", "pay_basis", "regular_hours", "regular_gross_paid",
    "ot_hours", "total_ot_paid", "total_other_pay", "landed_at",
]
PAY_RECORD_SCHEMA = ", ".join(
    f"{f} {'bigint' if f == 'line_no' else 'timestamp' if f == 'landed_at' else 'string'}" for f in PAY_RECORD_FIELDS
)
PAY_FILE_SCHEMA = "src_file string, kind string, header array<string>, landed_at timestamp"


def payroll_file(name, lines, header=CANONICAL_COLUMNS, landed=dt.datetime(2021, 8, 1)):
    """Rows of one payroll file: `lines` are 19-value lists in canonical column order."""
    use_code = "AgencyCode" in header
    rows = []
    for i, values in enumerate(lines, start=2):
        rec = dict(zip(CANONICAL_COLUMNS, values))
        row = {"src_file": name, "line_no": i, "landed_at": landed, "agency_id": None, "agency_code": None}
        for c in CANONICAL_COLUMNS:
            if c == "AgencyID":
                row["agency_code" if use_code else "agency_id"] = rec[c]
            else:
                row[RAW_COLUMNS[c]] = rec[c]
        rows.append(tuple(row[f] for f in PAY_RECORD_FIELDS))
    return rows, (name, "payroll", list(header), landed)


def landed_tables(spark, files):
    """pay_records and pay_files DataFrames from a list of payroll_file() results."""
    records = [r for rows, _ in files for r in rows]
    return (
        spark.createDataFrame(records, PAY_RECORD_SCHEMA),
        spark.createDataFrame([f for _, f in files], PAY_FILE_SCHEMA),
    )


def line(**over):
    """A clean 19-value payroll line, with named canonical columns overridden.

    The names, agencies and amounts are made up for the tests.
    """
    base = {
        "FiscalYear": "2021", "PayrollNumber": "1", "AgencyID": "10", "AgencyName": "PARKS", "EmployeeID": "1",
        "LastName": "DOE", "FirstName": "JO", "AgencyStartDate": "1/2/2010", "WorkLocationBorough": "BRONX",
        "TitleCode": "100", "TitleDescription": "GARDENER", "LeaveStatusasofJune30": "ACTIVE", "BaseSalary": "100",
        "PayBasis": "per Annum", "RegularHours": "10", "RegularGrossPaid": "1000", "OTHours": "1",
        "TotalOTPaid": "10", "TotalOtherPay": "5",
    }
    base.update(over)
    return [base[c] for c in CANONICAL_COLUMNS]
