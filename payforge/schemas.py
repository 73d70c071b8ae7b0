"""Column names, value lists and defaults shared by every job.

The payroll file layout (19 canonical columns, in the order the null policy
walks them), the missing-value tokens a CSV reader treats as null, and the
staging and warehouse column lists live here so that jobs take them as
arguments with these values as defaults.
"""

from __future__ import annotations

# The 19 canonical payroll columns, in file order.  The null policy visits
# them in this order, which matters for which rows a fill mean sees.
CANONICAL_COLUMNS = (
    "FiscalYear",
    "PayrollNumber",
    "AgencyID",
    "AgencyName",
    "EmployeeID",
    "LastName",
    "FirstName",
    "AgencyStartDate",
    "WorkLocationBorough",
    "TitleCode",
    "TitleDescription",
    "LeaveStatusasofJune30",
    "BaseSalary",
    "PayBasis",
    "RegularHours",
    "RegularGrossPaid",
    "OTHours",
    "TotalOTPaid",
    "TotalOtherPay",
)

# Header names that mean a canonical column under another name.
HEADER_RENAMES = {"AgencyCode": "AgencyID"}

# Raw pay_records column for each canonical column.  AgencyID comes from
# agency_id, else agency_code (files use one header or the other).
RAW_COLUMNS = {
    "FiscalYear": "fiscal_year",
    "PayrollNumber": "payroll_number",
    "AgencyName": "agency_name",
    "EmployeeID": "employee_id",
    "LastName": "last_name",
    "FirstName": "first_name",
    "AgencyStartDate": "agency_start_date",
    "WorkLocationBorough": "work_location_borough",
    "TitleCode": "title_code",
    "TitleDescription": "title_description",
    "LeaveStatusasofJune30": "leave_status",
    "BaseSalary": "base_salary",
    "PayBasis": "pay_basis",
    "RegularHours": "regular_hours",
    "RegularGrossPaid": "regular_gross_paid",
    "OTHours": "ot_hours",
    "TotalOTPaid": "total_ot_paid",
    "TotalOtherPay": "total_other_pay",
}

# All raw value fields of a pay_records line (everything but lineage).
RAW_VALUE_FIELDS = (
    "fiscal_year",
    "payroll_number",
    "agency_id",
    "agency_code",
    "agency_name",
    "employee_id",
    "last_name",
    "first_name",
    "agency_start_date",
    "work_location_borough",
    "title_code",
    "title_description",
    "leave_status",
    "base_salary",
    "pay_basis",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
)

# Integer-valued columns: keys and the year.
KEY_COLUMNS = ("FiscalYear", "PayrollNumber", "AgencyID", "EmployeeID", "TitleCode")
# Pay measures, two decimals.
MEASURES = ("BaseSalary", "RegularHours", "RegularGrossPaid", "OTHours", "TotalOTPaid", "TotalOtherPay")
# Columns the null policy treats as numbers (fill with a mean) ...
NUMERIC_COLUMNS = tuple(c for c in CANONICAL_COLUMNS if c in KEY_COLUMNS or c in MEASURES)
# ... and as text (fill with UNKNOWN).
TEXT_COLUMNS = tuple(c for c in CANONICAL_COLUMNS if c not in NUMERIC_COLUMNS)

NAME_COLUMNS = ("LastName", "FirstName")
UPPER_COLUMNS = ("PayBasis", "WorkLocationBorough")

# Missing-value tokens: the default NA strings of the pandas CSV reader
# (pandas 2.x), compared exactly and case-sensitively.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

FILL_TEXT = "UNKNOWN"

# Null-share tiers: a column at most 1/20 null drops its null rows, at most
# 1/10 null fills them, above that rejects the file.
DROP_DENOMINATOR = 20
FILL_DENOMINATOR = 10

# Valid fiscal years; others are replaced by the file's most frequent year.
YEAR_MIN = 1900
YEAR_MAX = 2100

# Accepted start-date layouts, each optionally followed by a time.
DATE_FORMATS = ("M/d/yyyy", "M/d/yyyy H:mm:ss", "yyyy-MM-dd", "yyyy-MM-dd H:mm:ss")

# Staging feeds cut from a cleaned payroll file.
EMPLOYEE_FEED = ("EmployeeID", "FirstName", "LastName", "LeaveStatusasofJune30")
AGENCY_FEED = ("AgencyID", "AgencyName", "AgencyStartDate")
TITLE_FEED = ("TitleCode", "TitleDescription")
FACT_FEED = (
    "PayrollNumber",
    "EmployeeID",
    "AgencyID",
    "TitleCode",
    "FiscalYear",
    "BaseSalary",
    "RegularHours",
    "RegularGrossPaid",
    "OTHours",
    "TotalOTPaid",
    "TotalOtherPay",
    "WorkLocationBorough",
)

STAGING_TABLES = {
    "staging_dim_employee": EMPLOYEE_FEED,
    "staging_dim_agency": AGENCY_FEED,
    "staging_dim_title": TITLE_FEED,
    "staging_fact_payroll": FACT_FEED,
}

# Spark SQL types of the cleaned columns.
COLUMN_TYPES = {
    **{c: "int" for c in KEY_COLUMNS},
    **{c: "decimal(10,2)" for c in MEASURES},
    **{c: "string" for c in TEXT_COLUMNS},
    "AgencyStartDate": "date",
}

# Master files: kind -> (raw key column, raw value columns, canonical names).
MASTER_LAYOUTS = {
    "employee_master": {
        "table": "employee_master",
        "entity": "employee",
        "raw": ("employee_id", "last_name", "first_name"),
        "header": ("EmployeeID", "LastName", "FirstName"),
        "key": "EmployeeID",
        "target": "staging_dim_employee",
    },
    "agency_master": {
        "table": "agency_master",
        "entity": "agency",
        "raw": ("agency_id", "agency_name"),
        "header": ("AgencyID", "AgencyName"),
        "key": "AgencyID",
        "target": "staging_dim_agency",
    },
    "title_master": {
        "table": "title_master",
        "entity": "title",
        "raw": ("title_code", "title_description"),
        "header": ("TitleCode", "TitleDescription"),
        "key": "TitleCode",
        "target": "staging_dim_title",
    },
}

# Leave status and work district widths of the warehouse columns.
LEAVE_STATUS_WIDTH = 10
BOROUGH_WIDTH = 20

# Calendar defaults: first day, number of days, first fiscal month.
CALENDAR_START = "1995-01-01"
CALENDAR_DAYS = 10_500
FISCAL_FIRST_MONTH = 4

DEFAULT_START_DATE = "1900-01-01"

# Fiscal years the agency mart accepts.
ACCEPTED_YEARS = (2020, 2021, 2022, 2023)

# Largest per-file or per-group side joined by broadcast (rows and estimated
# bytes in memory); bigger sides are joined by shuffle.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
