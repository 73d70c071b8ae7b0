"""Reference SQL (DuckDB dialect) for the staged feeds, marts, fact and fact reports.

Views named after the landed tables must exist.  The text restates each rule
independently of the Spark plans: cleaned lines come from the cleaning SQL,
staged agencies keep the first-arriving row per key (master files first, then
landing time, file and line), and the fact keeps one row per distinct content
with its md5 content key and the first calendar day of its fiscal year.
"""

from __future__ import annotations

from payforge.operators.cleaning_sql import CLEAN_PAYROLL_LINES_SQL, FILE_VERDICTS_SQL, PROFILE_CTES
from payforge.schemas import CALENDAR_DAYS, CALENDAR_START, CANONICAL_COLUMNS, FACT_FEED, MEASURES, NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_FACT = ", ".join(FACT_FEED)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _title(x: str) -> str:
    return f"array_to_string(list_transform(regexp_extract_all({x}, '\\pL+|\\PL+'), lambda w: upper(w[1]) || lower(w[2:])), '')"


def _initcap(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '[\\pL\\pN]+|[^\\pL\\pN]+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def _key(part: str) -> str:
    return (
        f"CASE WHEN {part} IS NULL THEN 'n' "
        f"ELSE 'v' || CAST(length(CAST({part} AS VARCHAR)) AS VARCHAR) || ':' || CAST({part} AS VARCHAR) END"
    )


_CONTENT_KEY = "md5(concat_ws('|', " + ", ".join(_key(f"r.{c}") for c in FACT_FEED) + "))"

_COMMON = f"""
clean AS ({CLEAN_PAYROLL_LINES_SQL}),
master_agency AS (
  SELECT a.src_file, f.landed_at, a.line_no,
         TRY_CAST(round(TRY_CAST(TRIM({_na('a.agency_id')}) AS DECIMAL(38,6)), 0) AS INTEGER) AS AgencyID,
         {_na('a.agency_name')} AS AgencyName
  FROM agency_master a
  JOIN pay_files f ON f.src_file = a.src_file AND f.kind = 'agency_master'
   AND list_contains(f.header, 'AgencyID') AND list_contains(f.header, 'AgencyName')
),
staged_agency AS (
  SELECT 0 AS origin, landed_at, src_file, line_no, AgencyID, AgencyName, CAST(NULL AS DATE) AS AgencyStartDate FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, AgencyID ORDER BY line_no) AS rk FROM master_agency
  ) WHERE rk = 1
  UNION ALL
  SELECT 1, landed_at, src_file, MIN(line_no), AgencyID, AgencyName, AgencyStartDate
  FROM clean GROUP BY landed_at, src_file, AgencyID, AgencyName, AgencyStartDate
),
master_title AS (
  SELECT t.src_file, f.landed_at, t.line_no,
         TRY_CAST(round(TRY_CAST(TRIM({_na('t.title_code')}) AS DECIMAL(38,6)), 0) AS INTEGER) AS TitleCode,
         {_na('t.title_description')} AS TitleDescription
  FROM title_master t
  JOIN pay_files f ON f.src_file = t.src_file AND f.kind = 'title_master'
   AND list_contains(f.header, 'TitleCode') AND list_contains(f.header, 'TitleDescription')
),
staged_title AS (
  SELECT 0 AS origin, landed_at, src_file, line_no, TitleCode, TitleDescription FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, TitleCode ORDER BY line_no) AS rk FROM master_title
  ) WHERE rk = 1
  UNION ALL
  SELECT 1, landed_at, src_file, MIN(line_no), TitleCode, TitleDescription
  FROM clean GROUP BY landed_at, src_file, TitleCode, TitleDescription
),
master_employee AS (
  SELECT e.src_file, f.landed_at, e.line_no,
         TRY_CAST(round(TRY_CAST(TRIM({_na('e.employee_id')}) AS DECIMAL(38,6)), 0) AS INTEGER) AS EmployeeID,
         {_title(_na('e.first_name'))} AS FirstName, {_title(_na('e.last_name'))} AS LastName
  FROM employee_master e
  JOIN pay_files f ON f.src_file = e.src_file AND f.kind = 'employee_master'
   AND list_contains(f.header, 'EmployeeID') AND list_contains(f.header, 'LastName') AND list_contains(f.header, 'FirstName')
),
staged_employee AS (
  SELECT 0 AS origin, landed_at, src_file, line_no, EmployeeID, FirstName, LastName,
         CAST(NULL AS VARCHAR) AS LeaveStatusasofJune30 FROM (
    SELECT *, row_number() OVER (PARTITION BY src_file, EmployeeID ORDER BY line_no) AS rk FROM master_employee
  ) WHERE rk = 1
  UNION ALL
  SELECT 1, landed_at, src_file, MIN(line_no), EmployeeID, FirstName, LastName, LeaveStatusasofJune30
  FROM clean GROUP BY landed_at, src_file, EmployeeID, FirstName, LastName, LeaveStatusasofJune30
),
employee_rows AS (
  SELECT CAST(EmployeeID AS BIGINT) AS EmployeeID, {_initcap('FirstName')} AS FirstName, {_initcap('LastName')} AS LastName,
         substring(COALESCE(LeaveStatusasofJune30, ''), 1, 10) AS LeaveStatusasofJune30
  FROM (
    SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY origin, landed_at, src_file, line_no) AS rk
    FROM staged_employee WHERE EmployeeID IS NOT NULL
  ) WHERE rk = 1
),
prior_dim AS (
  SELECT CAST(employee_id AS BIGINT) AS EmployeeID, first_name AS FirstName, last_name AS LastName,
         leave_status AS LeaveStatusasofJune30, loaded_at
  FROM prior_employees
),
dim_employee AS (
  SELECT EmployeeID, FirstName, LastName, LeaveStatusasofJune30 FROM prior_dim
  UNION ALL
  SELECT * FROM employee_rows
  WHERE EmployeeID NOT IN (SELECT EmployeeID FROM prior_dim WHERE EmployeeID IS NOT NULL)
),
staged_fact AS (SELECT DISTINCT src_file, {_FACT} FROM clean),
dim_agency AS (
  SELECT AgencyID, {_initcap('AgencyName')} AS AgencyName, COALESCE(AgencyStartDate, DATE '1900-01-01') AS AgencyStartDate
  FROM (
    SELECT *, row_number() OVER (PARTITION BY AgencyID ORDER BY origin, landed_at, src_file, line_no) AS rk
    FROM staged_agency WHERE AgencyID IS NOT NULL
  ) WHERE rk = 1
),
dim_title AS (
  SELECT TitleCode, COALESCE(TitleDescription, '') AS TitleDescription FROM (
    SELECT *, row_number() OVER (PARTITION BY TitleCode ORDER BY origin, landed_at, src_file, line_no) AS rk
    FROM staged_title WHERE TitleCode IS NOT NULL
  ) WHERE rk = 1
),
agencies AS (
  SELECT AgencyID, AgencyName FROM (
    SELECT *, row_number() OVER (PARTITION BY AgencyID ORDER BY origin, landed_at, src_file, line_no) AS rk
    FROM staged_agency WHERE AgencyID IS NOT NULL
  ) WHERE rk = 1
),
mart AS (
  SELECT f.AgencyID, a.AgencyName, f.FiscalYear,
         CAST(SUM(BaseSalary) AS DECIMAL(20,2)) AS TotalBaseSalary,
         CAST(SUM(RegularGrossPaid) AS DECIMAL(20,2)) AS TotalRegularGrossPaid,
         CAST(SUM(OTHours) AS DECIMAL(20,2)) AS TotalOTHours,
         CAST(SUM(TotalOTPaid) AS DECIMAL(20,2)) AS TotalOTPaid,
         CAST(SUM(TotalOtherPay) AS DECIMAL(20,2)) AS TotalOtherPay,
         CAST(SUM(TotalOTPaid + TotalOtherPay) AS DECIMAL(20,2)) AS TotalSupplementalPay,
         COUNT(DISTINCT EmployeeID) AS TotalEmployees
  FROM (SELECT DISTINCT {_FACT} FROM clean) f
  JOIN agencies a ON a.AgencyID = f.AgencyID
  GROUP BY f.AgencyID, a.AgencyName, f.FiscalYear
),
calendar AS (
  SELECT CAST(i + 1 AS INTEGER) AS DateID,
         CAST(CASE WHEN month(DATE '{CALENDAR_START}' + CAST(i AS INTEGER)) < 4
                   THEN year(DATE '{CALENDAR_START}' + CAST(i AS INTEGER)) - 1
                   ELSE year(DATE '{CALENDAR_START}' + CAST(i AS INTEGER)) END AS INTEGER) AS FiscalYear
  FROM range({CALENDAR_DAYS}) t(i)
),
year_start AS (SELECT FiscalYear, MIN(DateID) AS DateID FROM calendar GROUP BY FiscalYear),
fact_rows AS (
  SELECT DISTINCT {', '.join(c for c in FACT_FEED if c != 'WorkLocationBorough')},
         substring(WorkLocationBorough, 1, 20) AS WorkLocationBorough
  FROM clean WHERE PayrollNumber IS NOT NULL
),
fact AS (
  SELECT {_CONTENT_KEY} AS PayrollID, r.PayrollNumber, r.EmployeeID, r.AgencyID, r.TitleCode, y.DateID, r.FiscalYear,
         {', '.join('r.' + m for m in MEASURES)}, r.WorkLocationBorough
  FROM fact_rows r LEFT JOIN year_start y ON y.FiscalYear = r.FiscalYear
)
"""


def _with(select: str) -> str:
    return f"WITH {_COMMON}\n{select}"


PAYROLL_BY_AGENCY_MART_SQL = _with("SELECT * FROM mart")

FILTER_FISCAL_YEAR_SQL = _with("SELECT * FROM mart WHERE FiscalYear = 2023")

OVERTIME_SHARE_REPORT_SQL = _with(
    """SELECT AgencyID, AgencyName, FiscalYear, TotalBaseSalary, TotalRegularGrossPaid, TotalOTPaid, TotalSupplementalPay,
       CASE WHEN TotalRegularGrossPaid <> 0 THEN CAST(TotalOTPaid AS DOUBLE) / CAST(TotalRegularGrossPaid AS DOUBLE) * 100 END
         AS OvertimePercentage
FROM mart WHERE FiscalYear = 2023"""
)

CHECK_ACCEPTED_YEARS_SQL = _with(
    "SELECT FiscalYear, COUNT(*) AS rows FROM mart WHERE FiscalYear NOT IN (2020, 2021, 2022, 2023) GROUP BY FiscalYear"
)

BUILD_FACT_PAYROLL_SQL = _with("SELECT * FROM fact")

OVERTIME_BY_EMPLOYEE_MART_SQL = _with(
    """SELECT EmployeeID, AgencyID, TitleCode, CAST(SUM(OTHours) AS DECIMAL(20,2)) AS TotalOTHours,
       CAST(SUM(TotalOTPaid) AS DECIMAL(20,2)) AS TotalOTPaid
FROM fact GROUP BY EmployeeID, AgencyID, TitleCode"""
)

EMPLOYEE_YEAR_PAY_SQL = _with(
    """SELECT EmployeeID, FiscalYear,
       CAST(COALESCE(SUM(RegularGrossPaid), 0) AS DECIMAL(20,2)) AS regular_gross,
       CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(20,2)) AS overtime,
       CAST(COALESCE(SUM(TotalOtherPay), 0) AS DECIMAL(20,2)) AS other_pay,
       CAST(COALESCE(SUM(RegularGrossPaid), 0) + COALESCE(SUM(TotalOTPaid), 0) + COALESCE(SUM(TotalOtherPay), 0)
            AS DECIMAL(20,2)) AS total_pay,
       COUNT(DISTINCT AgencyID) AS agencies
FROM fact WHERE EmployeeID IS NOT NULL GROUP BY EmployeeID, FiscalYear"""
)

BOROUGH_PAYROLL_SUMMARY_SQL = _with(
    """SELECT WorkLocationBorough, FiscalYear, COUNT(*) AS records,
       CAST(SUM(RegularGrossPaid) AS DECIMAL(20,2)) AS regular_gross, CAST(SUM(TotalOTPaid) AS DECIMAL(20,2)) AS overtime,
       COUNT(DISTINCT EmployeeID) AS employees
FROM fact GROUP BY WorkLocationBorough, FiscalYear"""
)

PAYROLL_NUMBER_SUMMARY_SQL = _with(
    """SELECT AgencyID, PayrollNumber, FiscalYear, COUNT(*) AS records,
       CAST(SUM(RegularGrossPaid) AS DECIMAL(20,2)) AS regular_gross, CAST(SUM(TotalOTPaid) AS DECIMAL(20,2)) AS overtime,
       CAST(SUM(TotalOtherPay) AS DECIMAL(20,2)) AS other_pay, COUNT(DISTINCT EmployeeID) AS employees
FROM fact GROUP BY AgencyID, PayrollNumber, FiscalYear"""
)

TOP_OVERTIME_EARNERS_SQL = _with(
    """SELECT FiscalYear, CAST(rk AS INTEGER) AS rank, EmployeeID, TotalOTPaid FROM (
  SELECT FiscalYear, EmployeeID, TotalOTPaid,
         row_number() OVER (PARTITION BY FiscalYear ORDER BY TotalOTPaid DESC NULLS LAST, EmployeeID ASC) AS rk
  FROM (SELECT FiscalYear, EmployeeID, CAST(SUM(TotalOTPaid) AS DECIMAL(20,2)) AS TotalOTPaid
        FROM fact WHERE EmployeeID IS NOT NULL AND FiscalYear IS NOT NULL GROUP BY FiscalYear, EmployeeID)
) WHERE rk <= 10"""
)

MULTI_AGENCY_EMPLOYEES_SQL = _with(
    """SELECT EmployeeID, FiscalYear, list_sort(list(DISTINCT AgencyID)) AS agencies
FROM fact WHERE EmployeeID IS NOT NULL AND AgencyID IS NOT NULL AND FiscalYear IS NOT NULL
GROUP BY EmployeeID, FiscalYear HAVING COUNT(DISTINCT AgencyID) >= 2"""
)

BUILD_DIM_AGENCY_SQL = _with("SELECT * FROM dim_agency")

BUILD_DIM_TITLE_SQL = _with("SELECT * FROM dim_title")

TITLE_OVERTIME_SUMMARY_SQL = _with(
    """SELECT f.TitleCode, t.TitleDescription, f.FiscalYear, f.ot_hours, f.ot_paid, f.employees FROM (
  SELECT TitleCode, FiscalYear, CAST(SUM(OTHours) AS DECIMAL(20,2)) AS ot_hours,
         CAST(SUM(TotalOTPaid) AS DECIMAL(20,2)) AS ot_paid, COUNT(DISTINCT EmployeeID) AS employees
  FROM fact WHERE TitleCode IS NOT NULL GROUP BY TitleCode, FiscalYear
) f LEFT JOIN dim_title t ON t.TitleCode = f.TitleCode"""
)

AGENCY_OVERTIME_YOY_SQL = _with(
    """SELECT c.AgencyID, c.FiscalYear, c.TotalOTPaid, p.TotalOTPaid AS prev_ot,
       CASE WHEN p.TotalOTPaid <> 0
            THEN (CAST(c.TotalOTPaid AS DOUBLE) - CAST(p.TotalOTPaid AS DOUBLE)) / CAST(p.TotalOTPaid AS DOUBLE) * 100 END
         AS change_pct
FROM mart c LEFT JOIN mart p ON p.AgencyID = c.AgencyID AND p.FiscalYear = c.FiscalYear - 1
WHERE c.FiscalYear IS NOT NULL"""
)

FISCAL_YEAR_DATE_LOOKUP_SQL = _with(
    """SELECT f.FiscalYear, y.DateID, COUNT(*) AS rows
FROM (SELECT DISTINCT PayrollNumber, EmployeeID, AgencyID, TitleCode, FiscalYear, BaseSalary, RegularHours,
             RegularGrossPaid, OTHours, TotalOTPaid, TotalOtherPay, WorkLocationBorough
      FROM clean WHERE PayrollNumber IS NOT NULL) f
LEFT JOIN year_start y ON y.FiscalYear = f.FiscalYear
GROUP BY f.FiscalYear, y.DateID"""
)

FACT_CONTENT_KEY_SQL = _with(
    """SELECT md5(concat_ws('|', """ + ", ".join(_key(f"r.{c}") for c in FACT_FEED) + """)) AS PayrollID, COUNT(*) AS copies
FROM (
  SELECT DISTINCT src_file, """ + ", ".join(c for c in FACT_FEED if c != "WorkLocationBorough") + """,
         WorkLocationBorough AS raw_borough
  FROM clean
) s, LATERAL (SELECT s.PayrollNumber, s.EmployeeID, s.AgencyID, s.TitleCode, s.FiscalYear, s.BaseSalary, s.RegularHours,
                     s.RegularGrossPaid, s.OTHours, s.TotalOTPaid, s.TotalOtherPay,
                     substring(s.raw_borough, 1, 20) AS WorkLocationBorough) r
GROUP BY 1"""
)

BUILD_DIM_EMPLOYEE_SQL = _with("SELECT * FROM dim_employee")

INGEST_PAYROLL_FILES_SQL = _with("SELECT * FROM staged_fact")

FACT_TABLE_LAYOUT_SQL = _with("SELECT * FROM fact WHERE FiscalYear = 2020")

NEW_KEYS_NOT_EXISTS_SQL = _with(
    """SELECT DISTINCT CAST(EmployeeID AS BIGINT) AS EmployeeID FROM staged_employee s
WHERE NOT EXISTS (SELECT 1 FROM prior_employees p WHERE p.employee_id = s.EmployeeID)"""
)

NEW_KEYS_NOT_IN_SQL = _with(
    """SELECT DISTINCT CAST(EmployeeID AS BIGINT) AS EmployeeID FROM staged_employee
WHERE EmployeeID NOT IN (SELECT employee_id FROM prior_employees)"""
)

MERGE_EMPLOYEE_UPSERT_SQL = _with(
    """SELECT * FROM prior_dim WHERE EmployeeID IS NULL OR EmployeeID NOT IN (SELECT EmployeeID FROM employee_rows)
UNION ALL SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM employee_rows"""
)

MERGE_AGENCY_TOTALS_SQL = _with(
    """SELECT CAST(agency_id AS BIGINT) AS AgencyID, agency_name AS AgencyName, CAST(fiscal_year AS INTEGER) AS FiscalYear,
       CAST(total_base_salary AS DECIMAL(20,2)), CAST(total_regular_gross_paid AS DECIMAL(20,2)),
       CAST(total_ot_hours AS DECIMAL(20,2)), CAST(total_ot_paid AS DECIMAL(20,2)), CAST(total_other_pay AS DECIMAL(20,2)),
       CAST(total_supplemental_pay AS DECIMAL(20,2)), CAST(total_employees AS BIGINT)
FROM prior_agency_totals p
WHERE NOT EXISTS (SELECT 1 FROM mart m WHERE m.AgencyID = p.agency_id AND m.FiscalYear IS NOT DISTINCT FROM p.fiscal_year)
UNION ALL SELECT CAST(AgencyID AS BIGINT), AgencyName, FiscalYear, TotalBaseSalary, TotalRegularGrossPaid, TotalOTHours,
       TotalOTPaid, TotalOtherPay, TotalSupplementalPay, TotalEmployees FROM mart"""
)

_FIRST_TITLE = """(SELECT TitleCode, COALESCE(TitleDescription, '') AS TitleDescription FROM (
    SELECT *, row_number() OVER (PARTITION BY TitleCode ORDER BY landed_at, src_file, line_no) AS rk
    FROM staged_title WHERE origin = {origin} AND TitleCode IS NOT NULL) WHERE rk = 1)"""

INCREMENTAL_DIM_LOAD_SQL = _with(
    f"""SELECT * FROM {_FIRST_TITLE.format(origin=0)}
UNION ALL SELECT * FROM {_FIRST_TITLE.format(origin=1)} p
WHERE p.TitleCode NOT IN (SELECT TitleCode FROM {_FIRST_TITLE.format(origin=0)})"""
)

CHECK_NOT_NULL_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {src}"
        for t, src, cols in (
            ("dim_employee", "dim_employee", ("EmployeeID", "FirstName", "LastName", "LeaveStatusasofJune30")),
            ("dim_agency", "dim_agency", ("AgencyID", "AgencyName", "AgencyStartDate")),
            ("dim_title", "dim_title", ("TitleCode", "TitleDescription")),
            ("fact_payroll", "fact", ("PayrollID", "PayrollNumber", "EmployeeID", "AgencyID", "TitleCode", "DateID", *MEASURES)),
            (
                "payroll_aggregate_by_agency",
                "mart",
                ("AgencyID", "AgencyName", "FiscalYear", "TotalBaseSalary", "TotalRegularGrossPaid", "TotalOTHours",
                 "TotalOTPaid", "TotalOtherPay", "TotalSupplementalPay", "TotalEmployees"),
            ),
        )
        for c in cols
    )
)

_OVERTIME = """(SELECT EmployeeID, AgencyID, TitleCode FROM fact GROUP BY EmployeeID, AgencyID, TitleCode)"""

CHECK_UNIQUE_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}) AS key_value, "
        f"COUNT(*) AS occurrences FROM {src} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} "
        f"GROUP BY {', '.join(keys)} HAVING COUNT(*) > 1"
        for t, src, keys in (
            ("dim_employee", "dim_employee", ("EmployeeID",)),
            ("dim_agency", "dim_agency", ("AgencyID",)),
            ("dim_title", "dim_title", ("TitleCode",)),
            ("fact_payroll", "fact", ("PayrollID",)),
            ("payroll_aggregate_by_agency", "mart", ("AgencyID", "FiscalYear")),
            ("overtime_by_employee_and_agency", _OVERTIME, ("EmployeeID", "AgencyID", "TitleCode")),
        )
    )
)

CHECK_FOREIGN_KEYS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column, CAST(r.{c} AS BIGINT) AS key, COUNT(*) AS rows FROM {src} r "
        f"WHERE r.{c} IS NOT NULL AND CAST(r.{c} AS BIGINT) NOT IN "
        f"(SELECT CAST({dc} AS BIGINT) FROM {dim} WHERE {dc} IS NOT NULL) GROUP BY r.{c}"
        for t, src, c, dim, dc in (
            ("fact_payroll", "fact", "EmployeeID", "dim_employee", "EmployeeID"),
            ("fact_payroll", "fact", "AgencyID", "dim_agency", "AgencyID"),
            ("fact_payroll", "fact", "TitleCode", "dim_title", "TitleCode"),
            ("fact_payroll", "fact", "DateID", "calendar", "DateID"),
            ("payroll_aggregate_by_agency", "mart", "AgencyID", "dim_agency", "AgencyID"),
            ("overtime_by_employee_and_agency", _OVERTIME, "EmployeeID", "dim_employee", "EmployeeID"),
            ("overtime_by_employee_and_agency", _OVERTIME, "AgencyID", "dim_agency", "AgencyID"),
        )
    )
)

OVERTIME_OUTLIER_RECORDS_SQL = _with(
    """SELECT f.PayrollID, f.EmployeeID, f.AgencyID, f.FiscalYear, f.TotalOTPaid,
       (CAST(f.TotalOTPaid AS DOUBLE) - n.mean) / n.sd AS z
FROM fact f JOIN (
  SELECT AgencyID, FiscalYear, AVG(CAST(TotalOTPaid AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(TotalOTPaid AS DOUBLE)) AS sd
  FROM fact WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL AND TotalOTPaid IS NOT NULL
  GROUP BY AgencyID, FiscalYear HAVING COUNT(*) >= 30
) n ON n.AgencyID = f.AgencyID AND n.FiscalYear = f.FiscalYear
WHERE n.sd > 0 AND CAST(f.TotalOTPaid AS DOUBLE) > n.mean + 3 * n.sd"""
)

_STAGED_COUNTS = """
  SELECT 'staging_dim_employee' AS t, COUNT(*) AS n FROM staged_employee
  UNION ALL SELECT 'staging_dim_agency', COUNT(*) FROM staged_agency
  UNION ALL SELECT 'staging_dim_title', COUNT(*) FROM staged_title
  UNION ALL SELECT 'staging_fact_payroll', COUNT(*) FROM staged_fact"""

INGEST_MASTER_FILES_SQL = _with(
    """SELECT 'staging_dim_employee' AS target_table, COUNT(*) AS rows_appended FROM staged_employee WHERE origin = 0
UNION ALL SELECT 'staging_dim_agency', COUNT(*) FROM staged_agency WHERE origin = 0
UNION ALL SELECT 'staging_dim_title', COUNT(*) FROM staged_title WHERE origin = 0"""
)

STAGE_APPEND_SQL = _with(
    """SELECT 1 AS run, COUNT(*) AS rows FROM staged_employee WHERE origin = 0
UNION ALL SELECT 2, 2 * COUNT(*) FROM staged_employee WHERE origin = 0"""
)

STAGE_REPLACE_SQL = _with(
    "SELECT EmployeeID, FirstName, LastName, LeaveStatusasofJune30 FROM staged_employee WHERE origin = 0"
)

_MERGED_MART_ROWS = """(
  SELECT agency_id, fiscal_year FROM prior_agency_totals p
  WHERE NOT EXISTS (SELECT 1 FROM mart m WHERE m.AgencyID = p.agency_id AND m.FiscalYear IS NOT DISTINCT FROM p.fiscal_year)
  UNION ALL SELECT AgencyID, FiscalYear FROM mart
)"""

RUN_PAYROLL_ETL_SQL = _with(
    "SELECT t AS table_name, n AS rows FROM ("
    + _STAGED_COUNTS
    + f"""
  UNION ALL SELECT 'dim_employee', COUNT(*) FROM dim_employee
  UNION ALL SELECT 'dim_agency', COUNT(*) FROM dim_agency
  UNION ALL SELECT 'dim_title', COUNT(*) FROM dim_title
  UNION ALL SELECT 'dim_date', COUNT(*) FROM calendar
  UNION ALL SELECT 'fact_payroll', COUNT(*) FROM fact
  UNION ALL SELECT 'payroll_aggregate_by_agency', COUNT(*) FROM {_MERGED_MART_ROWS}
  UNION ALL SELECT 'overtime_by_employee_and_agency', COUNT(*) FROM {_OVERTIME}
)"""
)

PAYROLL_COST_BY_TITLE_YEAR_SQL = _with(
    """SELECT f.TitleCode, t.TitleDescription, f.FiscalYear, f.records, f.employees, f.regular_gross, f.overtime,
       f.other_pay, CAST(f.regular_gross + f.overtime + f.other_pay AS DECIMAL(20,2)) AS total_pay
FROM (
  SELECT TitleCode, FiscalYear, COUNT(*) AS records, COUNT(DISTINCT EmployeeID) AS employees,
         CAST(COALESCE(SUM(RegularGrossPaid), 0) AS DECIMAL(20,2)) AS regular_gross,
         CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(20,2)) AS overtime,
         CAST(COALESCE(SUM(TotalOtherPay), 0) AS DECIMAL(20,2)) AS other_pay
  FROM fact WHERE TitleCode IS NOT NULL GROUP BY TitleCode, FiscalYear
) f LEFT JOIN dim_title t ON t.TitleCode = f.TitleCode"""
)

_STATE = "struct_pack(a := FirstName, b := LastName, c := AgencyID, d := TitleCode, e := LeaveStatusasofJune30)"
BUILD_EMPLOYEE_HISTORY_SQL = _with(
    f"""SELECT EmployeeID, FiscalYear AS valid_from, lead(FiscalYear) OVER (PARTITION BY EmployeeID ORDER BY FiscalYear) - 1 AS valid_to,
       FirstName, LastName, AgencyID, TitleCode, LeaveStatusasofJune30
FROM (
  SELECT *, {_STATE} IS DISTINCT FROM lag({_STATE}) OVER (PARTITION BY EmployeeID ORDER BY FiscalYear)
            OR row_number() OVER (PARTITION BY EmployeeID ORDER BY FiscalYear) = 1 AS changed
  FROM (
    SELECT *, row_number() OVER (PARTITION BY EmployeeID, FiscalYear ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rk
    FROM (SELECT landed_at, src_file, MIN(line_no) AS line_no, {", ".join(CANONICAL_COLUMNS)} FROM clean GROUP BY ALL)
    WHERE EmployeeID IS NOT NULL AND FiscalYear IS NOT NULL
  ) WHERE rk = 1
) WHERE changed"""
)

_DROPPING = "CASE " + " ".join(f"WHEN 20 * p.n_{c} <= p.n_rows AND l.{c} IS NULL THEN '{c}'" for c in CANONICAL_COLUMNS) + " END"
TRACE_PAYROLL_LINES_SQL = f"""
WITH verdicts AS ({FILE_VERDICTS_SQL}),
dropping AS (
  WITH {PROFILE_CTES}
  SELECT l.src_file, l.line_no, {_DROPPING} AS column FROM lines l JOIN profile p ON p.src_file = l.src_file
),
keys AS (
  {_with(f"""SELECT r.src_file, r.line_no, r.landed_at, {_CONTENT_KEY} AS PayrollID
  FROM (SELECT * REPLACE (substring(WorkLocationBorough, 1, 20) AS WorkLocationBorough) FROM clean) r WHERE r.PayrollNumber IS NOT NULL""")}
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY PayrollID ORDER BY landed_at, src_file, line_no) AS rk FROM keys)
SELECT r.src_file, r.line_no,
       CASE WHEN v.src_file IS NULL THEN 'unlisted_file' WHEN NOT v.accepted THEN 'rejected_file' WHEN d.column IS NOT NULL THEN 'dropped_null'
            WHEN k.PayrollID IS NULL THEN 'no_payroll_number' WHEN k.rk > 1 THEN 'repeated' ELSE 'loaded' END AS outcome,
       CASE WHEN NOT v.accepted THEN v.column WHEN v.accepted THEN d.column END AS column, k.PayrollID
FROM pay_records r LEFT JOIN verdicts v ON v.src_file = r.src_file
LEFT JOIN dropping d ON d.src_file = r.src_file AND d.line_no = r.line_no
LEFT JOIN ranked k ON k.src_file = r.src_file AND k.line_no = r.line_no
"""
