"""Reference SQL (DuckDB dialect) for reports that SQL states directly, used to test the Spark jobs.

Views named after the landed tables (pay_records, pay_files, the masters) must
exist.  Reports over cleaned records read the cleaned-records SQL as a subquery.
"""

from __future__ import annotations

from payforge.operators.cleaning_sql import CLEAN_PAYROLL_RECORDS_SQL
from payforge.schemas import NA_TOKENS, RAW_VALUE_FIELDS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _int(expr: str, type_: str = "BIGINT") -> str:
    return f"TRY_CAST(round(TRY_CAST(TRIM({expr}) AS DECIMAL(38,6)), 0) AS {type_})"


HEADCOUNT_BY_AGENCY_YEAR_SQL = f"""
SELECT AgencyID, FiscalYear, COUNT(DISTINCT EmployeeID) AS employees
FROM ({CLEAN_PAYROLL_RECORDS_SQL}) AS clean
GROUP BY AgencyID, FiscalYear
"""

PAY_BASIS_MIX_SQL = f"""
SELECT AgencyID, FiscalYear, PayBasis, COUNT(*) AS records, CAST(SUM(BaseSalary) AS DECIMAL(20,2)) AS base_salary
FROM ({CLEAN_PAYROLL_RECORDS_SQL}) AS clean
GROUP BY AgencyID, FiscalYear, PayBasis
"""

COERCE_NUMERIC_KEYS_SQL = f"""
SELECT src_file, line_no,
       {_int(_na('employee_id'))} AS EmployeeID,
       {_int(_na('title_code'))} AS TitleCode,
       {_int(f"COALESCE({_na('agency_id')}, {_na('agency_code')})")} AS AgencyID,
       {_int(_na('payroll_number'))} AS PayrollNumber,
       {_int(_na('fiscal_year'))} AS FiscalYear
FROM pay_records
"""

DISTINCT_RECORDS_SQL = f"""
SELECT src_file, MIN(line_no) AS first_line, COUNT(*) AS copies
FROM pay_records
GROUP BY src_file, {', '.join(RAW_VALUE_FIELDS)}
"""

FISCAL_YEAR_MODE_SQL = f"""
WITH years AS (
  SELECT src_file, {_int(_na('fiscal_year'))} AS y FROM pay_records
), counted AS (
  SELECT src_file, y, COUNT(*) AS n,
         row_number() OVER (PARTITION BY src_file ORDER BY COUNT(*) DESC, y ASC) AS rk
  FROM years WHERE y IS NOT NULL GROUP BY src_file, y
)
SELECT src_file, y AS mode_year, n AS rows FROM counted WHERE rk = 1
"""

FILE_ROW_COUNTS_SQL = """
WITH lines AS (
  SELECT src_file, 'payroll' AS kind FROM pay_records
  UNION ALL SELECT src_file, 'employee_master' FROM employee_master
  UNION ALL SELECT src_file, 'agency_master' FROM agency_master
  UNION ALL SELECT src_file, 'title_master' FROM title_master
)
SELECT f.src_file, f.kind, COUNT(l.src_file) AS rows
FROM pay_files f LEFT JOIN lines l ON l.src_file = f.src_file AND l.kind = f.kind
GROUP BY f.src_file, f.kind
"""

TRUNCATE_VARCHAR_SQL = """
SELECT src_file, line_no, substring(leave_status, 1, 10) AS LeaveStatusasofJune30,
       substring(work_location_borough, 1, 20) AS WorkLocationBorough
FROM pay_records
"""


def _title_duck(x: str, word: str = r"\pL", other: str = r"\PL") -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '{word}+|{other}+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def _date_duck(x: str) -> str:
    t = f"TRIM({x})"
    return (
        f"CAST(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN COALESCE(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%m/%d/%Y %H:%M:%S')) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN COALESCE(try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%Y-%m-%d %H:%M:%S')) END AS DATE)"
    )


_CANON = (
    "FiscalYear", "PayrollNumber", "AgencyID", "AgencyName", "EmployeeID", "LastName", "FirstName", "AgencyStartDate",
    "WorkLocationBorough", "TitleCode", "TitleDescription", "LeaveStatusasofJune30", "BaseSalary", "PayBasis",
    "RegularHours", "RegularGrossPaid", "OTHours", "TotalOTPaid", "TotalOtherPay",
)
_RAW = {
    "FiscalYear": "fiscal_year", "PayrollNumber": "payroll_number", "AgencyName": "agency_name", "EmployeeID": "employee_id",
    "LastName": "last_name", "FirstName": "first_name", "AgencyStartDate": "agency_start_date",
    "WorkLocationBorough": "work_location_borough", "TitleCode": "title_code", "TitleDescription": "title_description",
    "LeaveStatusasofJune30": "leave_status", "BaseSalary": "base_salary", "PayBasis": "pay_basis",
    "RegularHours": "regular_hours", "RegularGrossPaid": "regular_gross_paid", "OTHours": "ot_hours",
    "TotalOTPaid": "total_ot_paid", "TotalOtherPay": "total_other_pay",
}
_MEASURES = ("BaseSalary", "RegularHours", "RegularGrossPaid", "OTHours", "TotalOTPaid", "TotalOtherPay")


def _canon_expr(c: str) -> str:
    if c == "AgencyID":
        return f"COALESCE({_na('agency_id')}, {_na('agency_code')})"
    return _na(_RAW[c])


NA_TOKEN_SCAN_SQL = (
    "SELECT src_file, line_no, " + ", ".join(f"{_canon_expr(c)} AS {c}" for c in _CANON) + " FROM pay_records"
)

ABS_MEASURES_SQL = (
    "SELECT src_file, line_no, "
    + ", ".join(f"abs(TRY_CAST(TRIM({_canon_expr(m)}) AS DECIMAL(10,2))) AS {m}" for m in _MEASURES)
    + " FROM pay_records"
)

TITLE_CASE_NAMES_SQL = f"""
SELECT src_file, line_no, {_title_duck('last_name')} AS LastName, {_title_duck('first_name')} AS FirstName FROM pay_records
"""

INITCAP_NAMES_SQL = f"""
SELECT src_file, line_no, {_title_duck('agency_name', '[\\pL\\pN]', '[^\\pL\\pN]')} AS AgencyName FROM agency_master
"""

PARSE_START_DATES_SQL = f"SELECT src_file, line_no, {_date_duck('agency_start_date')} AS AgencyStartDate FROM pay_records"

HEADER_DRIFT_REPORT_SQL = f"""
WITH h AS (
  SELECT src_file, header,
         list_transform(header, lambda x: CASE WHEN x = 'AgencyCode' THEN 'AgencyID' ELSE x END) AS hdr,
         [{', '.join("'" + c + "'" for c in _CANON)}] AS canon
  FROM pay_files WHERE kind = 'payroll'
)
SELECT src_file,
       list_contains(header, 'AgencyCode') AS renamed,
       list_filter(canon, lambda c: NOT list_contains(hdr, c)) AS missing,
       list_filter(hdr, lambda x: NOT list_contains(canon, x)) AS extra,
       list_filter(hdr, lambda x: list_contains(canon, x)) <> list_filter(canon, lambda c: list_contains(hdr, c)) AS reordered
FROM h
"""

ROUTE_MASTER_FILES_SQL = """
SELECT src_file,
       CASE kind WHEN 'employee_master' THEN 'staging_dim_employee' WHEN 'agency_master' THEN 'staging_dim_agency'
                 ELSE 'staging_dim_title' END AS target_table,
       CASE kind WHEN 'employee_master' THEN ['EmployeeID', 'FirstName', 'LastName', 'LeaveStatusasofJune30']
                 WHEN 'agency_master' THEN ['AgencyID', 'AgencyName', 'AgencyStartDate']
                 ELSE ['TitleCode', 'TitleDescription'] END AS columns
FROM pay_files WHERE kind IN ('employee_master', 'agency_master', 'title_master')
"""

DUPLICATE_MASTER_KEYS_SQL = f"""
WITH keys AS (
  SELECT 'employee' AS "table", src_file, {_int(_na('employee_id'))} AS key FROM employee_master
  UNION ALL SELECT 'agency', src_file, {_int(_na('agency_id'))} FROM agency_master
  UNION ALL SELECT 'title', src_file, {_int(_na('title_code'))} FROM title_master
)
SELECT "table", src_file, key, COUNT(*) - 1 AS repeats FROM keys GROUP BY "table", src_file, key HAVING COUNT(*) > 1
"""

DEDUP_MASTER_KEEP_FIRST_SQL = f"""
SELECT src_file, line_no, AgencyID, AgencyName FROM (
  SELECT src_file, line_no, {_int(_na('agency_id'), 'INTEGER')} AS AgencyID, {_na('agency_name')} AS AgencyName,
         row_number() OVER (PARTITION BY src_file, {_int(_na('agency_id'), 'INTEGER')} ORDER BY line_no) AS rk
  FROM agency_master
) WHERE rk = 1
"""

CLEAN_EMPLOYEE_MASTER_SQL = f"""
SELECT src_file, line_no, EmployeeID, LastName, FirstName FROM (
  SELECT e.src_file, e.line_no, {_int(_na('e.employee_id'), 'INTEGER')} AS EmployeeID,
         {_title_duck(_na('e.last_name'))} AS LastName, {_title_duck(_na('e.first_name'))} AS FirstName,
         row_number() OVER (PARTITION BY e.src_file, {_int(_na('e.employee_id'), 'INTEGER')} ORDER BY e.line_no) AS rk
  FROM employee_master e JOIN pay_files f ON f.src_file = e.src_file AND f.kind = 'employee_master'
   AND list_contains(f.header, 'EmployeeID') AND list_contains(f.header, 'LastName') AND list_contains(f.header, 'FirstName')
) WHERE rk = 1
"""

NULL_PROFILE_SQL = (
    "WITH lines AS (SELECT src_file, "
    + ", ".join(f"{_canon_expr(c)} AS {c}" for c in _CANON)
    + " FROM pay_records), per AS (SELECT src_file, COUNT(*) AS rows, "
    + ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in _CANON)
    + " FROM lines GROUP BY src_file) "
    + " UNION ALL ".join(
        f"SELECT src_file, '{c}' AS column, n_{c} AS nulls, rows, n_{c} * 100.0 / rows AS null_pct FROM per" for c in _CANON
    )
    + " UNION ALL SELECT src_file, '__total__', "
    + " + ".join(f"n_{c}" for c in _CANON)
    + ", rows, CAST(NULL AS DOUBLE) FROM per"
)


def _run_metrics_sql() -> str:
    from payforge.operators.cleaning_sql import FILE_VERDICTS_SQL

    master_missing = " + ".join(
        f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN 1 ELSE 0 END" for c in ("employee_id", "last_name", "first_name")
    )
    agency_missing = " + ".join(f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN 1 ELSE 0 END" for c in ("agency_id", "agency_name"))
    title_missing = " + ".join(
        f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN 1 ELSE 0 END" for c in ("title_code", "title_description")
    )
    pay_missing = " + ".join(f"CASE WHEN {_canon_expr(c)} IS NULL THEN 1 ELSE 0 END" for c in _CANON)
    fact_cols = "PayrollNumber, EmployeeID, AgencyID, TitleCode, FiscalYear, " + ", ".join(_MEASURES) + ", WorkLocationBorough"
    return f"""
WITH m AS (
  SELECT src_file, {_int(_na('employee_id'))} AS k, {master_missing} AS miss, 'e' AS t FROM employee_master
  UNION ALL SELECT src_file, {_int(_na('agency_id'))}, {agency_missing}, 'a' FROM agency_master
  UNION ALL SELECT src_file, {_int(_na('title_code'))}, {title_missing}, 't' FROM title_master
),
m_dups AS (SELECT COUNT(DISTINCT t || src_file) AS n FROM (SELECT t, src_file, k FROM m GROUP BY t, src_file, k HAVING COUNT(*) > 1)),
clean AS ({CLEAN_PAYROLL_RECORDS_SQL}),
staged_master AS (
  SELECT COUNT(*) AS n FROM (
    SELECT DISTINCT t, m.src_file, k FROM m JOIN pay_files f ON f.src_file = m.src_file AND f.kind LIKE '%_master'
  )
),
verdicts AS ({FILE_VERDICTS_SQL})
SELECT 'master' AS scope, 'files' AS metric, (SELECT COUNT(*) FROM pay_files WHERE kind LIKE '%_master') AS value
UNION ALL SELECT 'master', 'rows_extracted', (SELECT COUNT(*) FROM m)
UNION ALL SELECT 'master', 'missing_values', (SELECT SUM(miss) FROM m)
UNION ALL SELECT 'master', 'rows_cleaned', (SELECT n FROM staged_master)
UNION ALL SELECT 'master', 'rows_staged', (SELECT n FROM staged_master)
UNION ALL SELECT 'master', 'issues', (SELECT n FROM m_dups)
UNION ALL SELECT 'transaction', 'files', (SELECT COUNT(*) FROM pay_files WHERE kind = 'payroll')
UNION ALL SELECT 'transaction', 'rows_extracted', (SELECT COUNT(*) FROM pay_records)
UNION ALL SELECT 'transaction', 'missing_values', (SELECT SUM({pay_missing}) FROM pay_records)
UNION ALL SELECT 'transaction', 'rows_cleaned', (SELECT COUNT(*) FROM clean)
UNION ALL SELECT 'transaction', 'rows_staged', (SELECT COUNT(*) FROM (SELECT DISTINCT src_file, {fact_cols} FROM clean))
UNION ALL SELECT 'transaction', 'issues', (SELECT COUNT(*) FROM verdicts WHERE NOT accepted)
"""


RUN_METRICS_SQL = _run_metrics_sql()


def _clean_reports() -> dict[str, str]:
    from payforge.operators.cleaning_sql import CLEAN_PAYROLL_LINES_SQL

    records = f"(SELECT DISTINCT * EXCLUDE (line_no) FROM ({CLEAN_PAYROLL_LINES_SQL}))"
    out = {}
    out["EMPLOYEE_ATTRIBUTE_CONFLICTS_SQL"] = f"""
SELECT EmployeeID, COUNT(DISTINCT {{'f': FirstName, 'l': LastName}}) AS name_variants,
       COUNT(DISTINCT AgencyStartDate) AS start_date_variants
FROM ({CLEAN_PAYROLL_RECORDS_SQL}) WHERE EmployeeID IS NOT NULL
GROUP BY EmployeeID
HAVING COUNT(DISTINCT {{'f': FirstName, 'l': LastName}}) > 1 OR COUNT(DISTINCT AgencyStartDate) > 1
"""
    out["LEAVE_STATUS_CHANGES_SQL"] = f"""
SELECT EmployeeID, list_sort(list(DISTINCT LeaveStatusasofJune30)) AS statuses,
       COALESCE(list_sort(list(DISTINCT FiscalYear) FILTER (WHERE FiscalYear IS NOT NULL)), []) AS years
FROM ({CLEAN_PAYROLL_RECORDS_SQL}) WHERE EmployeeID IS NOT NULL AND LeaveStatusasofJune30 IS NOT NULL
GROUP BY EmployeeID HAVING COUNT(DISTINCT LeaveStatusasofJune30) >= 2
"""
    out["RESTATED_AGENCY_YEARS_SQL"] = f"""
SELECT AgencyID, FiscalYear, COUNT(*) AS late_rows, CAST(SUM(RegularGrossPaid) AS DECIMAL(20,2)) AS late_gross,
       COUNT(DISTINCT src_file) AS late_files
FROM {records} r
WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL AND landed_at >= make_timestamp(FiscalYear + 1, 7, 1, 0, 0, 0)
GROUP BY AgencyID, FiscalYear
"""
    parts = []
    for entity, key, table, raw in (
        ("employee", "EmployeeID", "employee_master", "employee_id"),
        ("agency", "AgencyID", "agency_master", "agency_id"),
        ("title", "TitleCode", "title_master", "title_code"),
    ):
        parts.append(f"""
SELECT '{entity}' AS entity,
       (SELECT COUNT(DISTINCT {key}) FROM ({CLEAN_PAYROLL_RECORDS_SQL})) AS payroll_keys,
       (SELECT COUNT(DISTINCT {_int(_na(raw))}) FROM {table}) AS master_keys,
       (SELECT COUNT(*) FROM (SELECT DISTINCT CAST({key} AS BIGINT) AS k FROM ({CLEAN_PAYROLL_RECORDS_SQL}) WHERE {key} IS NOT NULL) p
         WHERE k IN (SELECT {_int(_na(raw))} FROM {table} WHERE {_int(_na(raw))} IS NOT NULL)) AS matched""")
    out["MASTER_COVERAGE_SQL"] = (
        "SELECT entity, payroll_keys, master_keys, matched, "
        "CASE WHEN payroll_keys > 0 THEN matched * 100.0 / payroll_keys END AS coverage_pct FROM ("
        + " UNION ALL ".join(parts)
        + ")"
    )
    fields = ", ".join(RAW_VALUE_FIELDS)
    out["CROSS_FILE_DUPLICATES_SQL"] = f"""
WITH dc AS (SELECT DISTINCT src_file, {fields} FROM pay_records),
ids AS (SELECT src_file, dense_rank() OVER (ORDER BY {fields}) AS cid FROM dc)
SELECT a.src_file AS file_a, b.src_file AS file_b, COUNT(*) AS shared
FROM ids a JOIN ids b ON a.cid = b.cid AND a.src_file < b.src_file
GROUP BY a.src_file, b.src_file
"""
    out["MEASURE_STATS_SQL"] = " UNION ALL ".join(
        f"SELECT src_file, '{m}' AS measure, AVG(CAST({m} AS DOUBLE)) AS mean, STDDEV_SAMP(CAST({m} AS DOUBLE)) AS stddev "
        f"FROM ({CLEAN_PAYROLL_LINES_SQL}) GROUP BY src_file"
        for m in _MEASURES
    )
    return out


globals().update(_clean_reports())

AGENCY_NAME_CONFLICTS_SQL = f"""
WITH names AS (
  SELECT {_int(_na('agency_id'))} AS AgencyID, upper(trim({_na('agency_name')})) AS name, TRUE AS m FROM agency_master
  UNION ALL
  SELECT {_int(f"COALESCE({_na('agency_id')}, {_na('agency_code')})")}, upper(trim({_na('agency_name')})), FALSE FROM pay_records
)
SELECT AgencyID, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names, bool_or(m) AS in_master
FROM names WHERE AgencyID IS NOT NULL
GROUP BY AgencyID HAVING COUNT(DISTINCT name) >= 2
"""
