"""Reference SQL (DuckDB dialect) for the cleaned payroll records, used to test the Spark job.

It restates the per-file null policy directly in SQL over the landed tables
(registered as views named pay_records and pay_files), so the Spark plan and
this text can be compared row for row.  The SQL is generated from the column
lists once, at import, because the policy repeats the same expression per column.
"""

from __future__ import annotations

from payforge.schemas import (
    CANONICAL_COLUMNS,
    KEY_COLUMNS,
    MEASURES,
    NA_TOKENS,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    UPPER_COLUMNS,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _na(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({', '.join(_q(t) for t in NA_TOKENS)}) THEN NULL ELSE {expr} END"


def _num(c: str) -> str:
    return f"TRY_CAST(TRIM({c}) AS DECIMAL(38,6))"


def _title(expr: str) -> str:
    return f"array_to_string(list_transform(regexp_extract_all({expr}, '\\pL+|\\PL+'), lambda w: upper(w[1]) || lower(w[2:])), '')"


def _build(lineage: bool | None = False) -> str:
    """Cleaned records (lineage False), cleaned lines with lineage (True) or only the CTEs (None)."""
    cols = list(CANONICAL_COLUMNS)
    line_cols = []
    for c in cols:
        if c == "AgencyID":
            line_cols.append(f"COALESCE({_na('agency_id')}, {_na('agency_code')}) AS {c}")
        else:
            line_cols.append(f"{_na(RAW_COLUMNS[c])} AS {c}")
    stats = ["COUNT(*) AS n_rows"]
    stats += [f"COUNT(*) FILTER (WHERE {c} IS NULL) AS nul_{c}" for c in cols]
    stats += [f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {_num(c)} IS NULL) AS bad_{c}" for c in NUMERIC_COLUMNS]
    tiers = []
    for c in cols:
        nul = f"CASE WHEN list_contains(f.hdr, {_q(c)}) THEN COALESCE(s.nul_{c}, 0) ELSE COALESCE(s.n_rows, 0) END"
        tiers.append(
            f"CASE WHEN 20 * ({nul}) <= COALESCE(s.n_rows, 0) THEN 'drop' "
            f"WHEN 10 * ({nul}) <= COALESCE(s.n_rows, 0) THEN 'fill' ELSE 'reject' END AS t_{c}"
        )
    has_all = " AND ".join(f"list_contains(f.hdr, {_q(c)})" for c in cols)
    any_reject = " OR ".join(f"t_{c} = 'reject'" for c in cols)
    any_bad_measure = " OR ".join(f"bad_{m} > 0" for m in MEASURES)

    def surv(upto: int) -> str:
        conds = [f"(p.t_{c} <> 'drop' OR l.{c} IS NOT NULL)" for c in cols[:upto]]
        return " AND ".join(conds) if conds else "TRUE"

    mean_parts = []
    for i, c in enumerate(cols):
        if c in NUMERIC_COLUMNS:
            mean_parts.append(
                f"SUM(CASE WHEN {surv(i)} THEN {_num('l.' + c)} END) / COUNT(CASE WHEN {surv(i)} THEN {_num('l.' + c)} END) AS mean_{c}"
            )

    def fill_expr(c: str) -> str:
        return f"(l.{c} IS NULL AND p.t_{c} = 'fill' AND p.bad_{c} = 0)"

    year_val = (
        f"CASE WHEN {fill_expr('FiscalYear')} THEN CAST(round(m.mean_FiscalYear, 0) AS INTEGER) "
        f"ELSE TRY_CAST(round({_num('l.FiscalYear')}, 0) AS INTEGER) END"
    )
    kept = surv(len(cols))
    out = []
    for c in cols:
        raw = f"l.{c}"
        if c in KEY_COLUMNS:
            if c == "FiscalYear":
                out.append(f"CASE WHEN y.yv < 1900 OR y.yv > 2100 THEN mo.mode_year ELSE y.yv END AS {c}")
                continue
            v = (
                f"CASE WHEN {fill_expr(c)} THEN TRY_CAST(round(m.mean_{c}, 0) AS INTEGER) "
                f"ELSE TRY_CAST(round({_num(raw)}, 0) AS INTEGER) END"
            )
        elif c in MEASURES:
            v = (
                f"abs(CASE WHEN {fill_expr(c)} THEN CAST(round(m.mean_{c}, 2) AS DECIMAL(10,2)) "
                f"ELSE TRY_CAST({_num(raw)} AS DECIMAL(10,2)) END)"
            )
        else:
            filled = f"CASE WHEN {raw} IS NULL AND p.t_{c} = 'fill' THEN 'UNKNOWN' ELSE {raw} END"
            if c in NAME_COLUMNS:
                v = _title(filled)
            elif c in UPPER_COLUMNS:
                v = f"upper({filled})"
            elif c == "AgencyStartDate":
                fmts = ["%m/%d/%Y", "%m/%d/%Y %H:%M:%S", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S"]
                v = "CAST(COALESCE(" + ", ".join(f"try_strptime(TRIM({filled}), '{f}')" for f in fmts) + ") AS DATE)"
            else:
                v = filled
        out.append(f"{v} AS {c}")

    fill_counts = []
    for i, c in enumerate(cols):
        if c in NUMERIC_COLUMNS:
            fill_counts.append(f"COUNT(*) FILTER (WHERE {surv(i)} AND l.{c} IS NULL) AS filled_{c}")
    ctes = f"""
WITH files AS (
  SELECT src_file, landed_at,
         list_transform(header, lambda h: CASE WHEN h = 'AgencyCode' THEN 'AgencyID' ELSE h END) AS hdr
  FROM pay_files WHERE kind = 'payroll'
),
lines AS (
  SELECT src_file, line_no, {', '.join(line_cols)} FROM pay_records
),
stats AS (
  SELECT src_file, {', '.join(stats)} FROM lines GROUP BY src_file
),
profile AS (
  SELECT f.src_file, f.landed_at, COALESCE(s.n_rows, 0) AS n_rows, ({has_all}) AS has_all,
         {', '.join(f's.bad_{c}' for c in NUMERIC_COLUMNS)}, {', '.join(tiers)}
  FROM files f LEFT JOIN stats s USING (src_file)
),
plan AS (
  SELECT * FROM profile
  WHERE has_all AND n_rows > 0 AND NOT ({any_reject}) AND NOT ({any_bad_measure})
),
means AS (
  SELECT l.src_file, {', '.join(mean_parts)}
  FROM lines l JOIN plan p USING (src_file) GROUP BY l.src_file
),
years AS (
  SELECT l.src_file, l.line_no, {year_val} AS yv
  FROM lines l JOIN plan p USING (src_file) JOIN means m USING (src_file)
  WHERE {kept}
),
modes AS (
  SELECT src_file, yv AS mode_year FROM (
    SELECT src_file, yv, row_number() OVER (PARTITION BY src_file ORDER BY COUNT(*) DESC, yv ASC) AS rk
    FROM years WHERE yv IS NOT NULL GROUP BY src_file, yv
  ) WHERE rk = 1
),
fills AS (
  SELECT l.src_file, {', '.join(fill_counts)} FROM lines l JOIN plan p USING (src_file) GROUP BY l.src_file
)
"""
    if lineage is None:
        return ctes
    return ctes + f"""
SELECT {"l.src_file, p.landed_at, l.line_no" if lineage else "DISTINCT l.src_file"}, {', '.join(out)}
FROM lines l
JOIN plan p USING (src_file)
JOIN means m USING (src_file)
JOIN years y ON y.src_file = l.src_file AND y.line_no = l.line_no
LEFT JOIN modes mo ON mo.src_file = l.src_file
WHERE {kept}
"""


CLEAN_PAYROLL_RECORDS_SQL = _build()

# Kept cleaned lines before the per-file de-duplication, with landing time and line number.
CLEAN_PAYROLL_LINES_SQL = _build(lineage=True)

_POLICY_CTES = _build(lineage=None)

FILL_NUMERIC_MEANS_SQL = _POLICY_CTES + " UNION ALL ".join(
    f"SELECT p.src_file, {_q(c)} AS column, CAST(round(m.mean_{c}, 2) AS DECIMAL(10,2)) AS fill_value, "
    f"x.filled_{c} AS filled FROM plan p JOIN means m USING (src_file) JOIN fills x USING (src_file) "
    f"WHERE p.t_{c} = 'fill' AND p.bad_{c} = 0"
    for c in NUMERIC_COLUMNS
)

REPAIR_FISCAL_YEAR_SQL = _POLICY_CTES + """
SELECT y.src_file, y.yv AS original_year,
       CASE WHEN y.yv < 1900 OR y.yv > 2100 THEN mo.mode_year ELSE y.yv END AS repaired_year, COUNT(*) AS rows
FROM years y LEFT JOIN modes mo USING (src_file)
GROUP BY y.src_file, y.yv, mo.mode_year
"""


def _profile_sql() -> str:
    cols = list(CANONICAL_COLUMNS)
    line_cols = []
    for c in cols:
        if c == "AgencyID":
            line_cols.append(f"COALESCE({_na('agency_id')}, {_na('agency_code')}) AS {c}")
        else:
            line_cols.append(f"{_na(RAW_COLUMNS[c])} AS {c}")
    stats = ["COUNT(*) AS n_rows"] + [f"COUNT(*) FILTER (WHERE {c} IS NULL) AS nul_{c}" for c in cols]
    stats += [f"COUNT(*) FILTER (WHERE {m} IS NOT NULL AND {_num(m)} IS NULL) AS bad_{m}" for m in MEASURES]
    nulls = [
        f"CASE WHEN list_contains(f.hdr, {_q(c)}) THEN COALESCE(s.nul_{c}, 0) ELSE COALESCE(s.n_rows, 0) END AS n_{c}"
        for c in cols
    ]
    missing = "CASE " + " ".join(f"WHEN NOT list_contains(f.hdr, {_q(c)}) THEN {_q(c)}" for c in cols) + " END"
    first_reject = "CASE " + " ".join(f"WHEN 10 * n_{c} > n_rows THEN {_q(c)}" for c in cols) + " END"
    reject_pct = "CASE " + " ".join(f"WHEN 10 * n_{c} > n_rows THEN n_{c} * 100.0 / n_rows" for c in cols) + " END"
    first_bad = "CASE " + " ".join(f"WHEN COALESCE(s.bad_{m}, 0) > 0 THEN {_q(m)}" for m in MEASURES) + " END"
    return f"""
files AS (
  SELECT src_file, landed_at,
         list_transform(header, lambda h: CASE WHEN h = 'AgencyCode' THEN 'AgencyID' ELSE h END) AS hdr
  FROM pay_files WHERE kind = 'payroll'
),
lines AS (SELECT src_file, line_no, {', '.join(line_cols)} FROM pay_records),
stats AS (SELECT src_file, {', '.join(stats)} FROM lines GROUP BY src_file),
counted AS (
  SELECT f.src_file, COALESCE(s.n_rows, 0) AS n_rows, {missing} AS missing_column, {first_bad} AS first_bad,
         {', '.join(nulls)}
  FROM files f LEFT JOIN stats s USING (src_file)
),
profile AS (
  SELECT *, {first_reject} AS first_reject, {reject_pct} AS reject_pct,
         CASE WHEN missing_column IS NOT NULL THEN 'missing_column' WHEN n_rows = 0 THEN 'empty'
              WHEN {first_reject} IS NOT NULL THEN 'too_many_nulls' WHEN first_bad IS NOT NULL THEN 'bad_measure' END AS reason
  FROM counted
)
"""


PROFILE_CTES = _profile_sql()

FILE_VERDICTS_SQL = f"""
WITH {PROFILE_CTES}
SELECT src_file, reason IS NULL AS accepted, reason,
       CASE reason WHEN 'missing_column' THEN missing_column WHEN 'too_many_nulls' THEN first_reject
                   WHEN 'bad_measure' THEN first_bad END AS column,
       CASE WHEN reason = 'too_many_nulls' THEN reject_pct END AS null_pct
FROM profile
"""

QUALITY_ALERTS_SQL = f"""
WITH {PROFILE_CTES}
SELECT src_file, CASE WHEN reason = 'empty' THEN 'FiscalYear' ELSE first_reject END AS column,
       CASE WHEN reason = 'too_many_nulls' THEN reject_pct END AS null_pct,
       'Data Quality Issue Detected in ' || CASE WHEN reason = 'empty' THEN 'FiscalYear' ELSE first_reject END AS subject
FROM profile WHERE reason IN ('too_many_nulls', 'empty')
"""

NULL_TIER_PROFILE_SQL = f"""
WITH {PROFILE_CTES}
""" + " UNION ALL ".join(
    f"SELECT src_file, {_q(c)} AS column, n_{c} AS nulls, n_rows AS rows, n_{c} * 100.0 / n_rows AS null_pct, "
    f"CASE WHEN 20 * n_{c} <= n_rows THEN 'drop' WHEN 10 * n_{c} <= n_rows THEN 'fill' ELSE 'reject' END AS tier "
    f"FROM profile WHERE n_rows > 0"
    for c in CANONICAL_COLUMNS
)

SPLIT_STAR_SQL = f"""
WITH clean AS ({CLEAN_PAYROLL_RECORDS_SQL})
SELECT src_file, 'employee' AS feed, COUNT(*) AS rows FROM (
  SELECT DISTINCT src_file, EmployeeID, FirstName, LastName, LeaveStatusasofJune30 FROM clean) GROUP BY src_file
UNION ALL SELECT src_file, 'agency', COUNT(*) FROM (
  SELECT DISTINCT src_file, AgencyID, AgencyName, AgencyStartDate FROM clean) GROUP BY src_file
UNION ALL SELECT src_file, 'title', COUNT(*) FROM (SELECT DISTINCT src_file, TitleCode, TitleDescription FROM clean) GROUP BY src_file
UNION ALL SELECT src_file, 'fact', COUNT(*) FROM (
  SELECT DISTINCT src_file, PayrollNumber, EmployeeID, AgencyID, TitleCode, FiscalYear, BaseSalary, RegularHours,
         RegularGrossPaid, OTHours, TotalOTPaid, TotalOtherPay, WorkLocationBorough FROM clean) GROUP BY src_file
"""

CLEANING_SUMMARY_SQL = f"""
WITH {PROFILE_CTES},
clean AS ({CLEAN_PAYROLL_RECORDS_SQL}),
after AS (
  SELECT src_file, COUNT(*) AS rows_after,
         SUM({' + '.join(f'CASE WHEN {c} IS NULL THEN 1 ELSE 0 END' for c in CANONICAL_COLUMNS)}) AS remaining_nulls
  FROM clean GROUP BY src_file
)
SELECT p.src_file, p.n_rows AS rows_before, COALESCE(a.rows_after, 0) AS rows_after,
       p.n_rows - COALESCE(a.rows_after, 0) AS removed, COALESCE(a.remaining_nulls, 0) AS remaining_nulls
FROM profile p LEFT JOIN after a USING (src_file) WHERE p.reason IS NULL
"""

SEQUENTIAL_PAYROLL_ID_SQL = f"""
WITH lines_clean AS ({CLEAN_PAYROLL_LINES_SQL}),
firsts AS (
  SELECT src_file, MIN(line_no) AS line_no FROM lines_clean
  GROUP BY src_file, {', '.join(CANONICAL_COLUMNS)}
)
SELECT src_file, line_no, row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS seq FROM firsts
"""

_PROFILE_LINES = f"WITH {PROFILE_CTES}, tiers AS (SELECT src_file, " + ", ".join(
    f"CASE WHEN 20 * n_{c} <= n_rows THEN 'drop' WHEN 10 * n_{c} <= n_rows THEN 'fill' ELSE 'reject' END AS t_{c}"
    for c in CANONICAL_COLUMNS
) + " FROM profile)\n"

DROP_SPARSE_NULLS_SQL = _PROFILE_LINES + "SELECT l.src_file, l.line_no FROM lines l JOIN tiers t USING (src_file) WHERE " + " AND ".join(
    f"(t.t_{c} <> 'drop' OR l.{c} IS NOT NULL)" for c in CANONICAL_COLUMNS
)

FILL_UNKNOWN_STRINGS_SQL = _PROFILE_LINES + " UNION ALL ".join(
    f"SELECT l.src_file, l.line_no, {_q(c)} AS column FROM lines l JOIN tiers t USING (src_file) "
    f"WHERE l.{c} IS NULL AND t.t_{c} = 'fill'"
    for c in CANONICAL_COLUMNS
    if c not in NUMERIC_COLUMNS
)

REPLACE_OUTLIER_MEASURES_SQL = f"""
WITH rows AS ({CLEAN_PAYROLL_LINES_SQL}),
stats AS (
  SELECT src_file, {', '.join(f'AVG({m}) AS mean_{m}, STDDEV_SAMP(CAST({m} AS DOUBLE)) AS sd_{m}' for m in MEASURES)}
  FROM rows GROUP BY src_file
),
flagged AS (
  SELECT r.src_file, {', '.join(f'(r.{m} IS NOT NULL AND s.sd_{m} IS NOT NULL AND abs(CAST(r.{m} AS DOUBLE) - s.mean_{m}) > 2 * s.sd_{m}) AS far_{m}' for m in MEASURES)},
         {', '.join(f'r.{m}' for m in MEASURES)}, {', '.join(f's.mean_{m}' for m in MEASURES)}
  FROM rows r JOIN stats s USING (src_file)
)
SELECT src_file, {', '.join(f'CASE WHEN far_{m} THEN CAST(round(mean_{m}, 2) AS DECIMAL(10,2)) ELSE {m} END AS {m}' for m in MEASURES)},
       CAST({' + '.join(f'CAST(far_{m} AS INTEGER)' for m in MEASURES)} AS INTEGER) AS replaced
FROM flagged WHERE {' OR '.join(f'far_{m}' for m in MEASURES)}
"""


def _change_log_sql() -> str:
    cols = list(CANONICAL_COLUMNS)

    def surv(upto: int) -> str:
        conds = [f"(p.t_{c} <> 'drop' OR l.{c} IS NOT NULL)" for c in cols[:upto]]
        return " AND ".join(conds) if conds else "TRUE"

    kept = surv(len(cols))

    def filled(c: str) -> str:
        return f"(CASE WHEN l.{c} IS NULL AND p.t_{c} = 'fill' THEN 'UNKNOWN' ELSE l.{c} END)"

    entries = []  # (column, action, condition, value expression)
    for i, c in enumerate(cols):
        entries.append((c, "dropped_nulls", f"{surv(i)} AND p.t_{c} = 'drop' AND l.{c} IS NULL", "NULL"))
        if c in NUMERIC_COLUMNS:
            entries.append(
                (c, "filled_mean", f"{surv(i)} AND l.{c} IS NULL AND p.t_{c} = 'fill' AND p.bad_{c} = 0",
                 f"CAST(CAST(round(m.mean_{c}, 2) AS DECIMAL(10,2)) AS VARCHAR)")
            )
        else:
            entries.append((c, "filled_unknown", f"{surv(i)} AND l.{c} IS NULL AND p.t_{c} = 'fill'", "NULL"))
    for c in KEY_COLUMNS:
        entries.append((c, "coerced_to_null", f"{kept} AND l.{c} IS NOT NULL AND TRY_CAST(round({_num('l.' + c)}, 0) AS INTEGER) IS NULL", "NULL"))
    for m in MEASURES:
        signed = (
            f"(CASE WHEN l.{m} IS NULL AND p.t_{m} = 'fill' AND p.bad_{m} = 0 THEN CAST(round(m.mean_{m}, 2) AS DECIMAL(10,2)) "
            f"ELSE TRY_CAST({_num('l.' + m)} AS DECIMAL(10,2)) END)"
        )
        entries.append((m, "made_positive", f"{kept} AND {signed} < 0", "NULL"))
    entries.append(("FiscalYear", "replaced_year", f"{kept} AND (y.yv < 1900 OR y.yv > 2100)", "CAST(mo.mode_year AS VARCHAR)"))
    for c in NAME_COLUMNS:
        entries.append((c, "title_cased", f"{kept} AND {_title(filled(c))} <> {filled(c)}", "NULL"))
    for c in UPPER_COLUMNS:
        entries.append((c, "upper_cased", f"{kept} AND upper({filled(c)}) <> {filled(c)}", "NULL"))
    fmts = ["%m/%d/%Y", "%m/%d/%Y %H:%M:%S", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S"]
    d = filled("AgencyStartDate")
    parsed = "COALESCE(" + ", ".join(f"try_strptime(TRIM({d}), '{f}')" for f in fmts) + ")"
    entries.append(("AgencyStartDate", "date_unparsed", f"{kept} AND {d} IS NOT NULL AND {parsed} IS NULL", "NULL"))

    counts = ", ".join(f"COUNT(*) FILTER (WHERE {cond}) AS k{i}" for i, (_, _, cond, _) in enumerate(entries))
    values = ", ".join(f"ANY_VALUE({val}) AS v{i}" for i, (_, _, _, val) in enumerate(entries))
    unions = " UNION ALL ".join(
        f"SELECT src_file, {_q(c)} AS column, {_q(a)} AS action, v{i} AS value, k{i} AS rows FROM agg"
        for i, (c, a, _, _) in enumerate(entries)
    )
    return _POLICY_CTES + f""",
agg AS (
  SELECT l.src_file, {counts}, {values}, COUNT(*) FILTER (WHERE {kept}) AS kept_rows
  FROM lines l JOIN plan p USING (src_file) JOIN means m USING (src_file)
  LEFT JOIN years y ON y.src_file = l.src_file AND y.line_no = l.line_no
  LEFT JOIN modes mo ON mo.src_file = l.src_file
  GROUP BY l.src_file
),
dedup AS (SELECT src_file, COUNT(*) AS n FROM ({CLEAN_PAYROLL_RECORDS_SQL}) GROUP BY src_file),
log AS (
  {unions}
  UNION ALL SELECT a.src_file, '*', 'removed_duplicates', NULL, a.kept_rows - COALESCE(d.n, 0) FROM agg a LEFT JOIN dedup d USING (src_file)
)
SELECT * FROM log WHERE rows > 0
"""


CHANGE_LOG_SQL = _change_log_sql()
