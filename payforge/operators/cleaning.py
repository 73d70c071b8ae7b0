"""Per-file cleaning of payroll lines under the null policy.

For each landed payroll file, alone:

1. Reject the file if its header lacks a canonical column, it has no lines,
   any column is over 10% null, or a measure holds text that is not a number.
2. Walk the columns in canonical order.  A column at most 5% null drops its
   null rows; a column over 5% and at most 10% null is filled: text columns
   with UNKNOWN, numeric ones with the mean of the rows kept by the drops of
   *earlier* columns (rounded like the column), unless the column holds text
   that is not a number.
3. Keys and the year become integers (non-numeric text becomes null),
   measures become absolute two-decimal values, impossible years become the
   file's most frequent year, names are title-cased per letter run, pay basis
   and district are upper-cased, start dates are parsed.
4. Repeated rows are removed within the file.

The work is two scans of the input and one shuffle of the rows.  The first
scan counts lines by file, null pattern (one bit per column), pattern of
unreadable numbers and integer year; that small table yields the per-file
counts and tiers and the year mode, because whether a line survives the drops
of some set of columns is a test on its pattern.  Files with numeric columns
to fill are read once more for the means of these columns.  The last scan is
the final projection with its de-duplication.  The per-file tables are materialized
and broadcast after a size check, so rows never shuffle by file and a very
large file is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.functions import sql_text as S
from payforge.operators.joins import SmallTable, materialize
from payforge.operators.profiling import canonical_lines, file_profile, payroll_files
from payforge.schemas import (
    BROADCAST_MAX_ROWS,
    CANONICAL_COLUMNS,
    COLUMN_TYPES,
    FILL_TEXT,
    KEY_COLUMNS,
    MEASURES,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    UPPER_COLUMNS,
    YEAR_MAX,
    YEAR_MIN,
)


# The rules below are SQL expression text over a line joined with its file's
# plan (tier__<col>, bad__<col>, fill__<col>, mode_year columns).


def kept_after(columns) -> str:
    """True when the row is non-null in every drop-tier column among `columns`."""
    conds = [f"(tier__{c} <> 'drop' OR {c} IS NOT NULL)" for c in columns]
    return "(" + " AND ".join(conds) + ")" if conds else "TRUE"


def kept_row() -> str:
    return kept_after(CANONICAL_COLUMNS)


def fills_text(c: str) -> str:
    return f"({c} IS NULL AND tier__{c} = 'fill')"


def fills_number(c: str) -> str:
    """The cell is null, its column is in the fill tier and holds only numbers."""
    return f"({c} IS NULL AND tier__{c} = 'fill' AND bad__{c} = 0)"


def filled_text(c: str) -> str:
    return f"CASE WHEN {fills_text(c)} THEN {S.quote(FILL_TEXT)} ELSE {c} END"


def key_value(c: str) -> str:
    """Integer value of a key or year cell after the fill step."""
    return f"CASE WHEN {c} IS NULL THEN CASE WHEN {fills_number(c)} THEN fill__{c} END ELSE {S.integer(c)} END"


def signed_measure(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN CASE WHEN {fills_number(c)} THEN fill__{c} END ELSE {S.measure(c)} END"


def year_is_impossible(y: str) -> str:
    return f"(({y}) < {YEAR_MIN} OR ({y}) > {YEAR_MAX})"


def cleaned_value(c: str) -> str:
    """Final cleaned value of canonical column `c` of a line joined with `line_rules`, as SQL text."""
    if c in TEXT_COLUMNS:
        v = f"COALESCE({c}, with__{c})"
        if c in NAME_COLUMNS:
            return S.title(f"({v})")
        if c in UPPER_COLUMNS:
            return f"upper({v})"
        if c == "AgencyStartDate":
            return S.start_date(f"({v})")
        return v
    number = S.integer(c) if c in KEY_COLUMNS else S.measure(c)
    v = f"CASE WHEN {c} IS NULL THEN with__{c} ELSE {number} END"
    if c == "FiscalYear":
        return f"CASE WHEN {year_is_impossible(v)} THEN mode_year ELSE {v} END"
    return v if c in KEY_COLUMNS else f"abs({v})"


def line_rules(plan: DataFrame) -> DataFrame:
    """What the plan says of a line, ready to use: per column whether a null drops the line, and else what fills it.

    The final projection reads these short columns.  With the plan's conditions spelled out for every cell, its
    compiled method grows beyond 8000 bytes, which Java then only interprets.
    """
    out = ["src_file", "landed_at", "mode_year"]
    for c in CANONICAL_COLUMNS:
        out.append(f"tier__{c} = 'drop' AS needs__{c}")
        if c in TEXT_COLUMNS:
            out.append(f"CASE WHEN tier__{c} = 'fill' THEN {S.quote(FILL_TEXT)} END AS with__{c}")
        else:
            out.append(f"CASE WHEN tier__{c} = 'fill' AND bad__{c} = 0 THEN fill__{c} END AS with__{c}")
    return plan.selectExpr(*out)


def _bit(c: str) -> int:
    return 1 << CANONICAL_COLUMNS.index(c)


def _flags(condition) -> str:
    """SQL for an integer with the bit of every canonical column set whose `condition(column)` holds."""
    return "CAST(" + " + ".join(condition(c) for c in CANONICAL_COLUMNS) + " AS INT)"


def pattern_counts(lines: DataFrame) -> DataFrame:
    """Number of lines by file, null pattern, pattern of unreadable numbers and integer fiscal year.

    Both patterns have one bit per canonical column.  This one scan carries
    what the per-file tiers and the year mode need: whether a line survives the
    drops of some set of columns is a test on its null pattern.  The grouping
    only counts, is combined map-side, and its result is far smaller than the
    input.
    """
    unreadable = " + ".join(f"CASE WHEN {S.bad_number(c)} THEN {_bit(c)} ELSE 0 END" for c in NUMERIC_COLUMNS)
    grouped = lines.select(
        "src_file",
        F.expr(f"{_flags(lambda c: f'CASE WHEN {c} IS NULL THEN {_bit(c)} ELSE 0 END')} AS mask"),
        F.expr(f"CAST({unreadable} AS INT) AS unreadable"),
        F.expr(f"{S.integer('FiscalYear')} AS y"),
    )
    return grouped.groupBy("src_file", "mask", "unreadable", "y").agg(F.expr("COUNT(1) AS n"))


def counts_from_patterns(patterns: DataFrame) -> DataFrame:
    """Per-file counts in the layout of `line_counts`, from the pattern table."""
    aggs = ["SUM(n) AS rows"]
    aggs += [f"SUM(CASE WHEN (mask & {_bit(c)}) <> 0 THEN n ELSE 0 END) AS nulls__{c}" for c in CANONICAL_COLUMNS]
    aggs += [f"SUM(CASE WHEN (unreadable & {_bit(c)}) <> 0 THEN n ELSE 0 END) AS bad__{c}" for c in NUMERIC_COLUMNS]
    return patterns.groupBy("src_file").agg(*[F.expr(a) for a in aggs])


def _fills_mean(c: str) -> str:
    """SQL over the plan: nulls of numeric column `c` are filled with its mean."""
    return f"(tier__{c} = 'fill' AND bad__{c} = 0)"


def fill_means(pay_records: DataFrame, accepted: DataFrame, profile: SmallTable) -> DataFrame:
    """Per accepted file, the mean of each numeric column whose nulls are filled with it; null for the others.

    A mean covers lines non-null in every drop-tier column before it (its own
    drops and later ones do not count).  Only the lines of files with such a
    column are read as numbers, and only in the columns that are filled somewhere.
    """
    used = accepted.agg(*[F.expr(f"COALESCE(BOOL_OR{_fills_mean(c)}, FALSE) AS {c}") for c in NUMERIC_COLUMNS]).first()
    filled = [c for c in NUMERIC_COLUMNS if used[c]]
    absent = [F.lit(None).cast("decimal(38,10)").alias(f"mean__{c}") for c in NUMERIC_COLUMNS if c not in filled]
    if not filled:
        return accepted.select("src_file", *absent).distinct()
    tiers = accepted.filter(" OR ".join(_fills_mean(c) for c in filled)).select(
        "src_file", *[f"tier__{c}" for c in CANONICAL_COLUMNS], *[f"bad__{c}" for c in filled]
    )
    # Joined first, so that the cells of other files are not looked at.
    kept = tuple(c for c in tiers.columns if c != "src_file")
    lines = canonical_lines(pay_records.join(profile.side(tiers), "src_file"), kept)
    sums = []
    for c in filled:
        counted = f"{_fills_mean(c)} AND {kept_after(CANONICAL_COLUMNS[: CANONICAL_COLUMNS.index(c)])}"
        value = f"CASE WHEN {counted} THEN {S.num(c)} END"
        sums += [F.expr(f"TRY_SUM({value}) AS s__{c}"), F.expr(f"COUNT({value}) AS k__{c}")]
    means = [
        F.expr(f"try_divide(TRY_CAST(s__{c} AS DECIMAL(38,10)), CAST(k__{c} AS DECIMAL(20,0))) AS mean__{c}") for c in filled
    ]
    return lines.groupBy("src_file").agg(*sums).select("src_file", *means, *absent)


def _drop_bits(columns) -> str:
    """SQL for the bits of the drop-tier columns among `columns` (per file, from the plan)."""
    parts = [f"CASE WHEN tier__{c} = 'drop' THEN {_bit(c)} ELSE 0 END" for c in columns]
    return "(" + " + ".join(parts) + ")" if parts else "0"


def year_modes(patterns: DataFrame, plan_side: DataFrame) -> DataFrame:
    """Most frequent fiscal year per accepted file, from the pattern table.

    It is taken over kept lines after the year fill, impossible years included,
    smallest year on ties.
    """
    kept = patterns.join(plan_side, "src_file").filter(f"(mask & {_drop_bits(CANONICAL_COLUMNS)}) = 0")
    year = f"CASE WHEN (mask & {_bit('FiscalYear')}) <> 0 THEN CASE WHEN {_fills_mean('FiscalYear')} THEN fill__FiscalYear END ELSE y END"
    per_year = kept.select("src_file", "n", F.expr(f"{year} AS yv")).filter("yv IS NOT NULL").groupBy("src_file", "yv")
    best = per_year.agg(F.sum("n").alias("n")).groupBy("src_file").agg(F.expr("MAX(named_struct('n', n, 'neg_y', -yv)) AS best"))
    return best.select("src_file", F.expr("TRY_CAST(-best.neg_y AS INT) AS mode_year"))


@dataclass
class CleanedPayroll:
    """Results of cleaning a set of payroll files.

    profile: one row per payroll file with counts, tiers and verdict (materialized).
    plan: one row per accepted file with tiers, fill values and year mode (materialized).
    lines: canonical string lines (src_file, line_no, 19 columns), NA tokens nulled.
    rows: cleaned rows of accepted files before de-duplication, with line_no and landed_at.
    records: cleaned rows made distinct per file, with the first line_no and copies.
    """

    profile: SmallTable
    plan: SmallTable
    lines: DataFrame
    rows: DataFrame
    records: DataFrame

    def planned_lines(self) -> DataFrame:
        """Lines of accepted files joined with their file's plan."""
        return self.lines.join(self.plan.side(), "src_file")


def outlier_stats(rows: DataFrame) -> DataFrame:
    """Per file: mean and sample standard deviation of each measure over cleaned rows."""
    aggs = []
    for m in MEASURES:
        aggs += [F.avg(m).alias(f"omean__{m}"), F.stddev_samp(m).alias(f"osd__{m}")]
    return rows.groupBy("src_file").agg(*aggs)


def replace_outliers(rows: DataFrame, stats_side: DataFrame) -> DataFrame:
    """Measures more than two standard deviations from their file mean become the mean (two decimals)."""
    df = rows.join(stats_side, "src_file")
    out = [F.col(c) for c in rows.columns if c not in MEASURES]
    flags = []
    for m in MEASURES:
        mean, sd = F.col(f"omean__{m}"), F.col(f"osd__{m}")
        far = F.col(m).isNotNull() & sd.isNotNull() & (F.abs(F.col(m) - mean) > 2 * sd)
        out.append(F.when(far, F.round(mean, 2).cast("decimal(10,2)")).otherwise(F.col(m)).alias(m))
        flags.append(F.when(far, 1).otherwise(0))
    replaced = flags[0]
    for f in flags[1:]:
        replaced = replaced + f
    return df.select(*out, replaced.cast("int").alias("replaced"))


def clean_payroll(
    pay_records: DataFrame,
    pay_files: DataFrame,
    *,
    outliers: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> CleanedPayroll:
    """Validate and clean every landed payroll file; see the module docstring for the rules.

    `outliers=True` also replaces measures far from their file mean (off by default).
    """
    lines = canonical_lines(pay_records)
    files = payroll_files(pay_files)
    patterns = materialize(pattern_counts(lines))
    profile = SmallTable(file_profile(lines, files, counts_from_patterns(patterns)), max_broadcast_rows)

    accepted = profile.df.filter("accepted").select(
        "src_file", "landed_at", *[f"tier__{c}" for c in CANONICAL_COLUMNS], *[f"bad__{c}" for c in NUMERIC_COLUMNS]
    )
    fills = []
    for c in NUMERIC_COLUMNS:
        m = F.col(f"mean__{c}")
        fill = F.round(m, 0).try_cast("int") if c in KEY_COLUMNS else F.round(m, 2).try_cast("decimal(10,2)")
        fills += [fill.alias(f"fill__{c}"), F.round(m, 2).try_cast("decimal(10,2)").alias(f"fillvalue__{c}")]
    means = fill_means(pay_records, accepted, profile)
    filled = SmallTable(accepted.join(means, "src_file", "left").select(*accepted.columns, *fills), max_broadcast_rows)
    plan = SmallTable(filled.df.join(year_modes(patterns, filled.side()), "src_file", "left"), max_broadcast_rows)

    # Lines of rejected files go before their cells are looked at.
    usable = canonical_lines(pay_records.join(plan.side(plan.df.select("src_file")), "src_file", "left_semi"))
    planned = usable.join(plan.side(line_rules(plan.df)), "src_file")
    complete = " AND ".join(f"({c} IS NOT NULL OR NOT needs__{c})" for c in CANONICAL_COLUMNS)
    rows = planned.filter(complete).select(
        "src_file",
        "line_no",
        "landed_at",
        *[F.expr(f"CAST({cleaned_value(c)} AS {COLUMN_TYPES[c]}) AS {c}") for c in CANONICAL_COLUMNS],
    )
    if outliers:
        stats = SmallTable(outlier_stats(rows), max_broadcast_rows)
        rows = replace_outliers(rows, stats.side()).drop("replaced")
    records = rows.groupBy("src_file", "landed_at", *CANONICAL_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")
    )
    return CleanedPayroll(profile=profile, plan=plan, lines=lines, rows=rows, records=records)
