"""Per-file profiling of payroll lines: null counts, tiers, header checks and verdicts.

Every statistic is per landed file.  They all come from one aggregation of the
lines grouped by file, which Spark computes map-side first (partial
aggregation), so a file holding a large share of all rows does not land in one
task.  The result has one row per file and is joined back by broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.functions import sql_text as S
from payforge.schemas import (
    CANONICAL_COLUMNS,
    DROP_DENOMINATOR,
    FILL_DENOMINATOR,
    HEADER_RENAMES,
    MEASURES,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
)


def canonical_lines(pay_records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payroll lines as src_file, line_no and the 19 canonical columns, as strings.

    Missing-value tokens become null; AgencyID is agency_id, else agency_code.
    """
    cols = [F.col("src_file"), F.col("line_no"), *[F.col(k) for k in keep]]
    for c in CANONICAL_COLUMNS:
        if c == "AgencyID":
            e = f"COALESCE({S.na('agency_id')}, {S.na('agency_code')})"
        else:
            e = S.na(RAW_COLUMNS[c])
        cols.append(F.expr(f"{e} AS {c}"))
    return pay_records.select(*cols)


def renamed_header(header: str = "header"):
    """The header array with renamed variants (AgencyCode) mapped to canonical names."""

    def rename(x):
        out = x
        for old, new in HEADER_RENAMES.items():
            out = F.when(x == old, F.lit(new)).otherwise(out)
        return out

    return F.transform(F.col(header), rename)


def payroll_files(pay_files: DataFrame) -> DataFrame:
    """Payroll files with landing time, canonical header and a presence flag per canonical column."""
    f = pay_files.filter(F.col("kind") == "payroll").select(
        "src_file", "landed_at", F.col("header").alias("raw_header"), renamed_header().alias("header")
    )
    present = [F.expr(f"array_contains(header, {S.quote(c)}) AS present__{c}") for c in CANONICAL_COLUMNS]
    missing = _first([(f"NOT array_contains(header, {S.quote(c)})", S.quote(c)) for c in CANONICAL_COLUMNS])
    return f.select("*", *present, F.expr(f"{missing} AS missing_column"))


def line_counts(lines: DataFrame) -> DataFrame:
    """One row per file with lines: rows, null count per canonical column, unreadable numbers per numeric column."""
    aggs = ["COUNT(1) AS rows"]
    aggs += [f"COUNT_IF({c} IS NULL) AS nulls__{c}" for c in CANONICAL_COLUMNS]
    aggs += [f"COUNT_IF({S.bad_number(c)}) AS bad__{c}" for c in NUMERIC_COLUMNS]
    return lines.groupBy("src_file").agg(*[F.expr(a) for a in aggs])


def tier_sql(nulls: str, rows: str) -> str:
    """drop when nulls <= 5% of rows, fill when <= 10%, else reject (compared in integers)."""
    return (
        f"CASE WHEN {nulls} * {DROP_DENOMINATOR} <= {rows} THEN 'drop' "
        f"WHEN {nulls} * {FILL_DENOMINATOR} <= {rows} THEN 'fill' ELSE 'reject' END"
    )


def tier_of(nulls, rows):
    """Column form of `tier_sql`."""
    return (
        F.when(nulls * DROP_DENOMINATOR <= rows, F.lit("drop"))
        .when(nulls * FILL_DENOMINATOR <= rows, F.lit("fill"))
        .otherwise(F.lit("reject"))
    )


def _first(conditions: list[tuple[str, str]]) -> str:
    """SQL for the value of the first (condition, value) pair that holds, else null."""
    return "CASE " + " ".join(f"WHEN {cond} THEN {value}" for cond, value in conditions) + " END"


def file_profile(lines: DataFrame, files: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per payroll file (empty files included) with counts, tiers and the verdict.

    A column absent from the header counts as all null.  Rules in order, first
    failure wins: missing_column, empty, too_many_nulls, bad_measure.
    `counts` may be given in the layout of `line_counts` when already computed.
    """
    counts = line_counts(lines) if counts is None else counts
    df = files.join(counts, "src_file", "left")
    keep = [c for c in files.columns if c != "src_file"]
    out = ["src_file", *keep, "CAST(COALESCE(rows, 0) AS BIGINT) AS rows"]
    for c in CANONICAL_COLUMNS:
        out.append(
            f"CAST(CASE WHEN present__{c} THEN COALESCE(nulls__{c}, 0) ELSE COALESCE(rows, 0) END AS BIGINT) AS nulls__{c}"
        )
    out += [f"CAST(COALESCE(bad__{c}, 0) AS BIGINT) AS bad__{c}" for c in NUMERIC_COLUMNS]
    df = df.select(*[F.expr(e) for e in out])
    df = df.select("*", *[F.expr(f"{tier_sql(f'nulls__{c}', 'rows')} AS tier__{c}") for c in CANONICAL_COLUMNS])
    rejects = [(f"tier__{c} = 'reject'", S.quote(c)) for c in CANONICAL_COLUMNS]
    reject_pct = [(f"tier__{c} = 'reject'", f"nulls__{c} * 100.0 / rows") for c in CANONICAL_COLUMNS]
    bads = [(f"bad__{m} > 0", S.quote(m)) for m in MEASURES]
    df = df.select(
        "*",
        F.expr(f"{_first(rejects)} AS first_reject"),
        F.expr(f"CAST({_first(reject_pct)} AS DOUBLE) AS reject_pct"),
        F.expr(f"{_first(bads)} AS first_bad"),
    )
    reason = _first(
        [
            ("missing_column IS NOT NULL", "'missing_column'"),
            ("rows = 0", "'empty'"),
            ("first_reject IS NOT NULL", "'too_many_nulls'"),
            ("first_bad IS NOT NULL", "'bad_measure'"),
        ]
    )
    column = _first(
        [
            ("missing_column IS NOT NULL", "missing_column"),
            ("rows = 0", "CAST(NULL AS STRING)"),
            ("first_reject IS NOT NULL", "first_reject"),
            ("first_bad IS NOT NULL", "first_bad"),
        ]
    )
    df = df.select("*", F.expr(f"{reason} AS reason"), F.expr(f"{column} AS column"))
    return df.select(
        "*",
        F.expr("CASE WHEN reason = 'too_many_nulls' THEN reject_pct END AS null_pct"),
        F.expr("reason IS NULL AS accepted"),
    ).drop("first_reject", "reject_pct", "first_bad")


def header_drift(pay_files: DataFrame) -> DataFrame:
    """How each payroll file's header differs from the canonical columns after renaming."""
    canon = F.array(*[F.lit(c) for c in CANONICAL_COLUMNS])
    f = pay_files.filter(F.col("kind") == "payroll")
    h = renamed_header()
    renamed = F.exists("header", lambda x: x.isin(*HEADER_RENAMES.keys()))
    missing = F.filter(canon, lambda c: ~F.array_contains(h, c))
    extra = F.filter(h, lambda x: ~F.array_contains(canon, x))
    present_in_header_order = F.filter(h, lambda x: F.array_contains(canon, x))
    present_in_canon_order = F.filter(canon, lambda c: F.array_contains(h, c))
    return f.select(
        "src_file",
        F.coalesce(renamed, F.lit(False)).alias("renamed"),
        missing.alias("missing"),
        extra.alias("extra"),
        (present_in_header_order != present_in_canon_order).alias("reordered"),
    )
