"""Ingest: clean landed master and payroll files and cut them into staging feeds.

Masters are routed by kind to their staging table, cleaned (numeric keys,
title-cased employee names, first line per key within a file) and aligned to
the staging columns.  Payroll files are cleaned under the per-file null policy
and split into employee, agency, title and fact feeds, each distinct within its
file.  Every staged row keeps its lineage (file, first line, landing time and
whether it came from a master or a payroll file), which fixes the order in
which rows "arrive" for the insert-only dimension loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.functions import na_to_null, title_case, to_int
from payforge.operators.cleaning import CleanedPayroll, clean_payroll
from payforge.operators.dedup import distinct_with_first, keep_first
from payforge.schemas import (
    AGENCY_FEED,
    BROADCAST_MAX_ROWS,
    COLUMN_TYPES,
    EMPLOYEE_FEED,
    FACT_FEED,
    MASTER_LAYOUTS,
    STAGING_TABLES,
    TITLE_FEED,
)

LINEAGE = ("src_file", "line_no", "landed_at", "origin")
ORIGIN_MASTER = 0
ORIGIN_PAYROLL = 1

FEEDS = {
    "employee": ("staging_dim_employee", EMPLOYEE_FEED),
    "agency": ("staging_dim_agency", AGENCY_FEED),
    "title": ("staging_dim_title", TITLE_FEED),
    "fact": ("staging_fact_payroll", FACT_FEED),
}


def route_master_files(pay_files: DataFrame) -> DataFrame:
    """Staging table and column list for every master file; payroll and unknown kinds are skipped."""
    route = None
    cols = None
    for kind, layout in MASTER_LAYOUTS.items():
        target = layout["target"]
        is_kind = F.col("kind") == kind
        route = F.when(is_kind, F.lit(target)) if route is None else route.when(is_kind, F.lit(target))
        arr = F.array(*[F.lit(c) for c in STAGING_TABLES[target]])
        cols = F.when(is_kind, arr) if cols is None else cols.when(is_kind, arr)
    return pay_files.filter(F.col("kind").isin(*MASTER_LAYOUTS)).select(
        "src_file", route.alias("target_table"), cols.alias("columns")
    )


def master_lines(master: DataFrame, kind: str) -> DataFrame:
    """Master lines with canonical names; NA tokens null; key read as an integer."""
    layout = MASTER_LAYOUTS[kind]
    cols = [F.col("src_file"), F.col("line_no")]
    for raw, name in zip(layout["raw"], layout["header"]):
        v = na_to_null(raw)
        if name == layout["key"]:
            v = to_int(v)
        elif kind == "employee_master":
            v = title_case(v)
        cols.append(v.alias(name))
    return master.select(*cols)


def usable_master_files(pay_files: DataFrame, kind: str) -> DataFrame:
    """Master files of `kind` whose header holds the key column; other columns they lack are null."""
    ok = F.array_contains("header", MASTER_LAYOUTS[kind]["key"])
    return pay_files.filter((F.col("kind") == kind) & ok).select("src_file", "landed_at")


def clean_master(master: DataFrame, pay_files: DataFrame, kind: str) -> DataFrame:
    """Cleaned master lines: first line per key within each file, nulls kept, with landing time.

    Keeping the first line per key leaves no whole-row repeats within a file.
    Files without the key column are skipped.
    """
    layout = MASTER_LAYOUTS[kind]
    lines = master_lines(master, kind)
    files = usable_master_files(pay_files, kind)
    # The file list is a scan of pay_files, whose on-disk size Spark knows and
    # checks against its broadcast threshold.
    lines = lines.join(files, "src_file")
    payload = [c for c in layout["header"] if c != layout["key"]] + ["landed_at"]
    return keep_first(lines, ["src_file", layout["key"]], ["line_no"], payload)


def staged_master(master: DataFrame, pay_files: DataFrame, kind: str) -> DataFrame:
    """Rows a master file appends to its staging table, aligned to the staging columns."""
    layout = MASTER_LAYOUTS[kind]
    cleaned = clean_master(master, pay_files, kind)
    target_cols = STAGING_TABLES[layout["target"]]
    sel = [
        (F.col(c) if c in cleaned.columns else F.lit(None)).cast(COLUMN_TYPES[c]).alias(c) for c in target_cols
    ]
    return cleaned.select(*sel, "src_file", "line_no", "landed_at", F.lit(ORIGIN_MASTER).alias("origin"))


@dataclass
class PayrollStaging:
    """Cleaned payroll files and the four staging feeds cut from them."""

    cleaned: CleanedPayroll
    feeds: dict[str, DataFrame]

    @property
    def verdicts(self) -> DataFrame:
        return self.cleaned.profile.df.select("src_file", "accepted", "reason", "column", "null_pct")


def feed_rows(records: DataFrame, columns) -> DataFrame:
    """Distinct `columns` rows per file, with the first line holding each and lineage columns."""
    return distinct_with_first(records, ["src_file", "landed_at", *columns]).select(
        *columns, "src_file", "line_no", "landed_at", F.lit(ORIGIN_PAYROLL).alias("origin")
    )


def cut_feeds(records: DataFrame) -> dict[str, DataFrame]:
    """The four staging feeds of cleaned payroll rows."""
    return {name: feed_rows(records, cols) for name, (_, cols) in FEEDS.items()}


def stage_payroll(
    pay_records: DataFrame,
    pay_files: DataFrame,
    *,
    outliers: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> PayrollStaging:
    """Clean every payroll file and cut the accepted ones into the four staging feeds."""
    cleaned = clean_payroll(pay_records, pay_files, outliers=outliers, max_broadcast_rows=max_broadcast_rows)
    return PayrollStaging(cleaned=cleaned, feeds=cut_feeds(cleaned.rows))


def stage_masters(masters: dict[str, DataFrame], pay_files: DataFrame) -> dict[str, DataFrame]:
    """Staging rows from each master kind, keyed by feed name (employee, agency, title)."""
    out = {}
    for kind, df in masters.items():
        feed = MASTER_LAYOUTS[kind]["entity"]
        out[feed] = staged_master(df, pay_files, kind)
    return out
