"""Data-quality and audit tables: profiles, verdicts, alerts, change log, summaries and checks.

Everything here is a small table derived by aggregation: per file, per column
or per key.  Checks over built tables group by the checked key first and only
then join, so a heavily referenced key costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.functions import sql_text as S
from payforge.operators.cleaning import (
    CleanedPayroll,
    filled_text,
    fills_number,
    fills_text,
    kept_after,
    kept_row,
    key_value,
    signed_measure,
    year_is_impossible,
)
from payforge.operators.profiling import tier_of
from payforge.schemas import (
    ACCEPTED_YEARS,
    CANONICAL_COLUMNS,
    KEY_COLUMNS,
    MEASURES,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    UPPER_COLUMNS,
)

ALERT_SUBJECT = "Data Quality Issue Detected in "


def _unpivot(df: DataFrame, ids: list[str], columns: list[str], prefix: str, name: str, value: str) -> DataFrame:
    """Long form of `prefix<column>` columns: one row per id and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"{prefix}{c}").alias(value)) for c in columns])
    return df.select(*ids, F.inline(pairs))


def null_profile(lines: DataFrame) -> DataFrame:
    """Null count and percentage per file and canonical column, plus a '__total__' row per file."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in CANONICAL_COLUMNS]
    per_file = lines.groupBy("src_file").agg(*aggs)
    total = reduce(lambda a, b: a + b, [F.col(f"n__{c}") for c in CANONICAL_COLUMNS])
    per_file = per_file.withColumn("n____total__", total)
    long = _unpivot(per_file, ["src_file", "rows"], [*CANONICAL_COLUMNS, "__total__"], "n__", "column", "nulls")
    pct = F.when(F.col("column") != "__total__", F.col("nulls") * 100.0 / F.col("rows"))
    return long.select(
        "src_file", "column", F.col("nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint").alias("rows"),
        pct.cast("double").alias("null_pct"),
    )


def null_tier_profile(profile: DataFrame) -> DataFrame:
    """Tier of every canonical column of every file with lines (absent columns count as all null)."""
    withlines = profile.filter(F.col("rows") > 0)
    long = _unpivot(withlines, ["src_file", "rows"], list(CANONICAL_COLUMNS), "nulls__", "column", "nulls")
    return long.select(
        "src_file",
        "column",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("nulls") * 100.0 / F.col("rows")).cast("double").alias("null_pct"),
        tier_of(F.col("nulls"), F.col("rows")).alias("tier"),
    )


def verdicts(profile: DataFrame) -> DataFrame:
    return profile.select("src_file", "accepted", "reason", "column", "null_pct")


def quality_alerts(profile: DataFrame) -> DataFrame:
    """One alert per file stopped by the null gate (too many nulls, or no lines at all)."""
    gated = profile.filter(F.col("reason").isin("too_many_nulls", "empty"))
    column = F.when(F.col("reason") == "empty", F.lit(CANONICAL_COLUMNS[0])).otherwise(F.col("column"))
    return gated.select(
        "src_file",
        column.alias("column"),
        F.when(F.col("reason") == "too_many_nulls", F.col("null_pct")).cast("double").alias("null_pct"),
        F.concat(F.lit(ALERT_SUBJECT), column).alias("subject"),
    )


def fill_means(cleaned: CleanedPayroll) -> DataFrame:
    """Per accepted file and fill-tier numeric column: the fill value and how many nulls it filled."""
    planned = cleaned.planned_lines()
    aggs = []
    earlier: list[str] = []
    for c in CANONICAL_COLUMNS:
        if c in NUMERIC_COLUMNS:
            aggs.append(F.expr(f"COUNT_IF({kept_after(earlier)} AND {c} IS NULL) AS filled__{c}"))
        earlier.append(c)
    counts = planned.groupBy("src_file").agg(*aggs)
    plan = cleaned.plan.df
    long_plan = plan.select(
        "src_file",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        (F.col(f"tier__{c}") == "fill").alias("is_fill"),
                        (F.col(f"bad__{c}") == 0).alias("numeric"),
                        F.col(f"fillvalue__{c}").alias("fill_value"),
                    )
                    for c in NUMERIC_COLUMNS
                ]
            )
        ),
    ).filter(F.col("is_fill") & F.col("numeric"))
    long_counts = _unpivot(counts, ["src_file"], list(NUMERIC_COLUMNS), "filled__", "column", "filled")
    return long_plan.join(long_counts, ["src_file", "column"], "left").select(
        "src_file", "column", F.col("fill_value").cast("decimal(10,2)").alias("fill_value"),
        F.coalesce(F.col("filled"), F.lit(0)).cast("bigint").alias("filled"),
    )


def change_log(cleaned: CleanedPayroll) -> DataFrame:
    """Per accepted file, column and cleaning action that changed at least one row, with rows affected.

    Drops and fills count rows at the moment the rule runs (after the drops of
    earlier columns); the later rules count kept rows before de-duplication.
    """
    planned = cleaned.planned_lines()
    kept = kept_row()
    entries = []  # (column, action, SQL condition counted, plan column holding the value)
    earlier: list[str] = []
    for c in CANONICAL_COLUMNS:
        surv = kept_after(earlier)
        entries.append((c, "dropped_nulls", f"{surv} AND tier__{c} = 'drop' AND {c} IS NULL", None))
        if c in TEXT_COLUMNS:
            entries.append((c, "filled_unknown", f"{surv} AND {fills_text(c)}", None))
        else:
            entries.append((c, "filled_mean", f"{surv} AND {fills_number(c)}", f"fillvalue__{c}"))
        earlier.append(c)
    for c in KEY_COLUMNS:
        entries.append((c, "coerced_to_null", f"{kept} AND {c} IS NOT NULL AND {S.integer(c)} IS NULL", None))
    for m in MEASURES:
        entries.append((m, "made_positive", f"{kept} AND ({signed_measure(m)}) < 0", None))
    entries.append(("FiscalYear", "replaced_year", f"{kept} AND {year_is_impossible(key_value('FiscalYear'))}", "mode_year"))
    for c in NAME_COLUMNS:
        v = f"({filled_text(c)})"
        entries.append((c, "title_cased", f"{kept} AND {S.title(v)} <> {v}", None))
    for c in UPPER_COLUMNS:
        v = f"({filled_text(c)})"
        entries.append((c, "upper_cased", f"{kept} AND upper({v}) <> {v}", None))
    v = f"({filled_text('AgencyStartDate')})"
    entries.append(("AgencyStartDate", "date_unparsed", f"{kept} AND {v} IS NOT NULL AND {S.start_date(v)} IS NULL", None))

    counts = planned.groupBy("src_file").agg(
        *[F.expr(f"COUNT_IF({cond}) AS k{i}") for i, (_, _, cond, _) in enumerate(entries)],
        F.expr(f"COUNT_IF({kept}) AS kept_rows"),
    )
    dup = cleaned.records.groupBy("src_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    counts = counts.join(dup, "src_file", "left")
    joined = counts.join(cleaned.plan.df, "src_file")
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(a).alias("action"),
            (F.col(v).cast("string") if v else F.lit(None).cast("string")).alias("value"),
            F.col(f"k{i}").cast("bigint").alias("rows"),
        )
        for i, (c, a, _, v) in enumerate(entries)
    ]
    structs.append(
        F.struct(
            F.lit("*").alias("column"),
            F.lit("removed_duplicates").alias("action"),
            F.lit(None).cast("string").alias("value"),
            (F.col("kept_rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("bigint").alias("rows"),
        )
    )
    return joined.select("src_file", F.inline(F.array(*structs))).filter(F.col("rows") > 0)


def cleaning_summary(cleaned: CleanedPayroll) -> DataFrame:
    """Per accepted file: lines before, rows after cleaning, rows removed and null cells left."""
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(c).isNull(), 1).otherwise(0) for c in CANONICAL_COLUMNS])
    after = cleaned.records.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows_after"), F.sum(nulls).alias("remaining_nulls")
    )
    files = cleaned.profile.df.filter("accepted").select("src_file", F.col("rows").alias("rows_before"))
    return files.join(after, "src_file", "left").select(
        "src_file",
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        (F.col("rows_before") - F.coalesce("rows_after", F.lit(0))).cast("bigint").alias("removed"),
        F.coalesce("remaining_nulls", F.lit(0)).cast("bigint").alias("remaining_nulls"),
    )


def measure_stats(cleaned: CleanedPayroll) -> DataFrame:
    """Mean and sample standard deviation of each measure per accepted file, before de-duplication."""
    aggs = []
    for m in MEASURES:
        aggs += [F.avg(F.col(m).cast("double")).alias(f"mean__{m}"), F.stddev_samp(F.col(m).cast("double")).alias(f"sd__{m}")]
    stats = cleaned.rows.groupBy("src_file").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"mean__{m}").alias("mean"), F.col(f"sd__{m}").alias("stddev")) for m in MEASURES])
    return stats.select("src_file", F.inline(pairs))


def repaired_years(cleaned: CleanedPayroll) -> DataFrame:
    """Per file and pre-repair year value: the repaired year and how many kept rows carried it."""
    planned = cleaned.planned_lines().filter(F.expr(kept_row()))
    y = key_value("FiscalYear")
    years = planned.select(
        "src_file",
        F.expr(f"CAST({y} AS INT) AS original_year"),
        F.expr(f"CAST(CASE WHEN {year_is_impossible(y)} THEN mode_year ELSE {y} END AS INT) AS repaired_year"),
    )
    return years.groupBy("src_file", "original_year").agg(
        F.first("repaired_year").alias("repaired_year"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def check_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Null count per declared not-null column of each built table; passed when zero."""
    parts = []
    for name, (df, cols) in tables.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("nulls")) for c in cols])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column", "nulls", (F.col("nulls") == 0).alias("passed"))


def check_unique(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values occurring more than once per table (rows with a null key column ignored)."""
    parts = []
    for name, (df, keys) in tables.items():
        nonnull = df.dropna(subset=keys)
        counted = nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_accepted_years(mart: DataFrame, accepted=ACCEPTED_YEARS) -> DataFrame:
    """Mart rows per fiscal year outside the accepted list; null years pass."""
    bad = mart.filter(F.col("FiscalYear").isNotNull() & ~F.col("FiscalYear").isin(*accepted))
    return bad.groupBy("FiscalYear").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def check_foreign_keys(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphan keys: (table, column, referencing rows) whose non-null key has no dimension row.

    Referencing rows are counted per key before the anti join, so each key
    value meets the dimension once.
    """
    parts = []
    for table, df, col, dim, dim_col in relations:
        refs = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("bigint").alias("key")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        keys = dim.select(F.col(dim_col).cast("bigint").alias("key")).filter(F.col("key").isNotNull()).distinct()
        orphans = refs.join(keys, "key", "left_anti")
        parts.append(orphans.select(F.lit(table).alias("table_name"), F.lit(col).alias("column"), "key", "rows"))
    return reduce(DataFrame.unionByName, parts)
