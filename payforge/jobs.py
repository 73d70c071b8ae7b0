"""Job entry points: each takes a SparkSession and the folder of landed tables and returns a DataFrame.

The folder holds one Parquet dataset per landed table (pay_records,
pay_files, employee_master, agency_master, title_master, prior_employees,
prior_agency_totals).  Jobs that write tables (staging, dimensions, fact,
marts, alerts, metrics) write into a fresh run folder under the session's
warehouse directory unless a Warehouse is given, and return what they wrote,
read back.  The other jobs are lazy: nothing runs until the caller acts on the
returned DataFrame, except the small per-file statistics, which are computed
and checkpointed first so they can be broadcast with a known size.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.functions import parse_start_date, sql_initcap, title_case, to_int, to_measure, truncate
from payforge.operators.cleaning import kept_row, outlier_stats, replace_outliers
from payforge.operators.dedup import keep_first, repeated_keys
from payforge.operators.joins import SmallTable, anti_not_exists, anti_not_in, materialize
from payforge.operators.profiling import canonical_lines, header_drift
from payforge.operators.sequence import number_within
from payforge.plans import history, marts, quality, reports, workforce
from payforge.plans.expected_pay import expected_pay
from payforge.plans.ingest import clean_master, cut_feeds, master_lines, route_master_files, stage_masters, stage_payroll
from payforge.plans.pipeline import MART_KEYS, PayrollPipeline, stored_agency_totals
from payforge.plans.warehouse import (
    FACT_COLUMNS,
    agency_rows,
    build_dim_date,
    employee_rows,
    fact_content,
    fact_layout,
    fact_rows,
    load_dim_employee,
    stored_employees,
    title_rows,
    with_fiscal_date,
)
from payforge.schemas import (
    CANONICAL_COLUMNS,
    EMPLOYEE_FEED,
    FACT_FEED,
    MASTER_LAYOUTS,
    MEASURES,
    TEXT_COLUMNS,
)
from payforge.sources.csv_files import read_landed_csv
from payforge.sources.landed import Landed
from payforge.sources.warehouse import Warehouse

DEFAULT_REPORT_YEAR = 2023



class Batch:
    """Lazily built intermediate results of one load over a folder, without writing tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.landed = Landed(spark, folder)

    @cached_property
    def payroll(self):
        return stage_payroll(self.landed.pay_records, self.landed.pay_files)

    @property
    def cleaned(self):
        return self.payroll.cleaned

    @property
    def records(self) -> DataFrame:
        return self.cleaned.records

    @cached_property
    def masters(self) -> dict[str, DataFrame]:
        return stage_masters({k: self.landed.master(k) for k in MASTER_LAYOUTS}, self.landed.pay_files)

    def staged(self, feed: str) -> DataFrame:
        """Rows one run stages for a feed: master rows (if any) and payroll rows."""
        payroll = self.payroll.feeds[feed]
        if feed in self.masters:
            return self.masters[feed].unionByName(payroll)
        return payroll

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.spark)

    @cached_property
    def facts(self) -> DataFrame:
        return fact_rows(self.staged("fact"), self.dim_date)

    @cached_property
    def mart(self) -> DataFrame:
        return marts.payroll_by_agency(self.staged("fact"), self.staged("agency"))

    @cached_property
    def dim_employee(self) -> DataFrame:
        return load_dim_employee(self.staged("employee"), stored_employees(self.landed.prior_employees))

    @cached_property
    def dim_agency(self) -> DataFrame:
        return agency_rows(self.staged("agency"))

    @cached_property
    def dim_title(self) -> DataFrame:
        return title_rows(self.staged("title"))

    @cached_property
    def overtime_mart(self) -> DataFrame:
        return marts.overtime_by_employee(self.facts)


    def save_shared(self) -> Batch:
        """Write the payroll feeds and the facts once, for jobs that use them in several branches.

        The feeds are cut from written rows, so the lines are cleaned once and not once per feed.
        """
        rows = materialize(self.cleaned.rows)
        self.payroll.feeds = {name: materialize(feed) for name, feed in cut_feeds(rows).items()}
        self.facts = materialize(self.facts)
        return self


def _clean_columns(df: DataFrame) -> DataFrame:
    return df.select("src_file", *CANONICAL_COLUMNS)


# ---- raw lines and functions ------------------------------------------------------------


def na_token_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll lines as text with missing-value tokens turned into nulls, every line kept."""
    return canonical_lines(Landed(spark, folder).pay_records)


def coerce_numeric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and year of every payroll line as integers; non-numbers become null, rows stay."""
    lines = canonical_lines(Landed(spark, folder).pay_records)
    return lines.select("src_file", "line_no", *[to_int(c, "bigint").alias(c) for c in ("EmployeeID", "TitleCode", "AgencyID", "PayrollNumber", "FiscalYear")])


def abs_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The six measures of every payroll line as absolute two-decimal values."""
    lines = canonical_lines(Landed(spark, folder).pay_records)
    return lines.select("src_file", "line_no", *[F.abs(to_measure(m)).alias(m) for m in MEASURES])


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Employee names of every payroll line, title-cased per letter run."""
    pr = Landed(spark, folder).pay_records
    return pr.select("src_file", "line_no", title_case("last_name").alias("LastName"), title_case("first_name").alias("FirstName"))


def initcap_names(spark: SparkSession, folder: str) -> DataFrame:
    """Agency master names capitalized per run of letters and digits."""
    am = Landed(spark, folder).agency_master
    return am.select("src_file", "line_no", sql_initcap("agency_name").alias("AgencyName"))


def parse_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Agency start dates of every payroll line parsed from text; unparseable values become null."""
    pr = Landed(spark, folder).pay_records
    return pr.select("src_file", "line_no", parse_start_date("agency_start_date").alias("AgencyStartDate"))


def truncate_varchar(spark: SparkSession, folder: str) -> DataFrame:
    """Leave status cut to 10 characters and work district to 20, per payroll line."""
    pr = Landed(spark, folder).pay_records
    return pr.select(
        "src_file", "line_no", truncate("leave_status", 10).alias("LeaveStatusasofJune30"), truncate("work_location_borough", 20).alias("WorkLocationBorough")
    )


def distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_records(Landed(spark, folder).pay_records)


def fiscal_year_mode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fiscal_year_mode(Landed(spark, folder).pay_records)


def cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_file_duplicates(Landed(spark, folder).pay_records)


def agency_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    L = Landed(spark, folder)
    return reports.agency_name_conflicts(L.agency_master, L.pay_records)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(canonical_lines(Landed(spark, folder).pay_records))


# ---- files, headers and verdicts --------------------------------------------------------


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return header_drift(Landed(spark, folder).pay_files)


def route_master_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_master_files(Landed(spark, folder).pay_files)


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per landed file in the row table of its kind; 0 for files without lines."""
    L = Landed(spark, folder)
    tables = {"payroll": L.pay_records, **{k: L.master(k) for k in MASTER_LAYOUTS}}
    counts = reduce(
        DataFrame.unionByName,
        [df.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(k)) for k, df in tables.items()],
    )
    return L.pay_files.select("src_file", "kind").join(counts, ["src_file", "kind"], "left").select(
        "src_file", "kind", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def null_tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_tier_profile(Batch(spark, folder).cleaned.profile.df)


def file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.verdicts(Batch(spark, folder).cleaned.profile.df)


def quality_alerts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Alerts for files stopped by the null gate, appended to the alerts table and read back."""
    wh = warehouse or Warehouse(spark)
    alerts = quality.quality_alerts(Batch(spark, folder).cleaned.profile.df)
    wh.append(alerts, "quality_alerts")
    return wh.read("quality_alerts").select("src_file", "column", "null_pct", "subject")


# ---- null policy steps ------------------------------------------------------------------


def drop_sparse_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Lines non-null in every drop-tier column of their file (file rejection not applied)."""
    b = Batch(spark, folder)
    prof = b.cleaned.profile
    tiers = prof.side(prof.df.select("src_file", *[f"tier__{c}" for c in CANONICAL_COLUMNS]))
    return b.cleaned.lines.join(tiers, "src_file").filter(F.expr(kept_row())).select("src_file", "line_no")


def fill_unknown_strings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line and text column whose null is filled with UNKNOWN (fill tier of its file)."""
    b = Batch(spark, folder)
    prof = b.cleaned.profile
    tiers = prof.side(prof.df.select("src_file", *[f"tier__{c}" for c in TEXT_COLUMNS]))
    j = b.cleaned.lines.join(tiers, "src_file")
    filled = F.array(*[F.when(F.col(c).isNull() & (F.col(f"tier__{c}") == "fill"), F.lit(c)) for c in TEXT_COLUMNS])
    return j.select("src_file", "line_no", F.explode(F.array_compact(filled)).alias("column"))


def fill_numeric_means(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fill_means(Batch(spark, folder).cleaned)


def repair_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repaired_years(Batch(spark, folder).cleaned)


def measure_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.measure_stats(Batch(spark, folder).cleaned)


def replace_outlier_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose measures were replaced by the optional outlier rule, with the count replaced."""
    rows = Batch(spark, folder).cleaned.rows
    stats = SmallTable(outlier_stats(rows))
    out = replace_outliers(rows, stats.side()).filter(F.col("replaced") > 0)
    return out.select("src_file", *MEASURES, "replaced")


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    return quality.change_log(Batch(spark, folder).cleaned)


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_summary(Batch(spark, folder).cleaned)


def clean_payroll_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, standardized pay records of accepted files, distinct within each file."""
    return _clean_columns(Batch(spark, folder).records)


def sequential_payroll_id(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records numbered 1, 2, 3 within each file in order of their first line."""
    records = Batch(spark, folder).records.select("src_file", "line_no")
    return number_within(records, "src_file", "line_no", "seq")


def split_star(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows per file of each staging feed."""
    feeds = Batch(spark, folder).payroll.feeds
    parts = [df.groupBy("src_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts).select("src_file", "feed", "rows")


# ---- masters ----------------------------------------------------------------------------


def clean_employee_master(spark: SparkSession, folder: str) -> DataFrame:
    L = Landed(spark, folder)
    c = clean_master(L.employee_master, L.pay_files, "employee_master")
    return c.select("src_file", "line_no", "EmployeeID", "LastName", "FirstName")


def dedup_master_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First line per agency key in each agency master file (null keys one group)."""
    lines = master_lines(Landed(spark, folder).agency_master, "agency_master")
    return keep_first(lines, ["src_file", "AgencyID"], ["line_no"], ["AgencyName"]).select("src_file", "line_no", "AgencyID", "AgencyName")


def duplicate_master_keys(spark: SparkSession, folder: str) -> DataFrame:
    L = Landed(spark, folder)
    parts = []
    for kind, layout in MASTER_LAYOUTS.items():
        lines = master_lines(L.master(kind), kind).select("src_file", F.col(layout["key"]).cast("bigint").alias("key"))
        parts.append(repeated_keys(lines, ["src_file"], "key").select(F.lit(layout["entity"]).alias("table"), "src_file", "key", F.col("repeats").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def master_coverage(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return reports.master_coverage(b.records, {k: b.landed.master(k) for k in MASTER_LAYOUTS})


# ---- staging writes ---------------------------------------------------------------------


def ingest_master_files(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    return PayrollPipeline(spark, folder, warehouse).ingest_masters()


def ingest_payroll_files(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    staged = PayrollPipeline(spark, folder, warehouse).ingest_payroll()
    return staged.select("src_file", *FACT_FEED)


def run_metrics(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    p = PayrollPipeline(spark, folder, warehouse)
    p.ingest_masters()
    p.ingest_payroll()
    return p.wh.read("run_metrics").select("scope", "metric", "value")


def _employee_master_stage(spark: SparkSession, folder: str) -> DataFrame:
    L = Landed(spark, folder)
    return stage_masters({"employee_master": L.employee_master}, L.pay_files)["employee"].select(*EMPLOYEE_FEED)


def stage_append(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the cleaned employee master rows twice; table rows after each run."""
    wh = warehouse or Warehouse(spark)
    rows = _employee_master_stage(spark, folder)
    counts = []
    for run in (1, 2):
        wh.append(rows, "staging_dim_employee")
        counts.append((run, wh.read("staging_dim_employee").count()))
    return spark.createDataFrame(counts, "run int, rows bigint")


def stage_replace(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the staging table with the cleaned employee master rows, twice; the table after."""
    wh = warehouse or Warehouse(spark)
    rows = _employee_master_stage(spark, folder)
    for _ in (1, 2):
        wh.replace(rows, "staging_dim_employee")
    return wh.read("staging_dim_employee").select(*EMPLOYEE_FEED)


# ---- dimensions, fact and marts ---------------------------------------------------------


def _staged_pipeline(spark, folder, warehouse, masters=True) -> PayrollPipeline:
    p = PayrollPipeline(spark, folder, warehouse)
    if masters:
        p.ingest_masters()
    p.ingest_payroll()
    return p


def build_dim_employee(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    p = _staged_pipeline(spark, folder, warehouse)
    p.load_dim_employee()
    return p.wh.read("dim_employee").select("EmployeeID", "FirstName", "LastName", "LeaveStatusasofJune30")


def build_dim_agency(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    p = _staged_pipeline(spark, folder, warehouse)
    p.load_dim_agency()
    return p.wh.read("dim_agency").select("AgencyID", "AgencyName", "AgencyStartDate")


def build_dim_title(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    p = _staged_pipeline(spark, folder, warehouse)
    p.load_dim_title()
    return p.wh.read("dim_title").select("TitleCode", "TitleDescription")


def build_fact_payroll(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    p = _staged_pipeline(spark, folder, warehouse, masters=False)
    p.load_dim_date()
    p.load_fact()
    return p.fact()


def fact_content_key(spark: SparkSession, folder: str) -> DataFrame:
    return fact_content(Batch(spark, folder).payroll.feeds["fact"])


def fiscal_year_date_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per fiscal year with the DateID of the year's first calendar day."""
    b = Batch(spark, folder)
    facts = b.payroll.feeds["fact"].filter(F.col("PayrollNumber").isNotNull()).select(*FACT_FEED).distinct()
    looked = with_fiscal_date(facts, b.dim_date)
    return looked.groupBy("FiscalYear", "DateID").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def fact_table_layout(spark: SparkSession, folder: str, warehouse: Warehouse | None = None, year: int = 2020) -> DataFrame:
    """Write the fact partitioned by FiscalYear, sorted by agency and employee; read one year back."""
    wh = warehouse or Warehouse(spark)
    b = Batch(spark, folder)
    wh.append(fact_layout(materialize(b.facts)), "fact_payroll", partition_by=["FiscalYear"])
    return wh.read("fact_payroll").filter(F.col("FiscalYear") == year).select(*FACT_COLUMNS)


def payroll_by_agency_mart(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """This run's agency-year mart, upserted into the mart table and read back."""
    p = PayrollPipeline(spark, folder, warehouse, seed_prior=False)
    p.ingest_masters()
    p.ingest_payroll()
    p.merge_agency_mart()
    out = p.wh.read("payroll_aggregate_by_agency")
    return out.select(F.col("AgencyID").cast("int").alias("AgencyID"), *marts.MART_COLUMNS[1:])


def overtime_by_employee_mart(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    p = _staged_pipeline(spark, folder, warehouse, masters=False)
    p.load_dim_date()
    p.load_fact()
    p.merge_overtime_mart()
    return p.wh.read("overtime_by_employee_and_agency").select("EmployeeID", "AgencyID", "TitleCode", "TotalOTHours", "TotalOTPaid")


def filter_fiscal_year(spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return marts.filter_fiscal_year(Batch(spark, folder).mart, year)


def overtime_share_report(spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Agencies of one fiscal year ranked by overtime paid as a share of regular gross pay."""
    return marts.overtime_share(Batch(spark, folder).mart, year)


def run_payroll_etl(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    return PayrollPipeline(spark, folder, warehouse).run()


def load_csv_files(spark: SparkSession, paths: list[str] | str, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Load landed CSV files (see `read_landed_csv`) into an empty warehouse, masters to marts; the agency mart."""
    p = PayrollPipeline(spark, read_landed_csv(spark, paths, files), warehouse, seed_prior=False)
    p.run()
    out = p.wh.read("payroll_aggregate_by_agency")
    return out.select(F.col("AgencyID").cast("int").alias("AgencyID"), *marts.MART_COLUMNS[1:])


# ---- loads into stored tables -----------------------------------------------------------


def incremental_dim_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run 1 builds dim_title from the title master; run 2 inserts only unseen codes from payroll files."""
    wh = warehouse or Warehouse(spark)
    b = Batch(spark, folder)
    wh.insert_new(title_rows(b.masters["title"]), "dim_title", ["TitleCode"])
    wh.insert_new(title_rows(b.payroll.feeds["title"]), "dim_title", ["TitleCode"])
    return wh.read("dim_title").select("TitleCode", "TitleDescription")


def merge_employee_upsert(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert this run's employees into the stored employee dimension."""
    wh = warehouse or Warehouse(spark)
    b = Batch(spark, folder)
    prior = b.landed.prior_employees.select(
        F.col("employee_id").cast("bigint").alias("EmployeeID"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("leave_status").alias("LeaveStatusasofJune30"),
        F.col("loaded_at"),
    )
    wh.append(prior, "dim_employee")
    # Updated and inserted rows leave loaded_at open, typed like the stored column.
    stamp = prior.schema["loaded_at"].dataType
    source = employee_rows(b.staged("employee")).withColumn("loaded_at", F.lit(None).cast(stamp))
    wh.upsert(source, "dim_employee", ["EmployeeID"])
    return wh.read("dim_employee").select("EmployeeID", "FirstName", "LastName", "LeaveStatusasofJune30", "loaded_at")


def merge_agency_totals(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge this run's agency-year totals into the stored mart, replacing matched rows whole."""
    wh = warehouse or Warehouse(spark)
    b = Batch(spark, folder)
    wh.append(stored_agency_totals(b.landed.prior_agency_totals), "payroll_aggregate_by_agency")
    source = b.mart.withColumn("AgencyID", F.col("AgencyID").cast("bigint"))
    wh.upsert(source, "payroll_aggregate_by_agency", MART_KEYS)
    return wh.read("payroll_aggregate_by_agency").select(*marts.MART_COLUMNS)


def _staged_employee_keys(b: Batch) -> DataFrame:
    return b.staged("employee").select(F.col("EmployeeID").cast("bigint").alias("EmployeeID")).distinct()


def new_keys_not_exists(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    target = b.landed.prior_employees.select(F.col("employee_id").cast("bigint").alias("EmployeeID"))
    return anti_not_exists(_staged_employee_keys(b), target, ["EmployeeID"])


def new_keys_not_in(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    target = b.landed.prior_employees.select(F.col("employee_id").cast("bigint").alias("EmployeeID"))
    return anti_not_in(_staged_employee_keys(b), target, "EmployeeID")


# ---- checks over built tables -----------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    tables = {
        "dim_employee": (b.dim_employee, ["EmployeeID", "FirstName", "LastName", "LeaveStatusasofJune30"]),
        "dim_agency": (b.dim_agency, ["AgencyID", "AgencyName", "AgencyStartDate"]),
        "dim_title": (b.dim_title, ["TitleCode", "TitleDescription"]),
        "fact_payroll": (b.facts, ["PayrollID", "PayrollNumber", "EmployeeID", "AgencyID", "TitleCode", "DateID", *MEASURES]),
        "payroll_aggregate_by_agency": (b.mart, list(marts.MART_COLUMNS)),
    }
    return quality.check_not_null(tables)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder).save_shared()
    tables = {
        "dim_employee": (b.dim_employee, ["EmployeeID"]),
        "dim_agency": (b.dim_agency, ["AgencyID"]),
        "dim_title": (b.dim_title, ["TitleCode"]),
        "fact_payroll": (b.facts, ["PayrollID"]),
        "payroll_aggregate_by_agency": (b.mart, ["AgencyID", "FiscalYear"]),
        "overtime_by_employee_and_agency": (b.overtime_mart, ["EmployeeID", "AgencyID", "TitleCode"]),
    }
    return quality.check_unique(tables)


def check_accepted_years(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_years(Batch(spark, folder).mart)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder).save_shared()
    rel = [
        ("fact_payroll", b.facts, "EmployeeID", b.dim_employee, "EmployeeID"),
        ("fact_payroll", b.facts, "AgencyID", b.dim_agency, "AgencyID"),
        ("fact_payroll", b.facts, "TitleCode", b.dim_title, "TitleCode"),
        ("fact_payroll", b.facts, "DateID", b.dim_date, "DateID"),
        ("payroll_aggregate_by_agency", b.mart, "AgencyID", b.dim_agency, "AgencyID"),
        ("overtime_by_employee_and_agency", b.overtime_mart, "EmployeeID", b.dim_employee, "EmployeeID"),
        ("overtime_by_employee_and_agency", b.overtime_mart, "AgencyID", b.dim_agency, "AgencyID"),
    ]
    return quality.check_foreign_keys(rel)


# ---- reports ----------------------------------------------------------------------------


def employee_year_pay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employee_year_pay(Batch(spark, folder).facts)


def top_overtime_earners(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_overtime_earners(Batch(spark, folder).facts)


def agency_overtime_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agency_overtime_yoy(Batch(spark, folder).mart)


def borough_payroll_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_payroll_summary(Batch(spark, folder).facts)


def title_overtime_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return reports.title_overtime_summary(b.facts, b.dim_title)


def multi_agency_employees(spark: SparkSession, folder: str) -> DataFrame:
    return reports.multi_agency_employees(Batch(spark, folder).facts)


def leave_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leave_status_changes(Batch(spark, folder).records)


def employee_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employee_attribute_conflicts(Batch(spark, folder).records)


def headcount_by_agency_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headcount_by_agency_year(Batch(spark, folder).records)


def approx_headcount_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_headcount_by_agency(Batch(spark, folder).records)


def approx_pay_quantiles_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_pay_quantiles_by_title(Batch(spark, folder).facts)


def payroll_number_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payroll_number_summary(Batch(spark, folder).facts)


def pay_basis_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pay_basis_mix(Batch(spark, folder).records)


def restated_agency_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restated_agency_years(Batch(spark, folder).records)


def overtime_outlier_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overtime_outlier_records(Batch(spark, folder).facts)


def payroll_cost_by_title_year(spark: SparkSession, folder: str) -> DataFrame:
    """Pay cost per job title and fiscal year from the fact, with the title's description."""
    b = Batch(spark, folder)
    return reports.payroll_cost_by_title_year(b.facts, b.dim_title)


# ---- workforce --------------------------------------------------------------------------


def employee_tenure_bands(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.employee_tenure_bands(Batch(spark, folder).records)


def agency_workforce_flow(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.agency_workforce_flow(Batch(spark, folder).facts)


def payroll_cube_mart(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The drill-down mart of this run's facts, written and read back."""
    wh = warehouse or Warehouse(spark)
    wh.replace(workforce.payroll_cube(materialize(Batch(spark, folder).facts)), "payroll_cube")
    return wh.read("payroll_cube")


def expected_pay_model(spark: SparkSession, folder: str) -> DataFrame:
    return expected_pay(Batch(spark, folder).records)


# ---- history and lineage ----------------------------------------------------------------


def build_employee_history(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The history table of employees, written and read back."""
    wh = warehouse or Warehouse(spark)
    wh.replace(history.employee_history(Batch(spark, folder).records), "employee_history")
    return wh.read("employee_history")


def agency_totals_as_reported(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The agency mart as it stood after every load, written and read back."""
    wh = warehouse or Warehouse(spark)
    b = Batch(spark, folder)
    wh.replace(history.agency_totals_history(b.staged("fact"), b.staged("agency")), "agency_totals_history")
    return wh.read("agency_totals_history")


def trace_payroll_lines(spark: SparkSession, folder: str) -> DataFrame:
    return history.line_outcomes(Batch(spark, folder).cleaned)
