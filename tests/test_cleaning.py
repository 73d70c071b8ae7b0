import collections
import datetime as dt
import re
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from payforge import jobs
from payforge.operators.cleaning import clean_payroll, pattern_counts
from payforge.operators.cleaning_sql import CLEAN_PAYROLL_RECORDS_SQL
from payforge.operators.profiling import canonical_lines
from payforge.plans import quality
from payforge.schemas import CANONICAL_COLUMNS
from tests.helpers import landed_tables, line, payroll_file

HEADER_WITH_CODE = tuple("AgencyCode" if c == "AgencyID" else c for c in CANONICAL_COLUMNS)

# Invented payroll lines (made up for the test): a case-only repeat, negatives,
# an impossible year and an impossible date.
GOLDEN = [
    ["2021", "1", "10", "PARKS & CHILDREN'S SVCS", "1", "O'NEIL", "ANN-MARIE", "9/12/2016", "Bronx", "100", "GARDENER", "ACTIVE", "50000", "per Annum", "1820", "48000", "100", "4000", "500"],
    ["2021", "1", "10", "PARKS & CHILDREN'S SVCS", "1", "o'neil", "ann-marie", "9/12/2016", "BRONX", "100", "GARDENER", "ACTIVE", "50000", "per Annum", "1820", "48000", "100", "4000", "500"],
    ["2021", "1", "10", "PARKS & CHILDREN'S SVCS", "2", "VALE JR", "TOM", "1/4/1999", "QUEENS", "100", "GARDENER", "ON SEPARATION LEAVE", "60000", "per Annum", "1820", "52000", "-20", "-1000", "-250"],
    ["9999", "2", "20", "HEALTH/HYGIENE", "3", "MOSS", "IDA", "2/30/2020", "BRONX", "200", "NURSE", "CEASED", "40", "per Hour", "1000", "40000", "200", "8000", "0"],
    ["2020", "2", "20", "HEALTH/HYGIENE", "4", "REED", "LEE", "3/1/2010", "BRONX", "200", "NURSE", "CEASED", "70000", "per Annum", "0", "0", "0", "0", "300"],
]


def test_golden_file(spark):
    pr, pf = landed_tables(spark, [payroll_file("g.csv", GOLDEN, header=HEADER_WITH_CODE)])
    c = clean_payroll(pr, pf)
    rows = sorted(c.records.select(*CANONICAL_COLUMNS).collect(), key=lambda r: (r.EmployeeID, r.FiscalYear))
    assert len(rows) == 4
    first = rows[0]
    assert (first.LastName, first.FirstName, first.WorkLocationBorough) == ("O'Neil", "Ann-Marie", "BRONX")
    vale = rows[1]
    assert (vale.OTHours, vale.TotalOTPaid, vale.TotalOtherPay) == (Decimal("20.00"), Decimal("1000.00"), Decimal("250.00"))
    moss = rows[2]
    assert moss.FiscalYear == 2021 and moss.AgencyStartDate is None
    assert rows[3].AgencyStartDate == dt.date(2010, 3, 1)
    assert rows[0].PayBasis == "PER ANNUM"


def _file_with_nulls(name, column, nulls, total=100):
    lines = [line(EmployeeID=str(i), **({column: None} if i < nulls else {})) for i in range(total)]
    return payroll_file(name, lines)


def test_null_tiers_drop_fill_fill_reject(spark):
    files = [_file_with_nulls(f"f{n}.csv", "LastName", n) for n in (5, 6, 10, 11)]
    pr, pf = landed_tables(spark, files)
    c = clean_payroll(pr, pf)
    prof = {r.src_file: r for r in c.profile.df.collect()}
    assert [prof[f"f{n}.csv"]["tier__LastName"] for n in (5, 6, 10, 11)] == ["drop", "fill", "fill", "reject"]
    assert prof["f11.csv"].reason == "too_many_nulls" and prof["f11.csv"].column == "LastName"
    counts = {r.src_file: r["count"] for r in c.records.groupBy("src_file").count().collect()}
    assert counts == {"f5.csv": 95, "f6.csv": 100, "f10.csv": 100}
    unknown = c.records.filter((F.col("src_file") == "f6.csv") & (F.col("LastName") == "Unknown")).count()
    assert unknown == 6


def test_fill_mean_sees_only_earlier_drops(spark):
    # 100 lines: RegularHours is 6% null (fill tier); LastName (before it) and
    # OTHours (after it) are 5% null (drop tier) on other lines.
    lines = []
    for i in range(100):
        over = {"EmployeeID": str(i), "RegularHours": str(i)}
        if i < 6:
            over["RegularHours"] = None
        elif i < 11:
            over["LastName"] = None
        elif i < 16:
            over["OTHours"] = None
        lines.append(line(**over))
    pr, pf = landed_tables(spark, [payroll_file("m.csv", lines)])
    means = {r.column: r for r in quality.fill_means(clean_payroll(pr, pf)).collect()}
    kept = [i for i in range(11, 100)]
    want = Decimal(sum(kept)) / len(kept)
    assert means["RegularHours"].fill_value == want.quantize(Decimal("0.01"))
    assert means["RegularHours"].filled == 6


def test_rejections_and_alerts(spark):
    header_only = payroll_file("empty.csv", [])
    missing = payroll_file("missing.csv", [line()], header=tuple(c for c in CANONICAL_COLUMNS if c != "TitleCode"))
    bad = payroll_file("bad.csv", [line(), line(EmployeeID="2", BaseSalary="1,250.00")])
    noisy = _file_with_nulls("noisy.csv", "FirstName", 20)
    clean = _file_with_nulls("clean.csv", "FirstName", 0, total=200)
    pr, pf = landed_tables(spark, [header_only, missing, bad, noisy, clean])
    c = clean_payroll(pr, pf)
    v = {r.src_file: (r.accepted, r.reason, r.column) for r in quality.verdicts(c.profile.df).collect()}
    assert v == {
        "empty.csv": (False, "empty", None),
        "missing.csv": (False, "missing_column", "TitleCode"),
        "bad.csv": (False, "bad_measure", "BaseSalary"),
        "noisy.csv": (False, "too_many_nulls", "FirstName"),
        "clean.csv": (True, None, None),
    }
    alerts = {r.src_file: (r.column, r.null_pct, r.subject) for r in quality.quality_alerts(c.profile.df).collect()}
    assert alerts == {
        "empty.csv": ("FiscalYear", None, "Data Quality Issue Detected in FiscalYear"),
        "noisy.csv": ("FirstName", 20.0, "Data Quality Issue Detected in FirstName"),
    }
    assert {r.src_file for r in c.records.select("src_file").distinct().collect()} == {"clean.csv"}


def test_year_repair_uses_mode_with_smallest_tie(spark):
    years = ["2020", "2020", "2021", "2021", "1899", "1900", "2100", "2101"]
    lines = [line(EmployeeID=str(i), FiscalYear=y) for i, y in enumerate(years)]
    pr, pf = landed_tables(spark, [payroll_file("y.csv", lines)])
    got = sorted((r.original_year, r.repaired_year) for r in quality.repaired_years(clean_payroll(pr, pf)).collect())
    assert got == [(1899, 2020), (1900, 1900), (2020, 2020), (2021, 2021), (2100, 2100), (2101, 2020)]


def test_clean_records_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ("pay_records", "pay_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(CLEAN_PAYROLL_RECORDS_SQL).fetchall()
    got = [tuple(r) for r in jobs.clean_payroll_records(spark, folder).collect()]

    def norm(r):
        return tuple(None if v is None else str(v) for v in r)

    assert collections.Counter(map(norm, got)) == collections.Counter(map(norm, want))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = jobs.clean_payroll_records(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.clean_payroll_records(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert collections.Counter(map(tuple, a)) == collections.Counter(map(tuple, b))


def test_java_compiles_the_final_projection(spark, capsys):
    c = clean_payroll(*landed_tables(spark, [payroll_file("g.csv", GOLDEN)]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan tells its code before it runs
    try:
        c.records.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # Java interprets longer methods


def test_first_scan_only_counts(spark):
    """Numbers are summed for filled columns alone, so the scan of all lines carries no sums."""
    pr, _ = landed_tables(spark, [payroll_file("g.csv", GOLDEN)])
    patterns = pattern_counts(canonical_lines(pr))
    assert patterns.columns == ["src_file", "mask", "unreadable", "y", "n"]
    assert sum(r.n for r in patterns.collect()) == len(GOLDEN)
