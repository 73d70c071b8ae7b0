"""Analytical reports over cleaned pay records, the fact table and the agency mart.

All reports are grouped aggregations.  Where a report needs a per-group norm
(outliers) or a ranking (top earners), the groups are reduced first and the
norm table is joined back by broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payforge.functions import content_digest, na_to_null, percentage, to_int
from payforge.operators.joins import SmallTable
from payforge.schemas import BROADCAST_MAX_ROWS, MASTER_LAYOUTS, RAW_VALUE_FIELDS


def _total(c: str):
    return F.sum(c).cast("decimal(20,2)")


def _zero_total(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")


def employee_year_pay(facts: DataFrame) -> DataFrame:
    """Regular, overtime and other pay and agencies per employee and fiscal year."""
    g = facts.filter(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID", "FiscalYear").agg(
        _zero_total("RegularGrossPaid").alias("regular_gross"),
        _zero_total("TotalOTPaid").alias("overtime"),
        _zero_total("TotalOtherPay").alias("other_pay"),
        F.count_distinct("AgencyID").cast("bigint").alias("agencies"),
    )
    total = (F.col("regular_gross") + F.col("overtime") + F.col("other_pay")).cast("decimal(20,2)")
    return g.select("EmployeeID", "FiscalYear", "regular_gross", "overtime", "other_pay", total.alias("total_pay"), "agencies")


def top_overtime_earners(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k employees with the most overtime pay per fiscal year (ties by lower EmployeeID).

    Employees are summed first; the ranking filter lets Spark keep only the
    top k per year inside each task before the rows shuffle by year.
    """
    sums = (
        facts.filter(F.col("EmployeeID").isNotNull() & F.col("FiscalYear").isNotNull())
        .groupBy("FiscalYear", "EmployeeID")
        .agg(_total("TotalOTPaid").alias("TotalOTPaid"))
    )
    w = Window.partitionBy("FiscalYear").orderBy(F.col("TotalOTPaid").desc_nulls_last(), F.col("EmployeeID").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("FiscalYear", F.col("rank").cast("int"), "EmployeeID", "TotalOTPaid")


def agency_overtime_yoy(mart: DataFrame) -> DataFrame:
    """Each agency-year's overtime pay next to the previous fiscal year's, with the change in percent."""
    cur = mart.filter(F.col("FiscalYear").isNotNull()).select("AgencyID", "FiscalYear", "TotalOTPaid")
    prev = cur.select("AgencyID", (F.col("FiscalYear") + 1).alias("FiscalYear"), F.col("TotalOTPaid").alias("prev_ot"))
    j = cur.join(prev, ["AgencyID", "FiscalYear"], "left")
    change = F.when(F.col("prev_ot") != 0, (F.col("TotalOTPaid").cast("double") - F.col("prev_ot").cast("double")) / F.col("prev_ot").cast("double") * 100.0)
    return j.select("AgencyID", "FiscalYear", "TotalOTPaid", F.col("prev_ot").cast("decimal(20,2)"), change.alias("change_pct"))


def borough_payroll_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("WorkLocationBorough", "FiscalYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        _total("RegularGrossPaid").alias("regular_gross"),
        _total("TotalOTPaid").alias("overtime"),
        F.count_distinct("EmployeeID").cast("bigint").alias("employees"),
    )


def title_overtime_summary(facts: DataFrame, dim_title: DataFrame) -> DataFrame:
    g = facts.filter(F.col("TitleCode").isNotNull()).groupBy("TitleCode", "FiscalYear").agg(
        _total("OTHours").alias("ot_hours"),
        _total("TotalOTPaid").alias("ot_paid"),
        F.count_distinct("EmployeeID").cast("bigint").alias("employees"),
    )
    return g.join(dim_title.select("TitleCode", "TitleDescription"), "TitleCode", "left").select(
        "TitleCode", "TitleDescription", "FiscalYear", "ot_hours", "ot_paid", "employees"
    )


def multi_agency_employees(facts: DataFrame) -> DataFrame:
    """Employees paid by two or more agencies in one fiscal year, with the sorted agency list."""
    pairs = (
        facts.filter(F.col("EmployeeID").isNotNull() & F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull())
        .select("EmployeeID", "FiscalYear", "AgencyID")
        .distinct()
    )
    g = pairs.groupBy("EmployeeID", "FiscalYear").agg(F.sort_array(F.collect_list("AgencyID")).alias("agencies"))
    return g.filter(F.size("agencies") >= 2)


def leave_status_changes(records: DataFrame) -> DataFrame:
    """Employees whose cleaned records carry two or more leave statuses."""
    base = records.filter(F.col("EmployeeID").isNotNull() & F.col("LeaveStatusasofJune30").isNotNull())
    statuses = base.select("EmployeeID", "LeaveStatusasofJune30").distinct().groupBy("EmployeeID").agg(
        F.sort_array(F.collect_list("LeaveStatusasofJune30")).alias("statuses")
    ).filter(F.size("statuses") >= 2)
    years = base.filter(F.col("FiscalYear").isNotNull()).select("EmployeeID", "FiscalYear").distinct().groupBy("EmployeeID").agg(
        F.sort_array(F.collect_list("FiscalYear")).alias("years")
    )
    return statuses.join(years, "EmployeeID", "left").select(
        "EmployeeID", "statuses", F.coalesce(F.col("years"), F.array().cast("array<int>")).alias("years")
    )


def employee_attribute_conflicts(records: DataFrame) -> DataFrame:
    base = records.filter(F.col("EmployeeID").isNotNull())
    names = base.select("EmployeeID", "FirstName", "LastName").distinct().groupBy("EmployeeID").agg(
        F.count(F.lit(1)).alias("name_variants")
    )
    dates = base.filter(F.col("AgencyStartDate").isNotNull()).select("EmployeeID", "AgencyStartDate").distinct().groupBy(
        "EmployeeID"
    ).agg(F.count(F.lit(1)).alias("start_date_variants"))
    j = names.join(dates, "EmployeeID", "left").select(
        "EmployeeID",
        F.col("name_variants").cast("bigint"),
        F.coalesce("start_date_variants", F.lit(0)).cast("bigint").alias("start_date_variants"),
    )
    return j.filter((F.col("name_variants") > 1) | (F.col("start_date_variants") > 1))


def headcount_by_agency_year(records: DataFrame) -> DataFrame:
    return records.groupBy("AgencyID", "FiscalYear").agg(F.count_distinct("EmployeeID").cast("bigint").alias("employees"))


def approx_headcount_by_agency(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct employees per agency and year.

    Uses the HLL sketch aggregate (Apache DataSketches), which keeps exact
    hash coupons while a group is small and has about 0.8% standard error at
    lgConfigK 14 when large.  The per-group sketches are built map-side and
    merged, like any partial aggregate.
    """
    sketch = F.hll_sketch_agg(F.col("EmployeeID").cast("bigint"), lg_config_k)
    return records.groupBy("AgencyID", "FiscalYear").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("employees_est")
    )


def approx_pay_quantiles_by_title(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of regular gross pay per title (rank error about n/accuracy)."""
    base = facts.filter(F.col("TitleCode").isNotNull() & F.col("RegularGrossPaid").isNotNull())
    q = F.percentile_approx(F.col("RegularGrossPaid").cast("double"), [0.5, 0.9], accuracy)
    g = base.groupBy("TitleCode").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return g.select("TitleCode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def payroll_number_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("AgencyID", "PayrollNumber", "FiscalYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        _total("RegularGrossPaid").alias("regular_gross"),
        _total("TotalOTPaid").alias("overtime"),
        _total("TotalOtherPay").alias("other_pay"),
        F.count_distinct("EmployeeID").cast("bigint").alias("employees"),
    )


def pay_basis_mix(records: DataFrame) -> DataFrame:
    return records.groupBy("AgencyID", "FiscalYear", "PayBasis").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), _total("BaseSalary").alias("base_salary")
    )


def restated_agency_years(records: DataFrame) -> DataFrame:
    """Agency-years with rows from files that landed on or after July 1 of the year after the fiscal year."""
    late = F.col("landed_at") >= F.make_timestamp_ntz(F.col("FiscalYear") + 1, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    rows = records.filter(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull() & late)
    return rows.groupBy("AgencyID", "FiscalYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        _total("RegularGrossPaid").alias("late_gross"),
        F.count_distinct("src_file").cast("bigint").alias("late_files"),
    )


def overtime_outlier_records(
    facts: DataFrame, min_rows: int = 30, z: float = 3.0, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Fact rows whose overtime pay exceeds their agency-year mean by more than `z` standard deviations."""
    base = facts.filter(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull() & F.col("TotalOTPaid").isNotNull())
    ot = F.col("TotalOTPaid").cast("double")
    norms = base.groupBy("AgencyID", "FiscalYear").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ot).alias("mean"), F.stddev_samp(ot).alias("sd")
    ).filter((F.col("n") >= min_rows) & (F.col("sd") > 0))
    norms = SmallTable(norms, max_broadcast_rows)
    j = base.join(norms.side(), ["AgencyID", "FiscalYear"])
    out = j.filter(ot > F.col("mean") + z * F.col("sd"))
    return out.select(
        "PayrollID", "EmployeeID", "AgencyID", "FiscalYear", "TotalOTPaid", ((ot - F.col("mean")) / F.col("sd")).alias("z")
    )


def master_coverage(records: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """Share of payroll keys per entity that the master files list.

    Payroll and master keys are tagged and grouped by key in one shuffle; the
    counts then follow from one more aggregation, without joining the sides.
    """
    parts = []
    for kind, layout in MASTER_LAYOUTS.items():
        key = layout["key"]
        pay = records.select(F.col(key).cast("bigint").alias("k"), F.lit(True).alias("p"), F.lit(False).alias("m"))
        mast = masters[kind].select(to_int(na_to_null(layout["raw"][0]), "bigint").alias("k"), F.lit(False).alias("p"), F.lit(True).alias("m"))
        keys = pay.unionByName(mast).filter(F.col("k").isNotNull()).groupBy("k").agg(F.max("p").alias("p"), F.max("m").alias("m"))
        stats = keys.agg(
            F.count_if("p").cast("bigint").alias("payroll_keys"),
            F.count_if("m").cast("bigint").alias("master_keys"),
            F.count_if(F.col("p") & F.col("m")).cast("bigint").alias("matched"),
        )
        parts.append(
            stats.select(
                F.lit(layout["entity"]).alias("entity"), "payroll_keys", "master_keys", "matched",
                percentage("matched", "payroll_keys").alias("coverage_pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def agency_name_conflicts(agency_master: DataFrame, pay_records: DataFrame) -> DataFrame:
    """Agencies with two or more distinct trimmed, upper-cased names across the master and payroll files."""
    m = agency_master.select(
        to_int(na_to_null("agency_id"), "bigint").alias("AgencyID"), F.upper(F.trim(na_to_null("agency_name"))).alias("name")
    ).withColumn("src", F.lit(1))
    p = pay_records.select(
        to_int(F.coalesce(na_to_null("agency_id"), na_to_null("agency_code")), "bigint").alias("AgencyID"),
        F.upper(F.trim(na_to_null("agency_name"))).alias("name"),
    ).withColumn("src", F.lit(0))
    both = m.unionByName(p).filter(F.col("AgencyID").isNotNull())
    names = both.filter(F.col("name").isNotNull()).select("AgencyID", "name").distinct().groupBy("AgencyID").agg(
        F.sort_array(F.collect_list("name")).alias("names")
    ).filter(F.size("names") >= 2)
    listed = m.filter(F.col("AgencyID").isNotNull()).select("AgencyID").distinct().withColumn("in_master", F.lit(True))
    return names.join(listed, "AgencyID", "left").select(
        "AgencyID", "names", F.coalesce("in_master", F.lit(False)).alias("in_master")
    )


def cross_file_duplicates(pay_records: DataFrame) -> DataFrame:
    """Pairs of files sharing identical lines, with the number of distinct shared contents.

    Each distinct content is reduced to the sorted set of files holding it;
    contents with the same file set are counted together, and only then is
    each file set expanded into its file pairs.  The pair expansion therefore
    grows with the number of distinct file sets, not with the number of lines.
    Digests stand for the contents, so whole lines do not move.
    """
    per_content = (
        pay_records.select("src_file", content_digest(*RAW_VALUE_FIELDS).alias("content"))
        .distinct()
        .groupBy("content")
        .agg(F.sort_array(F.collect_list("src_file")).alias("files"))
        .filter(F.size("files") >= 2)
    )
    per_set = per_content.groupBy("files").agg(F.count(F.lit(1)).alias("shared"))
    n = F.size("files")
    pair_idx = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(F.sequence(i + 1, n - 1), lambda j: F.struct(F.element_at("files", i + 1).alias("file_a"), F.element_at("files", j + 1).alias("file_b"))),
        )
    )
    pairs = per_set.select(F.explode(pair_idx).alias("p"), "shared").select("p.file_a", "p.file_b", "shared")
    return pairs.groupBy("file_a", "file_b").agg(F.sum("shared").cast("bigint").alias("shared"))


def distinct_records(pay_records: DataFrame) -> DataFrame:
    """Distinct raw lines per file (nulls equal): first line holding each and its number of copies.

    Lines are compared by the digest of their fields, so whole lines do not move.
    """
    lines = pay_records.select("src_file", "line_no", content_digest(*RAW_VALUE_FIELDS).alias("content"))
    return lines.groupBy("src_file", "content").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).cast("bigint").alias("copies")
    ).select("src_file", "first_line", "copies")


def fiscal_year_mode(pay_records: DataFrame) -> DataFrame:
    """Most frequent readable fiscal year per file (smallest on ties) with its count."""
    y = to_int(na_to_null("fiscal_year"), "bigint")
    counts = pay_records.select("src_file", y.alias("y")).filter(F.col("y").isNotNull()).groupBy("src_file", "y").count()
    best = counts.groupBy("src_file").agg(F.max(F.struct(F.col("count"), (-F.col("y")).alias("ny"))).alias("b"))
    return best.select("src_file", (-F.col("b.ny")).cast("bigint").alias("mode_year"), F.col("b.count").cast("bigint").alias("rows"))


def payroll_cost_by_title_year(facts: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Pay cost per job title and fiscal year: records, headcount, regular, overtime, other and total pay.

    Lets analysts compare what a title costs across agencies and years; the
    title description comes from the title dimension (null when absent).
    Totals are aggregated before the dimension joins, so only one row per
    title and year meets it.
    """
    g = facts.filter(F.col("TitleCode").isNotNull()).groupBy("TitleCode", "FiscalYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("EmployeeID").cast("bigint").alias("employees"),
        _zero_total("RegularGrossPaid").alias("regular_gross"),
        _zero_total("TotalOTPaid").alias("overtime"),
        _zero_total("TotalOtherPay").alias("other_pay"),
    )
    total = (F.col("regular_gross") + F.col("overtime") + F.col("other_pay")).cast("decimal(20,2)")
    return g.join(dim_title.select("TitleCode", "TitleDescription"), "TitleCode", "left").select(
        "TitleCode", "TitleDescription", "FiscalYear", "records", "employees", "regular_gross", "overtime", "other_pay",
        total.alias("total_pay"),
    )
