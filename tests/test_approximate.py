import math

from pyspark.sql import functions as F

from payforge import jobs


def test_approx_headcount_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r.AgencyID, r.FiscalYear): r.employees for r in jobs.headcount_by_agency_year(spark, folder).collect()}
    approx = {(r.AgencyID, r.FiscalYear): r.employees_est for r in jobs.approx_headcount_by_agency(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    facts = jobs.build_fact_payroll(spark, folder).filter(F.col("TitleCode").isNotNull() & F.col("RegularGrossPaid").isNotNull())
    values = {}
    for r in facts.select("TitleCode", F.col("RegularGrossPaid").cast("double").alias("v")).collect():
        values.setdefault(r.TitleCode, []).append(r.v)
    got = {r.TitleCode: r for r in jobs.approx_pay_quantiles_by_title(spark, folder).collect()}
    assert got.keys() == values.keys()
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[code]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (code, q, est)
