import collections
import random

import duckdb
import pandas as pd

from payforge.operators.cleaning import clean_payroll
from payforge.operators.cleaning_sql import CLEAN_PAYROLL_RECORDS_SQL, FILL_NUMERIC_MEANS_SQL, REPAIR_FISCAL_YEAR_SQL
from payforge.plans import quality
from payforge.schemas import CANONICAL_COLUMNS
from tests.helpers import PAY_RECORD_FIELDS, landed_tables, line, payroll_file


def random_files(seed: int):
    """Invented payroll files (made up for the test) with random null shares, junk keys and odd years."""
    rnd = random.Random(seed)
    files = []
    for f in range(5):
        n = rnd.randint(120, 200)
        rates = {c: rnd.choice([0.0, 0.0, 0.02, 0.035, 0.06, 0.075]) for c in CANONICAL_COLUMNS}
        if rnd.random() < 0.2:
            rates[rnd.choice(CANONICAL_COLUMNS)] = 0.2
        lines = []
        for i in range(n):
            over = {
                "EmployeeID": str(rnd.randint(1, 40)),
                "AgencyID": rnd.choice(["10", "20", " 30 ", "40.0"]),
                "FiscalYear": rnd.choice(["2020", "2021", "2021", "9999", "1899", "2100", "2020.6"]),
                "TitleCode": rnd.choice(["100", "200", "T300", "1e2"]),
                "LastName": rnd.choice(["O'NEIL", "vale jr", "MUÑOZ", "3RD"]),
                "PayBasis": rnd.choice(["per Annum", "per Hour"]),
                "AgencyStartDate": rnd.choice(["9/12/2016", "2/30/2019", "2010-03-01", "junk"]),
                "RegularHours": f"{rnd.uniform(-50, 2000):.3f}",
                "OTHours": f"{rnd.uniform(-5, 300):.2f}",
                "TotalOTPaid": f"{rnd.uniform(-100, 9000):.2f}",
            }
            for c, r in rates.items():
                if rnd.random() < r:
                    over[c] = rnd.choice([None, "", "NA"])
            lines.append(line(**over))
        lines += lines[: rnd.randint(0, 5)]  # whole-line repeats
        files.append(payroll_file(f"f{seed}_{f}.csv", lines))
    return files


def duck(spark_df_rows, files_rows, sql):
    con = duckdb.connect()
    pr = pd.DataFrame(spark_df_rows, columns=PAY_RECORD_FIELDS)
    pf = pd.DataFrame(files_rows, columns=["src_file", "kind", "header", "landed_at"])
    con.register("pay_records", pr)
    con.register("pay_files", pf)
    return con.execute(sql).fetchall()


def norm(r):
    return tuple(None if v is None else str(v) for v in r)


def test_random_files_match_reference_sql(spark):
    accepted = filled = 0
    for seed in (1, 2, 3, 4):
        files = random_files(seed)
        pr, pf = landed_tables(spark, files)
        records = [r for rows, _ in files for r in rows]
        metas = [m for _, m in files]
        c = clean_payroll(pr, pf)
        accepted += c.plan.rows
        filled += quality.fill_means(c).count()
        got = c.records.select("src_file", *CANONICAL_COLUMNS).collect()
        want = duck(records, metas, CLEAN_PAYROLL_RECORDS_SQL)
        assert collections.Counter(map(norm, got)) == collections.Counter(map(norm, want)), seed
        assert collections.Counter(map(norm, quality.fill_means(c).collect())) == collections.Counter(
            map(norm, duck(records, metas, FILL_NUMERIC_MEANS_SQL))
        ), seed
        assert collections.Counter(map(norm, quality.repaired_years(c).collect())) == collections.Counter(
            map(norm, duck(records, metas, REPAIR_FISCAL_YEAR_SQL))
        ), seed
    assert accepted >= 5 and filled >= 3
