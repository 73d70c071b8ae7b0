import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from payforge.functions import (
    content_key,
    fiscal_year_of,
    na_to_null,
    parse_start_date,
    sql_initcap,
    title_case,
    to_int,
    to_measure,
    truncate,
)


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_letter_runs(spark):
    vals = ["O'NEIL", "ANN-MARIE", "3RD", "MUÑOZ", "vale jr", "", None, "o'neil-smith iii"]
    assert one_col(spark, vals, title_case) == ["O'Neil", "Ann-Marie", "3Rd", "Muñoz", "Vale Jr", "", None, "O'Neil-Smith Iii"]


def test_title_case_matches_python_and_is_idempotent(spark):
    vals = ["HELLO WORLD", "mcdonald's", "x3y z", "ÉLODIE d'arc", "  a  b "]
    got = one_col(spark, vals, title_case)
    assert got == [v.title() for v in vals]
    assert one_col(spark, got, title_case) == got


def test_sql_initcap_letter_and_digit_runs(spark):
    vals = ["HEALTH/HYGIENE", "CHILDREN'S", "3RD", None, "PARKS & REC"]
    assert one_col(spark, vals, sql_initcap) == ["Health/Hygiene", "Children'S", "3rd", None, "Parks & Rec"]


def test_na_tokens_exact_and_case_sensitive(spark):
    vals = ["", "NA", "N/A", "nan", "NULL", "Na", " NA", "x", None]
    assert one_col(spark, vals, na_to_null) == [None, None, None, None, None, "Na", " NA", "x", None]


def test_integer_keys(spark):
    vals = ["12", " 12 ", "12.0", "1e3", "abc", "12d", "inf", "-4", "12.5", "-12.5", "99999999999", None]
    assert one_col(spark, vals, to_int) == [12, 12, 12, 1000, None, None, None, -4, 13, -13, None, None]


def test_measures(spark):
    vals = ["1.005", "-3", "1,250.00", "$310.50", "  7.1 "]
    assert one_col(spark, vals, to_measure) == [Decimal("1.01"), Decimal("-3.00"), None, None, Decimal("7.10")]


def test_start_dates(spark):
    import datetime as dt

    vals = ["9/12/2016", "09/12/2016", "2/30/2019", "13/1/2010", "2019-03-04", "4/28/1999 00:00:00", "junk", " 3/1/2010 "]
    want = [dt.date(2016, 9, 12), dt.date(2016, 9, 12), None, None, dt.date(2019, 3, 4), dt.date(1999, 4, 28), None, dt.date(2010, 3, 1)]
    assert one_col(spark, vals, parse_start_date) == want


def test_truncate_counts_code_points(spark):
    vals = ["ON SEPARATION LEAVE", "ACTIVE", None, "ÑÑÑÑÑÑÑÑÑÑÑÑ"]
    assert one_col(spark, vals, lambda c: truncate(c, 10)) == ["ON SEPARAT", "ACTIVE", None, "ÑÑÑÑÑÑÑÑÑÑ"]


def test_fiscal_year_of(spark):
    import datetime as dt

    vals = [dt.date(2021, 3, 31), dt.date(2021, 4, 1), dt.date(2021, 1, 1)]
    assert one_col(spark, vals, fiscal_year_of, "date") == [2020, 2021, 2020]


def test_content_key_equal_iff_values_equal(spark):
    rows = [("a", 1), ("a", 1), ("a", None), (None, 1), ("", 1), ("a|1", None), ("n", None), (None, None)]
    df = spark.createDataFrame(rows, "x string, y int")
    keys = [r[0] for r in df.select(content_key("x", "y")).collect()]
    assert all(len(k) == 32 and k == k.lower() for k in keys)
    assert keys[0] == keys[1]
    assert len(set(keys[1:])) == len(rows) - 1


def test_measures_are_rounded_once(spark):
    from payforge.functions import to_measure

    rows = spark.createDataFrame([("1.0049999",), ("1.005",), (" -2.345 ",), ("1,0",)], "v string").select(to_measure("v").alias("v")).collect()
    assert [None if r.v is None else str(r.v) for r in rows] == ["1.00", "1.01", "-2.35", None]


def test_content_key_is_the_md5_of_lengths_and_values(spark):
    df = spark.sql("SELECT 7 AS a, CAST(NULL AS STRING) AS b, CAST(1.5 AS DECIMAL(10,2)) AS c, '' AS d, 'É|n' AS e")
    text = "v1:7|n|v4:1.50|v0:|v3:É|n"
    assert df.select(content_key("a", "b", "c", "d", "e")).first()[0] == hashlib.md5(text.encode()).hexdigest()
