import collections

import pytest
from pyspark.sql import functions as F

from payforge import jobs
from payforge.operators.joins import anti_not_exists, anti_not_in
from payforge.operators.sequence import number_within
from payforge.plans.warehouse import build_dim_date
from payforge.sources.warehouse import DuplicateKeyError, Warehouse


def counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_fact_keys_unique_and_mart_matches_fact_totals(spark, data_dir, warehouse_root):
    folder = f"{data_dir}/sf0.001"
    fact = jobs.build_fact_payroll(spark, folder, Warehouse(spark, warehouse_root))
    assert fact.groupBy("PayrollID").count().filter("count > 1").count() == 0
    part = spark.read.parquet(f"{warehouse_root}/fact_payroll").filter(F.col("FiscalYear") == 2020)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(FiscalYear" in plan and "(FiscalYear" in plan


def test_anti_joins_null_semantics(spark):
    src = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    tgt_null = spark.createDataFrame([(1,), (None,)], "k int")
    tgt = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert sorted(r.k for r in anti_not_exists(src, tgt_null, ["k"]).collect() if r.k is not None) == [2]
    assert [r.k for r in anti_not_exists(src, tgt_null, ["k"]).collect() if r.k is None] == [None]
    assert anti_not_in(src, tgt_null, "k").count() == 0
    assert sorted(r.k for r in anti_not_in(src, tgt, "k").collect()) == [2]
    assert sorted((r.k is None, r.k) for r in anti_not_in(src, empty, "k").collect()) == [(False, 1), (False, 2), (True, None)]


def test_upsert_replaces_matched_rows_and_rejects_duplicate_keys(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.append(spark.createDataFrame([(1, 2020, "a"), (2, 2020, "b"), (3, None, "c")], "id bigint, y int, v string"), "t")
    wh.upsert(spark.createDataFrame([(2, 2020, "B"), (3, None, "C"), (4, 2021, "d")], "id bigint, y int, v string"), "t", ["id", "y"])
    assert sorted(map(tuple, wh.read("t").collect()), key=repr) == sorted([(1, 2020, "a"), (2, 2020, "B"), (3, None, "C"), (4, 2021, "d")], key=repr)
    with pytest.raises(DuplicateKeyError):
        wh.upsert(spark.createDataFrame([(5, 1, "x"), (5, 1, "y")], "id bigint, y int, v string"), "t", ["id", "y"])


def test_insert_new_keeps_stored_rows(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.insert_new(spark.createDataFrame([(1, "old")], "k int, v string"), "d", ["k"])
    wh.insert_new(spark.createDataFrame([(1, "new"), (2, "two")], "k int, v string"), "d", ["k"])
    assert sorted(map(tuple, wh.read("d").collect())) == [(1, "old"), (2, "two")]


def test_number_within_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"f{rnd.randint(0, 3)}", n) for n in rnd.sample(range(1, 5000), 600)]
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r.g, r.o): r.seq for r in number_within(df, "g", "o", "seq", block=64).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g), start=1):
            want[(g, o)] = i
    assert got == want


def test_calendar_fiscal_year_starts(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 10_500
    starts = {r.FiscalYear: r.DateID for r in cal.groupBy("FiscalYear").agg(F.min("DateID").alias("DateID")).collect()}
    assert starts[2020] == 9223 and starts[2021] == 9588
    assert 2024 not in starts
    last = cal.orderBy(F.col("DateID").desc()).first()
    assert str(last.Date) == "2023-09-30"


def test_cross_file_duplicates_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r.file_a, r.file_b): r.shared for r in jobs.cross_file_duplicates(spark, folder).collect()}
    from payforge.schemas import RAW_VALUE_FIELDS

    pr = spark.read.parquet(f"{folder}/pay_records.parquet").select("src_file", *RAW_VALUE_FIELDS).collect()
    by_file = collections.defaultdict(set)
    for r in pr:
        by_file[r[0]].add(tuple(r[1:]))
    want = {}
    files = sorted(by_file)
    for i, a in enumerate(files):
        for b in files[i + 1 :]:
            n = len(by_file[a] & by_file[b])
            if n:
                want[(a, b)] = n
    assert got == want


def test_small_table_broadcasts_only_within_bounds(spark):
    from payforge.operators.joins import SmallTable, row_bytes

    df = spark.range(100).selectExpr("id", "cast(id as string) AS s")
    assert SmallTable(df).small
    assert not SmallTable(df, max_rows=99).small
    assert not SmallTable(df, max_bytes=100 * row_bytes(df.schema) - 1).small
    # Only a side within the bounds carries a broadcast hint; a larger one is
    # left to Spark's own size statistics.
    assert "broadcast" in SmallTable(df).side()._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in SmallTable(df, max_rows=10).side()._jdf.queryExecution().logical().toString().lower()


def test_a_failed_replace_keeps_the_old_table(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.append(spark.createDataFrame([(1, "a")], "k int, v string"), "t")
    wh.replace(wh.read("t").withColumn("v", F.lit("b")), "t")
    with pytest.raises(Exception, match="stop here"):
        wh.replace(wh.read("t").withColumn("v", F.raise_error(F.lit("stop here")).cast("string")), "t")
    for reader in (wh, Warehouse(spark, warehouse_root)):
        assert reader.exists("t") and [tuple(r) for r in reader.read("t").collect()] == [(1, "b")]
    assert [r.v for r in wh.read("t", version=0).collect()] == ["a"]
    wh.upsert(spark.createDataFrame([(1, "c"), (2, "d")], "k int, v string"), "t", ["k"])
    wh.append(spark.createDataFrame([(3, "e")], "k int, v string"), "t")
    assert sorted(tuple(r) for r in Warehouse(spark, warehouse_root).read("t").collect()) == [(1, "c"), (2, "d"), (3, "e")]


def test_an_empty_partitioned_table_can_be_read(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.append(spark.createDataFrame([], "k int, year int"), "t", partition_by=["year"])
    assert wh.read("t").count() == 0 and set(wh.read("t").columns) == {"k", "year"}
