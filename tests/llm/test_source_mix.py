import pytest
from pyspark.sql import functions as F

from payforge.llm.source_mix import MixPlan, mix, mix_report, source_targets


def test_targets_share_by_weight_and_stop_at_the_epoch_limit():
    assert source_targets({"b": 100, "a": 100, None: 100}, MixPlan()) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert source_targets({"a": 10, "b": 10}, MixPlan(weights=(1,), budget=5)) == {"a": 20.0, "b": 20.0}
    assert source_targets({"a": 0}, MixPlan()) == {"a": 0.0}
    assert source_targets({}, MixPlan()) == {}


def test_taken_words_come_near_the_targets(spark, data_dir):
    rows = mix_report(spark, f"{data_dir}/sf0.01")
    by_source = rows.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("most"),
        F.sum("size").alias("size"), F.first("source_size").alias("source_size"),
    ).collect()
    for r in by_source:
        assert abs(r.taken - r.target) <= r.most / 2 and r.size == r.source_size
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r.size for r in by_source))
    assert rows.filter("taken > 2 * size").isEmpty()
    assert sorted(rows.collect()) == sorted(mix_report(spark, f"{data_dir}/sf0.01").collect())


def test_mix_repeats_whole_rows_and_keeps_odd_ones(spark):
    rows = [(i, f"word{i} " * (i % 7), "s" if i % 3 else None, i, "k") for i in range(200)]
    rows += [(900, None, "s", 1, "k"), (901, "", None, 1, "k"), (7, "word7", None, 7, "k"), (7, "word7", None, 7, "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, copies string")
    out = mix(df)
    assert out.columns == df.columns
    assert out.exceptAll(df.unionAll(df)).isEmpty()
    words = out.agg(F.sum(F.size(F.array_remove(F.split("text", " "), "")))).first()[0]
    assert words == pytest.approx(1.5 * sum(len((r[1] or "").split()) for r in rows), rel=0.05)
    assert mix(df.limit(0)).isEmpty()
