from corpus_pipeline import STAGES, run

from payforge.llm.piece_sampling import with_decoded


def test_stages_keep_the_columns_and_the_last_adds_pieces(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        docs = kept
    out = with_decoded(run(spark, folder))
    assert out.columns == [*docs.columns, "ids", "restored", "decoded"]
    assert out.filter("decoded != text or not restored").isEmpty() and 0 < out.select("doc_id").distinct().count() < sizes[0]


def test_stages_take_no_and_odd_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    odd = [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, "a b", None, "s", 3)]
    for rows in ([], odd):
        for _, stage in STAGES:
            stage(spark, spark.createDataFrame(rows, schema), folder).collect()
