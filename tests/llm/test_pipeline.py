import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def test_stages_take_odd_rows_and_keep_the_columns(spark, docs, nothing, tmp_path):
    odd = docs.union(docs.where("doc_id < 3")).union(docs.limit(1).withColumn("doc_id", F.lit(None)))
    for table in (odd.withColumn("a.b", F.lit(1)), nothing):
        table.write.parquet(f"{tmp_path}/{len(table.columns)}")
        for name, stage in pipeline.STAGES:
            found = stage(spark, spark.read.parquet(f"{tmp_path}/{len(table.columns)}"), str(tmp_path))
            rows = found.count()
            assert rows <= 3 * table.count(), name
            if name != pipeline.STAGES[-1][0]:
                assert found.columns == table.columns, name


def test_run_keeps_one_clean_copy(spark, tmp_path):
    from tests.llm.test_operators import sentences

    texts = [*sentences(40), *sentences(1), "too short"]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert found == set(range(40))
