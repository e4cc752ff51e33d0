"""The corpus build as a whole: what it removes, and that each stage keeps the columns."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, odd_dir):
    docs = corpus_pipeline.read(spark, odd_dir, "documents").withColumn("extra", F.lit(1))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir).checkpoint()
        assert after.columns == docs.columns, name
        assert 0.5 * docs.count() < after.count() <= docs.count(), name
        docs = after
    assert docs.count() < before
    assert docs.count() == docs.select("text").distinct().count()
    assert docs.filter(F.col("text").rlike("AKIA[A-Z0-9]{16}")).count() == 0


def test_run_returns_ids(spark, small_dir):
    coded = corpus_pipeline.run(spark, small_dir)
    assert coded.filter("n_tokens > 0 and n_tokens = size(ids)").count() == coded.count() > 100


def test_near_copies_are_dropped_without_shuffling_all_texts(spark, tmp_path):
    words = [" ".join(f"{name}{k}" for k in range(60)) for name in "abc"]
    rows = [(1, words[0]), (2, words[0] + " more"), (3, words[1]), (3, words[1]), (4, words[2]), (5, None), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.ngram_jaccard_join(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
