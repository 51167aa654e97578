"""The whole corpus pipeline on a small table."""

import corpus_pipeline


def test_stages_only_remove_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = corpus_pipeline.keep_good_texts(spark, docs, sf001)
    assert good.columns == docs.columns
    kept = good.join(labels, "doc_id").groupBy("quality").count().collect()
    kept = {r.quality: r["count"] for r in kept}
    assert kept.get(0, 0) <= 5 and kept[1] >= 0.95 * labels.where("quality = 1").count()


def test_run_packs_what_is_left(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{sf0001}/documents.parquet").count()
