import os

import corpus_pipeline


def test_stages(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(odd_dir, "labels.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, odd_dir)
        if name != "pieces":
            assert made.columns == docs.columns
        made.write.parquet(f"{tmp_path}/{name}")
        made = spark.read.parquet(f"{tmp_path}/{name}")
        if name == "toxicity":
            known = made.join(labels, "doc_id")
            assert known.where("toxic = 0").count() >= 0.97 * docs.join(labels, "doc_id").where("toxic = 0").count()
        docs = made
    assert 0 < docs.count() < 3 * before
    assert docs.where("n_tokens < 2").count() == 0
