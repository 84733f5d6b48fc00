"""The stages from documents to token ids."""

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sf001, tmp_path):
    docs = given = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        after = spark.read.parquet(str(tmp_path / name))
        assert 0 < after.count() <= docs.count()
        docs = after
        if name != "tokens":
            assert docs.columns == given.columns
    assert docs.where("n_tokens != size(ids)").count() == 0
