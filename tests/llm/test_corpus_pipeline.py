import os

import corpus_pipeline


def test_stages_take_effect_and_keep_the_rest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, folder).checkpoint()
        assert made.dtypes == docs.dtypes
        if name == "repeated_text":
            assert made.count() == docs.count()
            assert made.selectExpr("sum(n_chars)").first()[0] < docs.selectExpr("sum(n_chars)").first()[0]
        else:
            assert 0.8 * docs.count() < made.count() < docs.count()
        docs = made
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_documents_pass(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0
