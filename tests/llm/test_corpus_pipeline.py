import corpus_pipeline


def test_stages_follow_one_another(spark, sf):
    pieces = corpus_pipeline.run(spark, sf)
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    kept = pieces.select("doc_id").distinct()
    assert 0.5 * documents.count() < kept.count() < documents.count()
    assert kept.join(documents, "doc_id", "left_anti").count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "x", None, 0), (1, "", "x", None, 0)], documents.schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd = stage(spark, odd, sf)
        assert odd.columns == documents.columns
    assert corpus_pipeline.packed(spark, odd, sf).count() == odd.count()
