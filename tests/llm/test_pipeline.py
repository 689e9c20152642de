import corpus_pipeline

CLASHES = "'a' as digest", "1 as row", "2 as tokens", "'b' as topic", "3 as component_id"


def written(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_from_raw_documents_to_tokens(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Rows without an id, text, language or source, and every tenth document a second time.
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", None, "web", 0), (-2, None, "en", None, None)], docs.schema)
    docs = docs.union(odd).union(docs.where("doc_id % 10 = 0"))
    source = written(docs, tmp_path)
    kept = corpus_pipeline.run(spark, source)
    assert kept.columns[:len(docs.columns)] == docs.columns
    rows = kept.collect()
    texts = [r.text for r in rows if r.text]
    assert len(texts) > 20 and len(set(texts)) == len(texts)
    ids = [r.doc_id for r in rows if r.doc_id is not None and r.doc_id >= 0]
    assert len(set(ids)) == len(ids)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}


def test_stages_keep_extra_columns_and_take_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("doc_id < 60")
    for table in (docs.selectExpr("*", *CLASHES), docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, table, sf0001)
            assert left.columns == table.columns, name
            assert left.count() <= table.count(), name
