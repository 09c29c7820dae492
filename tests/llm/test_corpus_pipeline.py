import corpus_pipeline
from tributary.llm import quality


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns, name
    result = corpus_pipeline.run(spark, sf001)
    kept = result.select("doc_id").distinct().count()
    assert 0.6 * total < kept < total


def test_rows_without_an_own_id_are_judged_by_their_text(spark, sf001):
    source = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    clean = [r.text for r in source.filter("lang = 'en' and n_chars between 500 and 3000").orderBy("doc_id").limit(40).collect()
             if item not in r.text][:2]
    rows = [(None, clean[0]), (None, clean[0]), (None, f"{clean[1]} {item}"), (5, clean[1]), (5, f"{clean[0]} {item}"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], source.schema)
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in one) == sorted({(i or 0, t or "") for i, t in rows})
    left = corpus_pipeline.drop_leaks(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted((i or 0, t or "") for i, t in rows if item not in (t or ""))
    assert all(r.text for r in corpus_pipeline.keep_good(spark, source.limit(0).union(docs), sf001).collect())


def test_good_texts_follow_the_scores(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    good = {r.doc_id for r in quality.quality_scores(docs, labels).filter("predicted = 1").collect()}
    assert {r.doc_id for r in quality.good_texts(docs, labels).collect()} == good
