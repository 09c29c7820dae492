import re
import zlib

import numpy as np

from tributary.llm import quality
from tributary.llm.quality import FEATURES, document_quality, quality_scores, statistics

from .tables import by_id, documents


def test_held_out_accuracy(spark, sf001):
    labels = by_id(spark.read.parquet(f"{sf001}/labels.parquet"), "quality")
    scores = by_id(document_quality(spark, sf001), "held_out", "predicted")
    tested = [d for d in labels if scores[d][0]]
    assert all(scores[d][0] == (zlib.crc32(str(d).encode()) % 4 == 2) for d in scores)
    assert np.mean([scores[d][1] == labels[d] for d in tested]) > 0.95


def test_odd_texts_and_labels(spark):
    texts = [None, "", "word", "é" * 10, "a\0b", "long text " * 50_000, "!!! ### $$$", *["good plain words here."] * 20]
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(1, None), (2, 5), (None, 1), (99, 1)], "doc_id long, quality int")
    docs = documents(spark, texts)
    scores = by_id(quality_scores(docs, labels), "score", "predicted")
    assert len(scores) == len(texts) and all(0 <= s <= 1 and p == (s >= 0.7) for s, p in scores.values())
    assert scores[0] == scores[1]
    assert quality_scores(docs.limit(0), labels).collect() == []
    unlabelled = by_id(quality_scores(docs, labels.limit(0)), "score")
    assert all(abs(s - 0.5) < 1e-6 for s in unlabelled.values())
    assert len(statistics(None)) == len(FEATURES)


def test_good_texts_learn_without_shuffling_texts(spark, monkeypatch):
    plans, fit = [], quality.fit

    def watched(labelled, *rest):
        plans.append(labelled._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
        return fit(labelled, *rest)

    monkeypatch.setattr(quality, "fit", watched)
    docs = documents(spark, ["good plain words here.", "!!! ### $$$", None] * 20)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many labels
    try:
        kept = {r.doc_id for r in quality.good_texts(docs, labels).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans[0])
    assert moved and not any("text#" in columns for columns in moved)
    scores = by_id(quality_scores(docs, labels), "predicted")
    assert kept == {i for i, good in scores.items() if good}
