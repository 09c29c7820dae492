from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tributary.llm.segmentations import SPACE, _mix, decode, default_model, document_segmentations, sample, segment, vocabulary

from .tables import by_id, documents


def every_segmentation(text, vocab):
    """All ways to cut ``text`` into pieces, with their probabilities."""
    known = dict(zip(vocab.keys.tolist(), zip(vocab.ids.tolist(), vocab.logs.tolist())))

    def cut(word):
        if not word:
            yield (), 0.0
        for size in range(1, len(word) + 1):
            if (found := known.get(vocab._key(word[:size]))) is not None:
                for ids, log in cut(word[size:]):
                    yield (found[0], *ids), found[1] + log

    ways = {}
    for choice in product(*(list(cut(SPACE + w)) for w in text.split(" "))):
        ways[sum((c[0] for c in choice), ())] = np.exp(sum(c[1] for c in choice))
    total = sum(ways.values())
    return {ids: p / total for ids, p in ways.items()}


def test_draws_follow_sampling_without_replacement():
    vocab, n = vocabulary(default_model()), 20_000
    p = every_segmentation("an of it", vocab)
    *draws, _ = sample(["an of it"] * n, _mix(np.arange(n).astype(np.uint64)), vocab, 2)
    seen = []
    for rows, (ids, counts), lengths, logs, _ in draws:
        ends = np.concatenate([[0], np.cumsum(lengths)])
        seen.append([tuple(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])])
        assert len(rows) == n and np.allclose([np.log(p[s]) for s in seen[-1][:200]], logs[:200])
    assert all(a != b for a, b in zip(*seen))
    for target in sorted(p, key=p.get)[-4:]:
        second = sum(p[a] * p[target] / (1 - p[a]) for a in p if a != target)
        assert abs(seen[0].count(target) / n - p[target]) < 0.02
        assert abs(seen[1].count(target) / n - second) < 0.02


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", f"own {SPACE} mark", "日本語 emoji 🙂 é", "a" * 5000, "\0", "word " * 3000]
    docs = documents(spark, texts)
    drawn = segment(docs, default_model(), k=3).cache()
    for row in decode(drawn, default_model()).collect():
        assert row.text == (texts[row.doc_id] or "")
    rows = drawn.collect()
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == set(range(len(texts))) and all(0 < r.inclusion <= 1 for r in rows if r.draw == 1 and r.doc_id < 2)
    again = {(r.doc_id, r.draw): r.ids for r in segment(docs.repartition(5), default_model(), k=3).collect()}
    assert again == {(r.doc_id, r.draw): r.ids for r in rows}
    assert segment(docs.limit(0), default_model()).collect() == []
    assert by_id(segment(docs.filter("doc_id < 2"), default_model()), "ids", "inclusion") == {0: ([], 1.0), 1: ([], 1.0)}


def test_documents_are_decoded_again(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    digests = by_id(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest")), "digest")
    rows = document_segmentations(spark, sf001).select("doc_id", "ids", "text_sha256").collect()
    assert {r.doc_id for r in rows} == set(digests) and all(r.text_sha256 == digests[r.doc_id] for r in rows)


def test_null_and_empty_segmentations_decode():
    vocab = vocabulary(default_model())
    pieces = [vocab.pieces.index(SPACE + "the"), vocab.bytes[0xC3], vocab.bytes[0xA9]]
    assert vocab.decode(pa.array([[1], None, [], pieces, pieces[:2]], pa.list_(pa.int32())).slice(1)) == [None, "", "theé", "the�"]
    assert vocab.decode(pa.array([[], None], pa.list_(pa.int32()))) == ["", None]
