import random

from tributary.llm.repeated_passages import without_repeats

from .tables import by_id, documents


def slow(texts, width):
    words = {i: (t or "").encode().split() for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    line = "this very line stands in most of the texts here"
    texts = [None, "", "a b", "x " * 3000, "x " * 50, line, line]
    texts += [" ".join([*rng.choices("abc", k=rng.randrange(30)), *(line.split() if i % 3 else []), *rng.choices("abc", k=9)]) for i in range(80)]
    docs = documents(spark, texts)
    for width in (5, 13):
        got = by_id(without_repeats(docs.repartition(6), width), "n_words", "n_removed", "text")
        assert got == slow(enumerate(texts), width)
    assert without_repeats(docs.limit(0)).collect() == []


def test_repeated_rows_and_null_ids_keep_their_words(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 20)]


def test_repeated_rows_lose_what_an_earlier_document_holds(spark):
    text = " ".join(map(str, range(20)))
    for parts in (1, 3):
        docs = spark.createDataFrame([(1, text), (2, text), (2, text), (3, "new " + text), (3, "new " + text)], "doc_id long, text string")
        got = without_repeats(docs.coalesce(1) if parts == 1 else docs.repartition(parts, "doc_id")).collect()
        assert sorted((r.doc_id, r.n_removed, r.text) for r in got) == [(1, 0, text), (2, 20, ""), (2, 20, ""), (3, 20, "new"), (3, 20, "new")]
