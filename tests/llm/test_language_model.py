import math
import random
import zlib
from collections import Counter

import numpy as np

from tributary.llm.language_model import document_scores, mixture_weights, text_scores

from .tables import by_id, documents


def test_counts_and_baseline_are_exact(spark):
    texts = [None, "", "The cat", "the CAT sat", "é x y", *[f"the cat sat on mat {i % 7}" for i in range(60)], "the " * 20_000]
    rows = by_id(text_scores(documents(spark, texts)), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    tokens = {i: [w for w in (t or "").encode().lower().split()] + [None] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    seen = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = seen.total()
    for i, words in tokens.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert rows[i][:4] == (held[i], len(words), sum(w in seen for w in words), total)
        assert math.isclose(rows[i][4], base, rel_tol=1e-9) and rows[i][5] < 0


def slow_scores(texts):
    """The model with plain counters, one token at a time; only the mixture weights come from the library."""
    pairs = {i: [*zip([None, *words], [*words, None])] for i, words in ((i, (t or "").encode().lower().split()) for i, t in enumerate(texts))}
    fold = {i: zlib.crc32(str(i).encode()) % 7 for i in pairs}
    count = lambda folds: [Counter(x) for x in zip(*((b, (a, b)) for i, each in pairs.items() if fold[i] in folds for a, b in each))] or [Counter()] * 2
    (words, bigrams), (rest_words, rest_bigrams) = count({0, 1, 3, 4, 5, 6}), count({0, 1, 4, 5, 6})
    bucket = lambda n: n.bit_length()
    share = lambda a, b: a / b if b else 0.0
    grade = lambda p: round(math.log2(p * (len(words) + 1)) * 8) if p else -9999
    cells = Counter((bucket(rest_words[a]), grade(share(rest_bigrams[a, b], rest_words[a])), grade(share(rest_words[b], rest_words.total())))
                    for i, each in pairs.items() if fold[i] == 3 for a, b in each)
    weights = mixture_weights(np.array([(*c, n) for c, n in cells.items()]))
    mixed = lambda a, b: weights[bucket(words[a])] @ [share(bigrams[a, b], words[a]), words[b] / words.total(), 1 / (len(words) + 1)]
    return {i: sum(math.log10(mixed(a, b)) for a, b in each) for i, each in pairs.items()}


def test_model_equals_plain_counting(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice("aabbbcdefgh") + draw.choice(["", "", "x"]) for _ in range(draw.randrange(60))) for _ in range(120)] + [None, "new words"]
    expected = slow_scores(texts)
    for batch_bytes in (10 ** 7, 100):
        rows = by_id(text_scores(documents(spark, texts), batch_bytes), "score")
        assert all(math.isclose(rows[i], expected[i], rel_tol=1e-9) for i in expected)


def test_model_beats_the_baseline_on_held_out_texts(spark, sf001):
    held = document_scores(spark, sf001).filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert held[0] > held[1]


def test_no_rows(spark):
    assert text_scores(documents(spark, ["a"]).limit(0)).collect() == []
