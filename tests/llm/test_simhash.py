import random

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm.components import connected_components
from tributary.llm.simhash import close_links, fingerprint, near_duplicate_groups

from .tables import by_id, documents


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aBÉ \t\n xyz", max_size=60))
def test_fingerprint_equals_its_definition(text):
    assert fingerprint(text) == slow_fingerprint(text)


def brute_groups(prints, max_bits):
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd ef gh ij kl mn op".split()) for _ in range(120)) for _ in range(4)]
    texts = [None, "", " \n", "one", "One", *base]
    for text in base:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    got = by_id(near_duplicate_groups(documents(spark, texts, first=3)), "fingerprint", "component_id")
    prints = {i + 3: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    label = brute_groups(prints, 3)
    assert got == {d: (f"{p:016x}", label[d]) for d, p in prints.items()}


def test_cells_lose_no_link(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(10):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    nodes = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, n) for n, p in nodes.items()], "fp long, node long")
    label = brute_groups(nodes, 3)
    found = by_id(connected_components(close_links(table, 3, cell_rows=3)), "component", key="node")
    assert {n: found.get(n, n) for n in nodes} == label


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (2, "A b  c d")], "doc_id long, text string")
    assert sorted((r[0] or -1, r[2]) for r in near_duplicate_groups(docs).collect()) == [(-1, 2), (2, 2), (5, 2), (5, 2)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert set(by_id(connected_components(edges), "component", key="node").values()) == {0}
