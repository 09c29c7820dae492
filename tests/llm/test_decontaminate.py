from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm.decontaminate import Matcher, best_distance, leaked_items, normalise

from .tables import documents


def slow_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abc", min_size=1, max_size=70), st.text(alphabet="abc", max_size=80))
def test_distance_equals_the_table_method(pattern, text):
    assert best_distance(pattern, text) == slow_distance(pattern, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab ", min_size=30, max_size=60), st.randoms(use_true_random=False))
def test_copies_are_found_beside_look_alikes(text, random):
    item = normalise(text)
    copy = list(item)
    for _ in range(random.randint(0, 3)):
        if copy:
            copy[random.randrange(len(copy))] = random.choice(["", "a", "b", "ab"])
    found = normalise(item[5:20] + " b " + "".join(copy) + item[10:30])
    matcher, edits = Matcher([(1, item)], 0.07), slow_distance(item, found)
    assert matcher.matches(found) == ({1: edits} if edits <= matcher.budgets[0] else {})


def test_a_look_alike_piece_does_not_hide_a_copy():
    item = "aaab baaab baaaabbbb baaab ba abbbabb bbbab"
    text = "aab baaab baaaabbbb a baab bb ba bb babaaa aaa baaab baaabbbb baab ba abbbabb bbbab b b a b aaabbbbb abbbab b"
    assert Matcher([(1, item)], 0.07).matches(text) == {1: 3}


ITEM = "The quick brown fox, named Reynard, jumps over thirteen lazy dogs near the old river bank at dawn."


def test_exact_edited_and_clean_documents(spark):
    edited = ITEM.replace("brown", "brawn").replace("lazy", "lzy")
    texts = [f"before {ITEM} after", f"x {edited.upper()}\n y", "The quick brown fox sleeps all day and nothing else happens in this story at all.",
             None, "", ITEM[:60], "word " * 40_000 + ITEM]
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, ITEM + " "), (3, None), (4, ""), (5, "short"), (None, ITEM)],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    expected = {(d, i, e) for d, e in ((0, 0), (1, 2), (6, 0)) for i in (1, 2)}
    assert {tuple(r) for r in leaked_items(docs, items).collect()} == expected
    assert {tuple(r) for r in leaked_items(docs, items, slice_chars=60).collect()} == expected
    assert leaked_items(docs.limit(0), items).collect() == [] == leaked_items(docs, items.limit(0)).collect()


def test_normal_form():
    assert normalise("  A,b\n\nC-d É! ") == "a b c d é"


def test_short_items_match_whole_words_only(spark):
    """Made-up items and texts."""
    items = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "art"), (3, "?!")], "item_id long, text string")
    docs = documents(spark, ["So: what is 2+2", "what is 2 + 22", "Modern ART.", "party", "", None])
    assert sorted((r.doc_id, r.item_id, r.edits) for r in leaked_items(docs, items).collect()) == [(0, 1, 0), (2, 2, 0)]
