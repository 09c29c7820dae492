from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm.main_text import GONE, common_lines, main_texts, text_blocks

from .tables import by_id


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14))
def test_common_lines_are_a_longest_common_subsequence(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    found = common_lines(a, b)
    rest = iter(b)
    assert len(found) == best[-1][-1] and found == sorted(set(found)) and all(a[i] in rest for i in found)


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x", 1) for i, (u, h) in enumerate(rows)],
                                 "page_id long, url string, html string, host string, places int")


def test_lines_shared_with_the_next_page_go(spark):
    page = "<title>t</title><div>Home</div><div>{}</div><div>Contact us</div>".format
    rows = [("http://a.example.com/1", page("First &amp; own <b>text</b><br>here")), ("http://a.example.com/2", page("Second")),
            ("http://a.example.com/2", page("Second")), ("http://b.example.com/1", page("Alone"))]
    assert by_id(main_texts(pages(spark, rows)), "text", key="page_id") == {
        0: "First & own text here", 1: "Second", 2: "Second", 3: "Home\n\nAlone\n\nContact us"}


def test_markup_decides_where_it_can(spark):
    html = ("<head><style>p{}</style><script>var t='</p>';</script></head><nav><a>Menu</a></nav><div class='ad'>Buy</div><article>"
            "<h1>Head</h1><p>One\n two.<p>Quote &lt;b&gt; &copy;<div class=\"comments\"><p>First!</p></div><form>Name</form></article>"
            "<p>Outside</p><footer>Legal</footer>")
    rows = [("http://a.example.com/1", html), ("http://a.example.com/2", html.replace("One", "Uno")), (None, None), ("", ""),
            ("http://a.example.com/3", "<p>cut off <a href='x"), ("http://a.example.com/4", "a < b " * 50_000)]
    got = by_id(main_texts(pages(spark, rows)), "text", "n_chars", key="page_id")
    text = "Head\n\nOne two.\n\nQuote <b> ©"
    assert got[0] == (text, len(text)) and got[1][0] == text.replace("One", "Uno") and got[2] == got[3] == ("", 0)
    assert got[4][0] == "cut off" and got[5][0] == ("a < b " * 50_000).strip()
    assert main_texts(pages(spark, rows).limit(0)).collect() == []


def shown(html):
    return [text for state, text in text_blocks(html) if state != GONE]


def test_names_of_elements_around_an_article_do_not_drop_it():
    post = "<article class='post comments-open'><p>Text<div class='share'>Share</div></article>"
    side = "<div class='sidebar'>Side</div>"
    for page in ("{}", "<html id=navigation><body class='has-sidebar'>{}</body>", "<main class='social'>{}</main>",
                 "<div class='no-banner'><div id='content-sidebar'>{}</div></div>", "<main><div class='with-sidebar'>{}</div></main>"):
        assert shown(page.format(post + side)) == ["Text"], page
    assert shown("<body class='has-sidebar'><p>Text</p>" + side) == ["Text"]
    comments = "<div class='comments-area'><article class='comment-body'>First!</article></div>"
    assert shown(f"<main>{post}{comments}</main>") == shown("<article>Text<div class=comments><article>First!</article></div></article>") == ["Text"]


def test_unmarked_text_beside_an_article_is_compared(spark):
    page = "<div>Home</div><article>Teaser {0}</article><div>Story {0}</div><div>Contact us</div>".format
    rows = [(f"http://a.example.com/{i}", page(i)) for i in range(3)]
    assert by_id(main_texts(pages(spark, rows)), "text", key="page_id") == {i: f"Teaser {i}\n\nStory {i}" for i in range(3)}


def test_one_word_of_a_name_does_not_drop_a_part_of_an_article():
    html = ("<article><p>One <span class='ad-hoc'>two</span> three</p><section id='social-history'><p>Four</p></section><p class='related-work'>Five</p>"
            "<div class='share-buttons wide'>Share</div><div id=related-posts>More</div><p role=\"banner\">Buy</p></article>")
    assert shown(html) == ["One two three", "Four", "Five"]
