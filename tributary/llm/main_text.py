"""Main text of web pages, found by comparing pages with near URLs.

Pages of a host share their template, so the lines that a page has in common with
the page next to it in URL order (by longest common subsequence) are not its own
text.  Markup helps where it speaks plainly: lines of a marked article are kept,
since two articles may quote the same passage, and menus, footers, forms,
adverts and comments go even where their words differ from page to page.  The
comparison decides all other lines, also beside an article, which may be a teaser.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_positions
from ..tables import Tables
from .common import shuffle_partitions, stored

# Elements whose text is never shown as such, whose text is not the article's,
# that hold the article, that run inside a line, and that have no end tag.
RAW = frozenset("script style title textarea".split())
ASIDE = frozenset("nav footer aside form button select noscript template iframe object svg dialog".split())
ARTICLE = frozenset("article main".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role that name the same things.  Outside an article they may as well describe the page
# ("has-sidebar", "comments-open"), so an element that holds an article is judged as if it had no such name.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "footer menu modal nav navbar navigation newsletter notice notices popup promo related share "
                        "sharing sidebar social sponsor sponsored subscribe".split())
# Words that may stand beside them where the whole name has to name such a thing, as inside an article.
SHAPE_WORDS = frozenset("area bar block box button buttons container content form item items link links list post posts section slot "
                        "widget wrapper".split())
COMMENT_WORDS = frozenset(("comment", "comments"))
WHOLE_PAGE = frozenset(("html", "body"))

OPEN, KEPT, GONE = 0, 1, 2
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_END = {name: re.compile(rf"</{name}\b", re.I) for name in RAW}


def names_aside(names: str) -> bool:
    """Does a whole class, id or role name an aside, as "share-buttons" does and "social-history" doesn't?"""
    words = [set(re.findall("[a-z]+", name)) for name in re.split(r"[\s\"']+", names)]
    return any(w & ASIDE_WORDS and w <= ASIDE_WORDS | SHAPE_WORDS for w in words)


def text_blocks(html: str | None) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each OPEN (markup does not tell), KEPT or GONE.

    Character references are decoded and white space becomes single spaces.
    """
    html = html or ""
    blocks: list[tuple[int, str, int]] = []
    stack: list[tuple[str, int, int]] = []  # name, state, and the number of the innermost element with an aside's name
    parts: list[str] = []
    asides = [False]  # by number: is it named after comments?
    holders = {0}  # numbers of those that hold an article

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, state, aside = stack[-1] if stack else ("", OPEN, 0)
            blocks.append((state, text, aside))

    at = 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        parts.append(html[at:token.start() if token else len(html)])
        if not token:
            break
        at = token.end()
        slash, name, rest = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        given = " ".join(_NAMES.findall(rest)).lower() if rest and not slash else ""
        names = set(re.findall(r"[a-z]+", given)) & ASIDE_WORDS if given else ()
        whole = bool(names) and names_aside(given)
        if name in INLINE and not whole and not any(n == name for n, *_ in stack[-1:]):
            if name == "br":
                parts.append(" ")
            continue
        close()
        if slash:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name in RAW:
            end = _END[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in VOID:
            continue
        if name in ("p", "li") and stack and stack[-1][0] == name:
            stack.pop()
        _, state, aside = stack[-1] if stack else ("", OPEN, 0)
        if state != GONE:
            named, inside = bool(names), any(n == "article" for n, *_ in stack)
            comment = bool(named and names & COMMENT_WORDS)
            if name in ASIDE or name == "header" and state == OPEN or whole and inside:
                state = GONE
            elif name in ARTICLE:
                if comment and any(asides[a] for *_, a in stack):
                    state = GONE  # one of the comments, each marked as an article
                else:
                    state = KEPT
                    holders.update(a for *_, a in stack)
            elif named and not inside and name not in WHOLE_PAGE:
                aside = len(asides)
                asides.append(comment)
        stack.append((name, state, aside))
    close()
    return [(state if aside in holders else GONE, text) for state, text, aside in blocks]


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b`` (Hunt and Szymanski)."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    places: dict[int, list[int]] = {}
    for j in range(len(b) - tail - 1, head - 1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(head, len(a) - tail):
        for j in places.get(a[i], ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    middle, chain = [], chains[-1] if chains else None
    while chain:
        middle.append(chain[0])
        chain = chain[1]
    return [*range(head), *reversed(middle), *range(len(a) - tail, len(a))]


def _place(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit((url or "").strip())
        return parts.netloc.lower(), f"{parts.path}?{parts.query}"
    except ValueError:
        return "", url or ""


def _parsed(pages: DataFrame) -> DataFrame:
    """Per page: host, path, hashes of its lines, places of open lines, and its kept and open texts with their places."""
    def run(batches):
        for batch in batches:
            rows = []
            for url, html in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                blocks = text_blocks(html)
                hashes = [xxhash.xxh3_64_intdigest(t) >> 1 for _, t in blocks]
                still = [i for i, (state, _) in enumerate(blocks) if state == OPEN]
                mine = [i for i, (state, _) in enumerate(blocks) if state != GONE]
                layout = xxhash.xxh3_64_intdigest(repr((hashes, still))) >> 1
                rows.append((*_place(url), layout, hashes, still, mine, [blocks[i][1] for i in mine]))
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = (pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                     pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns, kinds)],
                                             ["page_id", "url", "host", "path", "layout", "hashes", "open", "places", "texts"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, host string, path string, layout long, hashes array<long>, open array<int>, "
             "places array<int>, texts array<string>")


def shared_lines(parsed: DataFrame) -> DataFrame:
    """``host``, ``layout`` and ``shared``: the open lines that a page shares with the pages next to it.

    Copies of a page within a host count as one page, so a page always meets
    different ones.  Pages are numbered in one order of host and path and meet
    by number, which spreads a host with very many pages over all tasks.
    """
    distinct = parsed.groupBy("host", "layout").agg(F.min("path").alias("path"), F.first("hashes").alias("hashes"),
                                                    F.first("open").alias("open"))
    distinct = stored(distinct, "page-lines")
    order = global_positions(distinct.select("host", "path", "layout"), [("host", False), ("path", False), ("layout", False)],
                             row_number_col="place", buckets=max(2, shuffle_partitions(parsed.sparkSession)))
    placed = stored(order.join(distinct.drop("path"), ["host", "layout"]), "page-order")
    beside = placed.select("host", F.col("hashes").alias("others"), F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"))
    pairs = placed.filter(F.size("open") > 0).join(beside, ["host", "place"]).select("host", "layout", "hashes", "open", "others")

    def run(batches):
        for batch in batches:
            host, layout, hashes, still, others = (c.to_pylist() for c in batch.columns)
            found = [sorted(set(common_lines(a, b)) & set(o)) for a, b, o in zip(hashes, others, still)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                             ["host", "layout", "shared"])

    return (pairs.mapInArrow(run, "host string, layout long, shared array<int>").filter("size(shared) > 0")
            .groupBy("host", "layout").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    Blocks are joined by an empty line.  A null or empty page gives an empty
    text; a page alone on its host keeps every line that markup does not rule
    out.  Repeated rows each get a row; other columns are ignored.
    """
    parsed = _parsed(pages)
    shared = stored(shared_lines(parsed.select("host", "path", "layout", "hashes", "open")), "shared-lines")
    texts = parsed.select("page_id", "url", "host", "layout", "places", "texts").join(shared, ["host", "layout"], "left")
    own = F.filter(F.col("texts"), lambda _, i: ~F.array_contains("shared", F.get("places", i)))
    text = F.array_join(F.when(F.col("shared").isNull(), F.col("texts")).otherwise(own), "\n\n")
    return texts.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(Tables(spark, tables_dir).pages)
