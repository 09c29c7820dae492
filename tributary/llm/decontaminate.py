"""Find documents that contain test items of a benchmark, allowing for small edits.

An item may differ from its copy in a document by up to ``error_rate`` of its
characters.  Cut into one piece more than that many edits, at least one piece
of the item stands in the document unchanged.  All pieces are searched in one
pass over each text, and the surroundings of every hit are then checked with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables

ERROR_RATE = 0.07
LEAST_CHARS = 40
SLICE_CHARS = 2_000_000
_PUNCTUATION = re.sub(rb"\w", b"", bytes(range(33, 127)))
_BLANKED = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def normalise(text: str | None) -> str:
    """Lower case, with every run of ASCII punctuation and white space as one space."""
    data = (text or "").lower().encode("utf-8", "replace").translate(_BLANKED)
    return b" ".join(data.split()).decode()


def pieces(item: str, error_rate: float) -> tuple[int, list[tuple[int, str]]]:
    """The number of edits allowed for an item, and its pieces with their offsets."""
    budget = int(len(item) * error_rate)
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return budget, [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_distance(pattern: str, text: str) -> int:
    """Fewest edits between ``pattern`` and any part of ``text`` (Myers 1999, Python's long integers)."""
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1) if size else 0
    plus, minus, score = full, 0, size
    best = size
    for c in text:
        same = masks.get(c, 0)
        vertical = same | minus
        same = (((same & plus) + plus) ^ plus) | same
        up, down = minus | ~(same | plus) & full, plus & same
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
    return best


class Matcher:
    """All pieces of a set of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least_chars: int = 0):
        self.items, self.least_chars = items, least_chars
        self.budgets, found = [], {}
        for k, (_, item) in enumerate(items):
            budget, parts = pieces(item, error_rate if len(item) >= least_chars else 0)
            self.budgets.append(budget)
            for offset, part in parts:
                found.setdefault(part, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for part, places in found.items():
            self.automaton.add_word(part, (len(part), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """Item id to its fewest edits, for the items that ``text`` (normalised) contains."""
        spans: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for k, offset in places:
                start = end + 1 - size - offset - self.budgets[k]
                stop = start + len(self.items[k][1]) + 2 * self.budgets[k]
                known = spans.setdefault(k, [])
                if known and start <= known[-1][0] + self.budgets[k]:
                    known[-1] = [min(known[-1][0], start), max(known[-1][1], stop)]
                else:
                    known.append([start, stop])
        found = {}
        for k, places in spans.items():
            item_id, item = self.items[k]
            if len(item) < self.least_chars:
                if f" {item} " in f" {text} ":
                    found[item_id] = 0
                continue
            if item in text:
                found[item_id] = 0
                continue
            edits = min(best_distance(item, text[max(0, a):b]) for a, b in places)
            if edits <= self.budgets[k]:
                found[item_id] = edits
        return found


def leaked_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                 least_chars: int = LEAST_CHARS, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits``: every item that a document contains.

    ``items`` has ``item_id`` and ``text``.  Letter case, punctuation and white
    space do not count as edits.  Items of under ``least_chars`` normalised
    characters match only as they are, from word to word.  Null and empty items
    match nothing; null texts contain nothing.  Equal items are all reported,
    and so is every repeated row of ``docs``; repeated rows of ``items`` count
    once.  Empty tables give an empty result.

    Workers get the items in slices of about ``slice_chars`` characters, so a
    larger benchmark means more passes over ``docs``, not larger tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = [_leaks(texts, part, error_rate, least_chars) for part in _slices(items, slice_chars)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _slices(items: DataFrame, slice_chars: int) -> list[DataFrame]:
    """The distinct items in parts of about ``slice_chars`` characters."""
    columns = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    chars = columns.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = int(chars // slice_chars) + 1
    return [columns.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k) for k in range(slices)]


def _chosen(items: DataFrame) -> list[tuple[int, str]]:
    chosen = sorted({(r[0], normalise(r[1])) for r in items.filter("item_id is not null").collect()})
    return [(i, t) for i, t in chosen if t]


def without_leaks(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                  least_chars: int = LEAST_CHARS, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``, with all their columns.

    An item counts as contained where :func:`leaked_items` reports it.  Every row
    is judged by its own text, so null and repeated ids make no difference.
    """
    def filter_of(chosen):
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = Matcher(chosen, error_rate, least_chars)
            for texts in batches:
                yield pd.Series([not (t and matcher.matches(normalise(t))) for t in texts], dtype=bool)

        return F.pandas_udf(run, "boolean")

    for part in _slices(items, slice_chars):
        if chosen := _chosen(part):
            docs = docs.filter(filter_of(chosen)(F.col("text").cast("string")))
    return docs


def _leaks(texts: DataFrame, items: DataFrame, error_rate: float, least_chars: int) -> DataFrame:
    chosen = _chosen(items)

    def run(batches):
        matcher = Matcher(chosen, error_rate, least_chars) if chosen else None
        for batch in batches:
            rows = [(doc, item, edits) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    if text and matcher for item, edits in matcher.matches(normalise(text)).items()]
            doc, item, edits = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(item, pa.int64()),
                                              pa.array(edits, pa.int32())], ["doc_id", "item_id", "edits"])

    return texts.mapInArrow(run, "doc_id long, item_id long, edits int")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that any document contains."""
    tables = Tables(spark, tables_dir)
    return leaked_items(tables.documents, tables.benchmark)
