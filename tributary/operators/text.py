"""Text operators: words, patterns and chunking, as column expressions.

All of them run inside the JVM except :func:`recursive_chunks`, whose
fall-back splitting is a small Python helper applied per document through
``mapInArrow``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space, tab, newline, carriage return, form feed.
WORD_BREAK = "[ \\t\\n\\r\\f]+"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
DATE_PATTERN = r"(?<![0-9])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9])"


def words(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per whitespace-separated word of every text (case and punctuation kept)."""
    return df.select(F.explode(F.split(F.col(text), WORD_BREAK)).alias("word")).where(F.col("word") != "")


def term_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each distinct word; common words are combined map-side before the shuffle."""
    return words(df, text).groupBy("word").agg(F.count("*").alias("occurrences"))


def extract_all(text: Column, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern`` in text order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def fixed_chunks(df: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each non-empty text into chunks of ``size`` code points; ``start`` is the offset."""
    n = F.ceil(F.length(text) / size).cast("int")
    rows = df.where(F.col(text).isNotNull() & (F.length(text) > 0)).select(
        key, text, F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk_index"))
    return rows.select(key, F.col("chunk_index").cast("int"), (F.col("chunk_index") * size).cast("int").alias("start"),
                       F.substring(F.col(text), F.col("chunk_index") * size + 1, F.lit(size)).alias("chunk"))


def packed_chunks(df: DataFrame, separator: str, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the pieces between separators into chunks of at most ``size`` code points.

    Pieces are taken in order; a piece joins the current chunk (with the
    separator) while the joined length stays within ``size``, otherwise it
    starts the next chunk.  A piece longer than ``size`` is a chunk alone.
    Empty pieces are dropped.  The packing is an ``aggregate`` fold over each
    document's pieces, evaluated in the JVM.
    """
    sep_len = len(separator)
    pieces = F.filter(F.split(F.col(text), _literal_regex(separator)), lambda p: p != "")

    def step(acc: Column, piece: Column) -> Column:
        last = F.element_at(acc, -1)
        fits = (F.size(acc) > 0) & (F.length(last) + sep_len + F.length(piece) <= size)
        joined = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.concat(last, F.lit(separator), piece)))
        return F.when(fits, joined).otherwise(F.concat(acc, F.array(piece)))

    chunks = F.aggregate(pieces, F.array().cast("array<string>"), step)
    rows = df.where(F.col(text).isNotNull()).select(key, F.posexplode(chunks).alias("chunk_index", "chunk"))
    return rows.select(key, F.col("chunk_index").cast("int"), "chunk", F.length("chunk").cast("int").alias("n_chars"))


def _literal_regex(s: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in s)


# ------------------------------------------------------------------ recursive chunking

DEFAULT_SEPARATORS = ("\n\n\n", "\n\n", "\n", " ")


def recursive_spans(text: str, size: int = 1000, overlap: int = 200,
                    separators: Sequence[str] = DEFAULT_SEPARATORS) -> list[tuple[int, int]]:
    """Spans ``[start, end)`` of overlapping chunks of at most ``size`` characters.

    The text is cut at the coarsest separator (chapter, paragraph, line,
    space) that leaves pieces within ``size``; pieces still too long fall back
    to the next separator, and finally to fixed cuts.  Consecutive pieces are
    packed into chunks; the next chunk starts at the first piece beginning
    within ``overlap`` characters of the previous chunk's end.  Each chunk is
    the original text of its span, so offsets reproduce the text.
    """
    def pieces(lo: int, hi: int, level: int) -> list[tuple[int, int]]:
        if hi - lo <= size:
            return [(lo, hi)] if hi > lo else []
        if level == len(separators):
            return [(i, min(i + size, hi)) for i in range(lo, hi, size)]
        sep, out, cur = separators[level], [], lo
        while cur <= hi:
            j = text.find(sep, cur, hi)
            end = hi if j == -1 else j
            if end > cur:
                out += pieces(cur, end, level + 1) if end - cur > size else [(cur, end)]
            if j == -1:
                break
            cur = j + len(sep)
        return out

    atoms = [a for a in pieces(0, len(text), 0) if text[a[0]:a[1]].strip()]
    spans, i = [], 0
    while i < len(atoms):
        j = i
        while j + 1 < len(atoms) and atoms[j + 1][1] - atoms[i][0] <= size:
            j += 1
        start, end = atoms[i][0], atoms[j][1]
        spans.append((start, end))
        if j + 1 >= len(atoms):
            break
        nxt = j + 1
        for m in range(i + 1, j + 1):
            if end - atoms[m][0] <= overlap and atoms[j + 1][1] - atoms[m][0] <= size:
                nxt = m
                break
        i = nxt
    return spans


RECURSIVE_SCHEMA = "doc_id long, chunk_index int, start int, chunk string, n_chars int"
# Chunks leave a task in batches of about so many characters.
BATCH_CHARS = 4_000_000


def recursive_chunks(df: DataFrame, size: int = 1000, overlap: int = 200, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Recursive overlapping chunks with start offsets, one document at a time per task."""
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32()]
    names = ["doc_id", "chunk_index", "start", "chunk", "n_chars"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc, body in zip(*batch.columns):
                doc, body = doc.as_py(), body.as_py()
                for idx, (s, e) in enumerate(recursive_spans(body, size, overlap)):
                    rows.append((doc, idx, s, body[s:e], e - s))
                    held += e - s
                    if held >= BATCH_CHARS:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return df.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias(key), text).mapInArrow(split, RECURSIVE_SCHEMA)
