"""Tables from extracted statement documents: marked text blocks and table cells.

Both start from what a PDF extractor produces (text per document, or cells
with document, page, row and column); parsing the PDF itself is outside the
library.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented letters and the plain letters they become in column names.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def text_block_table(docs: DataFrame, start_marker: str, end_marker: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Rows of the first block between two markers: ``key, row_index, header, cells``.

    Line 1 of the block is the header; every other non-empty line is split
    on white space.  A document without both markers gives no rows.
    """
    pattern = f"(?s)\\Q{start_marker}\\E(.*?)\\Q{end_marker}\\E"
    block = F.regexp_extract(F.col(text), pattern, 1)
    lines = F.filter(F.transform(F.split(block, "\\r?\\n"), lambda x: F.trim(x)), lambda x: x != "")
    parsed = docs.select(key, lines.alias("_lines")).where(F.size("_lines") > 1)
    rows = parsed.select(key, F.split(F.col("_lines")[0], "\\s+").alias("header"),
                         F.posexplode(F.slice("_lines", 2, F.size("_lines") - 1)).alias("row_index", "_line"))
    return rows.select(key, F.col("row_index").cast("int"), "header", F.split("_line", "\\s+").alias("cells"))


def column_name(text: Column) -> Column:
    """Names lose accents, blanks become ``_``, other symbols go, case is lowered."""
    plain = F.translate(F.trim(text), ACCENTED, PLAIN)
    return F.lower(F.regexp_replace(F.regexp_replace(plain, r"\s+", "_"), r"[^A-Za-z0-9_]", ""))


def assemble_cells(cells: DataFrame, headers: DataFrame | None, as_of: str,
                   types: Mapping[str, str] | None = None) -> DataFrame:
    """Cells (``doc_id, page, row, col, value``) to one row per table row of every page.

    Row 1 of each page holds the column names and column 1 is dropped.  The
    names become columns (one pivot over the few header names), ``types``
    casts them (decimal commas allowed), document header fields are joined on
    ``doc_id`` and ``loaded_at`` is ``as_of``.
    """
    # A column of a page holds its name and its few values, so names reach values without a join.
    name = F.struct(column_name(F.col("value")).alias("name"))
    columns = cells.dropna(subset=["doc_id", "page", "col"]).groupBy("doc_id", "page", "col").agg(
        F.collect_list(F.when(F.col("row") == 1, name)).alias("_names"),
        F.collect_list(F.when((F.col("row") > 1) & (F.col("col") != 1), F.struct("row", "value"))).alias("_values"))
    named = columns.select("doc_id", "page", F.inline("_names"), "_values")
    long = named.select("doc_id", "page", "name", F.inline("_values"))
    wide = long.groupBy("doc_id", "page", "row").pivot("name").agg(F.first("value"))
    for name, dtype in (types or {}).items():
        if name in wide.columns:
            wide = wide.withColumn(name, F.expr(f"try_cast(replace(trim(`{name}`), ',', '.') AS {dtype})"))
    if headers is not None:
        wide = wide.join(headers, "doc_id", "left")
    return wide.withColumn("loaded_at", F.lit(as_of).cast("timestamp"))
