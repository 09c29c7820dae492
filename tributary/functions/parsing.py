"""Column builders that type landed text: dates, decimals, flags and hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date layouts the warehouse accepts, tried in this order; the first
# layout that parses the whole text wins.
TIMESTAMP_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "dd-MM-yyyy",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column, layouts: Sequence[str] = TIMESTAMP_LAYOUTS) -> Column:
    """First layout that parses the whole text, else null (never raises).

    Text with fractional seconds matches none of the default layouts; callers
    may pass extra layouts.
    """
    value = _col(text)
    return F.coalesce(*[F.try_to_timestamp(value, F.lit(fmt)) for fmt in layouts])


def parse_decimal(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal-comma text to ``decimal(precision, scale)``; null when invalid.

    Every comma becomes a dot, so ``12,50`` is 12.50 while ``1.234,56`` turns
    into ``1.234.56`` and is null.
    """
    return F.expr(f"try_cast(trim(replace({_sql(text)}, ',', '.')) AS decimal({precision},{scale}))")


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def hash_text(c: str | Column, kind: str = "text") -> Column:
    """Text used inside a row hash: null text as '', null numbers as 0.00,
    times as ``yyyy-MM-dd HH:mm:ss`` and dates as ``yyyy-MM-dd``."""
    value = _col(c)
    if kind == "number":
        return F.coalesce(value.cast("string"), F.lit("0.00"))
    if kind == "timestamp":
        return F.coalesce(F.date_format(value, "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    if kind == "date":
        return F.coalesce(F.date_format(value, "yyyy-MM-dd"), F.lit(""))
    return F.coalesce(value.cast("string"), F.lit(""))


def row_hash(parts: Sequence[Column]) -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``||``.

    Parts must already be non-null text (see :func:`hash_text`); a null part
    would otherwise vanish from the joined text.
    """
    return F.sha2(F.concat_ws("||", *parts), 256)


def strip_blank(c: str | Column) -> Column:
    """Trim all white space (not only spaces) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the divisor is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero (SQL ROUND on decimals)."""
    return F.round(value, places)
