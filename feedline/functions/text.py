"""Text helpers: payload decoding, delimited fields, strict number and date reads.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col: str | Column) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_as_col(col).cast("string"))


def split_fields(col: str | Column, sep: str = "|") -> Column:
    """Split text on a literal separator, keeping empty and trailing fields."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(_as_col(col), pattern, -1)


def field(parts: str | Column, index: int) -> Column:
    """Element ``index`` of an array, or null when the array is shorter."""
    return F.get(_as_col(parts), index)


def strict_integer(col: str | Column) -> Column:
    """An optional sign and decimal digits after trimming spaces, as bigint.

    Anything else (empty, ``1.0``, ``x``, a thousands comma) gives null.
    """
    trimmed = F.trim(_as_col(col))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("decimal(38,0)"))


def strict_count(col: str | Column) -> Column:
    """An optional minus sign and decimal digits after trimming spaces, as bigint."""
    trimmed = F.trim(_as_col(col))
    return F.when(trimmed.rlike(r"^-?[0-9]+\z"), trimmed.try_cast("bigint"))


def strict_decimal(col: str | Column) -> Column:
    """A plain decimal number (optional sign, digits, optional fraction), as double."""
    trimmed = F.trim(_as_col(col))
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), trimmed.try_cast("double"))


def strict_us_date(col: str | Column) -> Column:
    """``MM/dd/yyyy`` with two-digit month and day and a real calendar date."""
    c = _as_col(col)
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, "MM/dd/yyyy"))


def flag_equals(col: str | Column, value: int = 1) -> Column:
    """True when the text, trimmed of spaces, is a signed integer equal to ``value``."""
    return F.coalesce(strict_integer(col) == F.lit(value), F.lit(False))
