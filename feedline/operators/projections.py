"""Projections and row filters over decoded messages and records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions import text


def decode_messages(df: DataFrame, keep_key: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Message key and value as UTF-8 text (or the value alone); other columns dropped
    unless listed in ``keep``."""
    cols = [F.col(c) for c in (keep or [])]
    if keep_key:
        cols.append(text.utf8_text("key").alias("key"))
    cols.append(text.utf8_text("value").alias("value"))
    return df.select(*cols)


def flatten_fields(df: DataFrame, struct_col: str, fields: list[str],
                   renames: Mapping[str, str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Lift the chosen struct fields to top-level columns, in order, optionally renamed."""
    renames = dict(renames or {})
    lifted = [F.col(struct_col).getField(f).alias(renames.get(f, f)) for f in fields]
    return df.select(*[F.col(c) for c in (keep or [])], *lifted)


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Select and order columns; names may contain spaces."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place."""
    return df.withColumnsRenamed(dict(mapping))


def drop_null_rows(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a null in any listed column; empty strings stay."""
    return df.na.drop(how="any", subset=subset)


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Keep rows whose text contains ``needle``, case-sensitively; nulls are dropped."""
    return df.filter(F.col(col).contains(needle))


def to_messages(df: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """Make one column the outgoing message value (and optionally one the key)."""
    cols = []
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    cols.append(F.col(value).cast("string").alias("value"))
    return df.select(*cols)


def filter_flag(df: DataFrame, col: str, equals: int = 1) -> DataFrame:
    """Keep rows whose text flag, trimmed of spaces, is an integer equal to ``equals``."""
    return df.filter(text.flag_equals(F.col(col), equals))


def split_fields(df: DataFrame, col: str, sep: str = "|", alias: str = "fields",
                 keep: list[str] | None = None) -> DataFrame:
    """Split delimited text into an array column, keeping empty fields."""
    keep = keep if keep is not None else df.columns
    return df.select(*keep, text.split_fields(col, sep).alias(alias))
