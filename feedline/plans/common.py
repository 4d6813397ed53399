"""Decoding steps shared by the feed jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import json as fjson
from feedline.functions import schemas, text


def decode_records(messages: DataFrame, schema: T.StructType, fields: list[str],
                   on_error: str = "null_row", renames: dict[str, str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Message values decoded as UTF-8 JSON and flattened to ``fields``.

    One output row per input message: failed payloads give all-null fields.
    ``keep`` carries message columns (such as partition and offset) along.

    The fields come out of a generator (``inline`` over a one-element array),
    so filters on them stay above it: Catalyst cannot push such a filter
    below the parse and copy ``from_json`` into it, and each payload is parsed
    exactly once however many fields a later filter tests.
    """
    keep = list(keep or [])
    renames = dict(renames or {})
    staged = messages.select(*keep, text.utf8_text("value").alias("_text"))
    staged = staged.select(*keep, "_text", fjson.parse_with_corrupt("_text", schema).alias("_parsed"))
    # Settle once per row in a projection; the generator then only reads fields.
    settled = staged.select(*keep, fjson.settle(F.col("_parsed"), F.col("_text"), schema, on_error).alias("_record"))
    flat = F.struct(*[F.col("_record").getField(f).alias(renames.get(f, f)) for f in fields])
    return settled.select(*keep, F.inline(F.array(flat)))


def decode_cases(spark: SparkSession, messages: DataFrame, on_error: str = "null_row",
                 keep: list[str] | None = None) -> DataFrame:
    """Case records with the twelve case fields, schema derived from the sample case."""
    return decode_records(messages, schemas.case_schema(spark), schemas.CASE_FIELDS,
                          on_error, keep=keep)


def case_output_schema(spark: SparkSession) -> T.StructType:
    """The twelve landed case columns, in output order."""
    by_name = {f.name: f for f in schemas.case_schema(spark).fields}
    return T.StructType([by_name[n] for n in schemas.CASE_FIELDS])


# Event times from the year 1 to 9999, in epoch milliseconds; others cannot be dates.
EVENT_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def event_millis(col: str = "eventTimeLong") -> Column:
    """``col`` where it is a time that a timestamp can hold, else null."""
    return F.when(F.col(col).between(*EVENT_RANGE_MS), F.col(col))


def event_day(col: str = "eventTimeLong") -> Column:
    """UTC calendar date of an epoch-milliseconds column, independent of session time zone."""
    return F.date_from_unix_date(F.floor(event_millis(col) / F.lit(86_400_000)).cast("int"))
