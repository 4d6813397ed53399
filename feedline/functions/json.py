"""JSON decoding and encoding of message payloads.

Decoding offers two policies for a record whose JSON parses but holds a field
of the wrong JSON type (a quoted number in a bigint field, for example):

* ``null_row``: the whole record becomes null, every field.
* ``partial``: only the offending field becomes null.

Under both, a payload that is null, empty or not one JSON object gives a null
record.  Parsing runs once per payload inside ``from_json``; validity checks for
the rare failing payloads reuse the corrupt-record text Spark already keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"
POLICIES = ("null_row", "partial")


def _as_col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(col: str | Column) -> Column:
    """True when the text is one valid JSON object and nothing else.

    The reader stops at the end of the first value, so the text is read as the
    first of exactly two elements of an array.
    """
    text = _as_col(col)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT)
    return F.coalesce(text.rlike(r"\A\s*\{") & (F.size(elements) == 2), F.lit(False))


def parse_with_corrupt(col: str | Column, schema: T.StructType) -> Column:
    """``from_json`` that also records the raw text of any record it could not
    convert in full, in the extra field ``_corrupt_record``.

    Text that goes on after the object gives null.  Only text with a closing
    brace before its end needs a second look for that.
    """
    text = _as_col(col)
    extended = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    single = text.rlike(r"\A[^}]*\}?\s*\z") | (text.rlike(r"\A\s*\{") & alone)
    return F.from_json(F.when(single, text), extended,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT})


def _holds_no_text(parsed: Column, raw: Column, name: str) -> Column:
    """Whether text field ``name`` was read from a JSON boolean, object or array."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), f"$['{name}']", "variant"))
    return F.coalesce(parsed[name].rlike(r"(?s)\A(true|false|[\[{].*)\z") & kind.rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False))


def _text_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def has_wrong_type(parsed: Column, raw: str | Column, schema: T.StructType) -> Column:
    """Whether a field of a parsed record held another JSON type than ``schema`` says.

    A number in a text field counts as text.
    """
    wrong = parsed[CORRUPT_FIELD].isNotNull()
    for name in _text_fields(schema):
        wrong = wrong | _holds_no_text(parsed, _as_col(raw), name)
    return wrong


def settle(parsed: Column, raw: str | Column, schema: T.StructType, on_error: str = "null_row") -> Column:
    """Turn the output of :func:`parse_with_corrupt` into the record struct
    under the chosen error policy."""
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}, got {on_error!r}")
    if on_error == "null_row":
        return F.when(~has_wrong_type(parsed, raw, schema), parsed.dropFields(CORRUPT_FIELD))
    names = _text_fields(schema)
    fields = [F.when(~_holds_no_text(parsed, _as_col(raw), f.name), parsed[f.name]).alias(f.name) if f.name in names
              else parsed[f.name].alias(f.name) for f in schema.fields]
    return F.when(parsed[CORRUPT_FIELD].isNull() | is_json_object(raw), F.struct(*fields))


def parse_json(df: DataFrame, col: str, schema: T.StructType, on_error: str = "null_row",
               alias: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Decode JSON text in ``col`` into a struct column ``alias``.

    Field names match case-sensitively, unknown fields are ignored and missing
    fields or JSON null give null.  ``keep`` lists input columns carried along.
    """
    keep = list(keep or [])
    staged = df.select(*keep, F.col(col).alias("_raw"),
                       parse_with_corrupt("_raw", schema).alias("_parsed"))
    return staged.select(*keep, settle(F.col("_parsed"), F.col("_raw"), schema, on_error).alias(alias))


def failure_reason(raw_bytes: str | Column, text: str | Column, parsed: Column, schema: T.StructType) -> Column:
    """Why a payload decodes to an all-null record, or null when it decodes.

    ``null_value`` for a null payload, ``empty`` for zero bytes, ``malformed``
    when the text is not one JSON object, ``wrong_type`` when it is one but a
    field has the wrong JSON type.  The first that applies wins.
    """
    raw_bytes = _as_col(raw_bytes)
    text = _as_col(text)
    return (F.when(raw_bytes.isNull(), F.lit("null_value"))
            .when(F.octet_length(raw_bytes) == 0, F.lit("empty"))
            .when(parsed.isNull() | has_wrong_type(parsed, text, schema),
                  F.when(~is_json_object(text), F.lit("malformed"))
                  .otherwise(F.lit("wrong_type"))))


def encode_json(df: DataFrame, columns: list[str] | None = None, alias: str = "value") -> DataFrame:
    """Encode each row (or the listed columns) as one JSON object text.

    Null fields are omitted from the object.
    """
    cols = columns or df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols])).alias(alias))
