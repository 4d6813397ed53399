"""Column functions on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import json as fjson
from feedline.functions import text
from feedline.functions.events import decode_object_events
from feedline.functions.schemas import schema_from_sample

SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("x", T.DoubleType()),
])

# Payloads made up for the test, several deliberately broken.
PAYLOADS = [
    ('{"name":"a","n":1,"x":2}', ("a", 1, 2.0), ("a", 1, 2.0), None),
    ('{"name":"b","extra":true}', ("b", None, None), ("b", None, None), None),
    ('{"name":"c","n":"7","x":1.5}', (None, None, None), ("c", None, 1.5), "wrong_type"),
    ('{"name":"d","n":"null"}', (None, None, None), ("d", None, None), "wrong_type"),
    ('{"Name":"e","n":2}', (None, 2, None), (None, 2, None), None),
    ('{"name":5,"n":null}', ("5", None, None), ("5", None, None), None),
    ('{"name":"f","n":3', (None, None, None), (None, None, None), "malformed"),
    ("junk text", (None, None, None), (None, None, None), "malformed"),
    ('[{"name":"g"}]', (None, None, None), (None, None, None), "malformed"),
    ("", (None, None, None), (None, None, None), "empty"),
    (None, (None, None, None), (None, None, None), "null_value"),
]


def _decoded(spark, policy):
    df = spark.createDataFrame([(i, p) for i, (p, *_rest) in enumerate(PAYLOADS)], "i int, t string")
    out = fjson.parse_json(df, "t", SCHEMA, policy, keep=["i"]).select("i", "record.*")
    return {r.i: (r.name, r.n, r.x) for r in out.collect()}


def test_null_row_policy(spark):
    got = _decoded(spark, "null_row")
    for i, (_p, whole, _partial, _reason) in enumerate(PAYLOADS):
        assert got[i] == whole, (i, PAYLOADS[i][0])


def test_partial_policy(spark):
    got = _decoded(spark, "partial")
    for i, (_p, _whole, partial, _reason) in enumerate(PAYLOADS):
        assert got[i] == partial, (i, PAYLOADS[i][0])


def test_failure_reasons(spark):
    rows = [(i, None if p is None else bytearray(p.encode())) for i, (p, *_r) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "i int, b binary").withColumn("t", text.utf8_text("b"))
    df = df.withColumn("p", fjson.parse_with_corrupt("t", SCHEMA))
    got = {r.i: r.reason for r in df.select("i", fjson.failure_reason("b", "t", F.col("p"), SCHEMA).alias("reason")).collect()}
    assert got == {i: reason for i, (*_x, reason) in enumerate(PAYLOADS)}


def test_encode_json_omits_nulls(spark):
    df = spark.createDataFrame([("a", None, 1)], "code string, name string, n long")
    assert fjson.encode_json(df).first().value == '{"code":"a","n":1}'


def test_schema_from_sample_sorts_and_unwraps(spark):
    s = schema_from_sample(spark, '[{"b":1,"a":"x","c":1.5}]')
    assert [(f.name, f.dataType) for f in s.fields] == [
        ("a", T.StringType()), ("b", T.LongType()), ("c", T.DoubleType())]


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok\xff"),), (None,), (bytearray(b""),)], "b binary")
    assert [r.t for r in df.select(text.utf8_text("b").alias("t")).collect()] == ["ok\ufffd", None, ""]


def test_flag_rule(spark):
    cases = {"1": True, " 1": True, "01": True, "+1": True, "1.0": False, "x": False, "": False,
             "0": False, None: False, " 1 ": True, "2": False, "0000000000000000000000001": True}
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    got = {r.f: r.ok for r in df.select("f", text.flag_equals("f", 1).alias("ok")).collect()}
    assert got == cases


def test_strict_numbers_and_dates(spark):
    df = spark.createDataFrame([(" 12 ", "1,200", "-3.5", "02/29/2026"), ("-7", "null", "x", "12/31/2026"),
                                ("", " ", ".5", "2/3/2026"), (None, "05", "1e3", "2026-01-02")],
                               "a string, b string, c string, d string")
    rows = df.select(text.strict_count("a"), text.strict_count("b"), text.strict_decimal("c"),
                     text.strict_us_date("d")).collect()
    assert [tuple(r) for r in rows] == [
        (12, None, -3.5, None), (-7, None, None, dt.date(2026, 12, 31)),
        (None, None, 0.5, None), (None, 5, None, None)]


def test_split_fields_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a|b||",), ("",), (None,)], "v string")
    got = [r.f for r in df.select(text.split_fields("v").alias("f")).collect()]
    assert got == [["a", "b", "", ""], [""], None]


def test_decode_object_events(spark):
    # Arrival notices made up for the test; one is truncated.
    bodies = [
        (1, '{"Records":[{"s3":{"bucket":{"name":"bk"},"object":{"key":"a+b%3Dc.json"}}},'
            '{"s3":{"bucket":{"name":"bk"},"object":{"key":"d%C3%BC.csv"}}}]}'),
        (2, '{"test":"no records"}'),
        (3, '{"Records":[{"s3":'),
    ]
    df = spark.createDataFrame(bodies, "event_id long, body string")
    rows = decode_object_events(df, keep=["event_id"]).collect()
    assert [(r.event_id, r.record_index, r.object_key, r.uri) for r in rows] == [
        (1, 0, "a b=c.json", "s3a://bk/a b=c.json"), (1, 1, "dü.csv", "s3a://bk/dü.csv")]


def test_with_field_copies_the_schema():
    from feedline.functions.schemas import with_field
    base = T.StructType([T.StructField("a", T.StringType())])
    wider = with_field(base, "b", T.LongType())
    assert base.fieldNames() == ["a"] and wider.fieldNames() == ["a", "b"]


# Deliberately broken or mistyped JSON, made up for the test: text, fields kept under
# each policy (None for an all-null record), and the reason it cannot be landed.
ODD_JSON = [
    ('{"code":"a","n":1}', ("a", 1), ("a", 1), None),
    ('{"code":"x} y","n":1}', ("x} y", 1), ("x} y", 1), None),
    ("{'code':'a','n':1}", None, None, "malformed"),
    ('{"code":"a","n":1} more', None, None, "malformed"),
    ('{"code":"a","n":1}{"code":"b","n":2}', None, None, "malformed"),
    ('{"code":"a","n":1},{"code":"b","n":2}', None, None, "malformed"),
    ('{"code":"a","n":1}]', None, None, "malformed"),
    ('{"code":"a","n":NaN}', None, None, "malformed"),
    ('[{"code":"a","n":1}]', None, None, "malformed"),
    ('{"code":true,"n":1}', None, (None, 1), "wrong_type"),
    ('{"code":{"a":1},"n":1}', None, (None, 1), "wrong_type"),
    ('{"code":"{a","n":1}', ("{a", 1), ("{a", 1), None),
    ('{"code":"a","n":"NaN"}', None, ("a", None), "wrong_type"),
    ('{"code":7,"n":1}', ("7", 1), ("7", 1), None),
]


def test_only_one_well_typed_json_object_decodes(spark):
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.DoubleType())])
    df = spark.createDataFrame([(i, row[0]) for i, row in enumerate(ODD_JSON)], "i int, t string")
    for place, policy in ((1, "null_row"), (2, "partial")):
        rows = fjson.parse_json(df, "t", schema, policy, keep=["i"]).orderBy("i").collect()
        assert [tuple(r.record) if r.record and any(v is not None for v in r.record) else None for r in rows] == [
            row[place] for row in ODD_JSON]
    reasons = df.withColumn("p", fjson.parse_with_corrupt("t", schema)).select(
        "i", fjson.failure_reason(F.encode("t", "utf-8"), "t", F.col("p"), schema).alias("reason")).orderBy("i").collect()
    assert [r.reason for r in reasons] == [row[3] for row in ODD_JSON]
