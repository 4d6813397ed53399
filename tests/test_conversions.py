"""File conversions on small files with the quirks landed files have."""

from __future__ import annotations

import json
import os
import random

from pyspark.sql import types as T

from feedline.plans import conversions
from feedline.sources import files
from feedline.sources.lines import read_lines
from feedline.sources.objects import list_objects

HEADER = "ID,Updated,Deaths,Confirmed,ConfirmedChange,DeathsChange,Recovered,RecoveredChange,Latitude,Longitude,ISO2,ISO3,Country_Region,AdminRegion1,AdminRegion2"
# Report lines made up for the test: swapped header names, a byte-order mark,
# CR LF endings, quoted commas, empty fields, short and long rows, bad dates
# and counts.
DAILY = ("﻿" + HEADER + "\r\n"
         '1,01/31/2026,5,4,3,2,1,0,1.5,-2.5,AA,AAA,"Land, North",R1,\r\n'
         "2,2026-01-31,5,4,3,2,1,0,1.5,-2.5,AA,AAA,Land,R1,R2\r\n"
         "3,01/31/2026,1,200,x,0,1,0,,,AA,AAA,Land,,\r\n"
         "4,01/31/2026,5\r\n"
         "5,01/31/2026,5,4,3,2,1,0,1.5,-2.5,AA,AAA,Land,R1,R2,extra\r\n"
         "5,01/31/2026,5,4,3,2,1,0,1.5,-2.5,AA,AAA,Land,R1,R2,extra\r\n")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_daily_reports_bind_by_position(spark, scratch):
    root = os.path.join(scratch, "bucket")
    _write(os.path.join(root, "landing/daily/d1/r.csv"), DAILY)
    _write(os.path.join(root, "landing/daily/d1/r.csv.bak"), "ignored")
    target = os.path.join(scratch, "out")
    conversions.convert_daily_reports(spark, os.path.join(root, "landing/daily"), target)
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert len(rows) == 6
    assert rows[0][:3] == ("1", "01/31/2026", "5") and rows[0][12] == "Land, North" and rows[0][14] is None
    short = [r for r in rows if r[0] == "4"][0]
    assert short[:3] == ("4", "01/31/2026", "5") and all(v is None for v in short[3:])
    assert [r for r in rows if r[0] == "5"][0][14] == "R2"
    conversions.convert_daily_reports(spark, os.path.join(root, "landing/daily"), target)
    assert spark.read.parquet(target).count() == 12


def test_daily_quarantine_reasons_and_lines(spark, scratch):
    root = os.path.join(scratch, "bucket")
    _write(os.path.join(root, "landing/daily/d1/r one.csv"), DAILY)
    quarantine = conversions.quarantine_daily_reports(
        spark, os.path.join(root, "landing/daily"), os.path.join(scratch, "good"), os.path.join(scratch, "bad"))
    got = sorted((r.object_key, r.line_number, r.reason) for r in quarantine.collect())
    key = "d1/r one.csv"
    assert got == [(key, 3, "date"), (key, 4, "count"), (key, 5, "field_count"),
                   (key, 6, "field_count"), (key, 7, "field_count")]
    good = spark.read.parquet(os.path.join(scratch, "good")).collect()
    assert [r.ID for r in good] == ["1"] and good[0].Country_Region == "Land, North"


def test_time_series_lines_and_arrays(spark, scratch):
    src = os.path.join(scratch, "series")
    rec = {"Latitude": 1.0, "Longitude": 2.0, "Country": "C", "Province": None, "Date": 1,
           "Type": "Deaths", "Count": 3, "Difference": 1.0, "Source": "s", "Country Latest": 4}
    lines = [json.dumps(rec), "", json.dumps([rec, {**rec, "Country": ""}]),
             json.dumps({**rec, "Country": None}), json.dumps({k: v for k, v in rec.items() if k != "Country"}),
             '{"Country": "trunc', json.dumps({**rec, "Count": "3"})]
    _write(os.path.join(src, "d/a.json.bak"), "\n".join(lines) + "\n")
    rows = conversions.convert_time_series(spark, src, None).collect()
    assert sorted(r.Country for r in rows) == ["", "C", "C"]
    assert rows[0].asDict() == {"Country": "C", "Province": None, "epoch_date": 1, "Type": "Deaths",
                                "type_count": 3, "Difference": 1.0, "Source": "s", "Country_Latest": 4,
                                "Latitude": 1.0, "Longitude": 2.0}


def test_travel_notices_keep_objects_as_json_text(spark, scratch):
    src = os.path.join(scratch, "travel")
    _write(os.path.join(src, "d/notices 1.json"), json.dumps(
        [{"location": "A", "data": "text"}, {"location": None, "data": {"k": [1, 2]}, "x": 1}], indent=2))
    _write(os.path.join(src, "d/notices 2.json"), json.dumps({"location": "B"}, indent=2))
    target = os.path.join(scratch, "out")
    conversions.convert_travel_notices(spark, src, target, now=1_700_000_000)
    rows = sorted((r.location or "", r.data, r.insert_date) for r in spark.read.parquet(target).collect())
    assert rows[0][0] == "" and json.loads(rows[0][1]) == {"k": [1, 2]}
    assert rows[1:] == [("A", "text", 1_700_000_000), ("B", None, 1_700_000_000)]


def test_reverse_geo_bad_line_is_all_null(spark, scratch):
    src = os.path.join(scratch, "revgeo")
    _write(os.path.join(src, "d/geo+1=x.json"),
           '{"city":"A","countryCode":"AAA","postalCode":"001","latitude":"1","longitude":"2","countryName":"N","api_timestamp":"9"}\n'
           '{"city":"B"\n\n')
    target = os.path.join(scratch, "orc")
    conversions.convert_reverse_geo(spark, src, target)
    rows = sorted((tuple(r) for r in spark.read.orc(target).collect()), key=repr)
    assert rows == [("9", "A", "AAA", "N", "1", "2", "001"), (None,) * 7]
    try:
        conversions.convert_reverse_geo(spark, src, target)
    except Exception as exc:
        assert "already exists" in str(exc).lower()
    else:
        raise AssertionError("an existing ORC target was overwritten")


def test_lines_of_objects_cut_into_ranges(spark, scratch):
    root = os.path.join(scratch, "bucket")
    rng = random.Random(1)
    texts = {"_big.csv": "".join("x" * rng.randrange(40) + rng.choice(["\n", "\r\n", "\n\n"]) for _ in range(300)),
             "d/.no end": "\ufeffa\nb\r\n\nlast", "one": "y" * 500, "feed": "\n", "none": "", "d/exact": "0123456\n" * 8}
    for name, text in texts.items():
        _write(os.path.join(root, name), text)
    want = {(name, n): line.removesuffix("\r") for name, text in texts.items() if text
            for n, line in enumerate(text.removeprefix("\ufeff").removesuffix("\n").split("\n"), start=1)}
    for range_bytes, read_bytes in ((8, 3), (64, 1000), (10_000, 7)):
        rows = read_lines(list_objects(spark, root), root, range_bytes, read_bytes).collect()
        assert len(rows) == len(want) and {(r.object_key, r.line_number): r.line for r in rows} == want


def test_hidden_names_and_blank_lines_count(spark, scratch):
    record = {"Country": "C", "Date": 1, "Type": "Deaths", "Count": 3}
    _write(os.path.join(scratch, "daily/_x.csv"), HEADER + "\n\n   \n1,01/31/2026\n")
    _write(os.path.join(scratch, "series/.x.json"), json.dumps(record) + "\n\n")
    _write(os.path.join(scratch, "travel/_d/.x.json"), json.dumps([{"location": "A", "data": "t"}]))
    _write(os.path.join(scratch, "travel/broken.json"), '[{"location": "A"')
    _write(os.path.join(scratch, "revgeo/_x"), '{"city": "A"}\n')
    out = os.path.join(scratch, "out")
    daily = conversions.convert_daily_reports(spark, f"{scratch}/daily", f"{out}/daily")
    assert sorted(((r.ID, r.Updated) for r in daily.collect()), key=repr) == [("   ", None), ("1", "01/31/2026"), (None, None)]
    conversions.convert_time_series(spark, f"{scratch}/series", f"{out}/series")
    assert [r.Country for r in spark.read.parquet(f"{out}/series").collect()] == ["C"]
    conversions.convert_travel_notices(spark, f"{scratch}/travel", f"{out}/travel")
    assert {(r.location, r.data) for r in spark.read.parquet(f"{out}/travel").collect()} == {("A", "t"), (None, None)}
    conversions.convert_reverse_geo(spark, f"{scratch}/revgeo", f"{out}/orc")
    assert [r.city for r in spark.read.orc(f"{out}/orc").collect()] == ["A"]


def test_spark_readers(spark, scratch):
    _write(os.path.join(scratch, "a.csv"), 'id,text\n1,"a ""b"", c"\n2\n')
    schema = T.StructType([T.StructField("i", T.StringType()), T.StructField("t", T.StringType())])
    assert [tuple(r) for r in files.read_csv(spark, f"{scratch}/a.csv", schema).collect()] == [("1", 'a "b", c'), ("2", None)]
    _write(os.path.join(scratch, "a.json"), '{"a": 1}\n[{"a": 2}, {"a": 3}]\n')
    assert sorted(r.a for r in files.read_json(spark, f"{scratch}/a.json").collect()) == [1, 2, 3]
    _write(os.path.join(scratch, "m.json"), '[{"a": 1},\n {"a":\n 2}]')
    assert sorted(r.a for r in files.read_json_multiline(spark, f"{scratch}/m.json").collect()) == [1, 2]
