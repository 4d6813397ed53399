"""Streams give the batch result however input falls into micro-batches, and a
restart on the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedline.functions.schemas import MESSAGE_SCHEMA
from feedline.plans import cases
from feedline.plans.common import decode_cases
from feedline.sources.topics import file_topic, read_topic_batch
from feedline.streaming.controls import drain

BASE = dt.datetime(2026, 4, 1, 12, 0, 0)


def _case(code, place, t_ms, confirmed):
    return json.dumps({"location": place, "country_code": code, "latitude": 1.0, "longitude": 2.0,
                       "confirmed": confirmed, "dead": 0, "recovered": 0, "velocity_confirmed": 0,
                       "velocity_dead": 0, "velocity_recovered": 0,
                       "updated_date": "2026-04-01 12:00:00.000000+00:00", "eventTimeLong": t_ms})


def _messages(n=40):
    """Case messages made up for the test: repeats, bad payloads, late records."""
    rows = []
    for i in range(n):
        t_ms = int((BASE + dt.timedelta(minutes=17 * i)).timestamp() * 1000)
        value = _case("aa" if i % 3 else " bb", f"place {i % 5}", t_ms, i).encode()
        if i % 11 == 0:
            value = b'{"location":"broken'
        broker = BASE + dt.timedelta(minutes=17 * i, seconds=5)
        if i % 13 == 0:
            broker += dt.timedelta(days=3)
        rows.append((None, bytearray(value), "cases", i % 3, i, broker, 0))
    rows += [rows[4], rows[9], rows[20]]
    return rows


def _write_files(spark, rows, folder, n_files):
    """Spread rows over numbered Parquet files, oldest file first, one per micro-batch."""
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("_f", F.col("offset") % n_files)
    for f in range(n_files):
        df.filter(F.col("_f") == f).drop("_f").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{f}"))
        for name in os.listdir(os.path.join(folder, f"part{f}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, f"part{f}", name), os.path.join(folder, f"m{f:03d}.parquet"))


def test_landing_stream_equals_batch_and_survives_restart(spark, scratch):
    rows = _messages()
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _write_files(spark, rows[:30], src, 2)
    topic = file_topic("cases", src, options={"maxFilesPerTrigger": "1"})
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(cases.land_cases(spark, topic, out, ck, drain=True))
    extra = os.path.join(scratch, "extra")
    os.makedirs(extra)
    _write_files(spark, rows[30:], extra, 1)
    os.replace(os.path.join(extra, "m000.parquet"), os.path.join(src, "m900.parquet"))
    drain(cases.land_cases(spark, topic, out, ck, drain=True))
    landed = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    batch = sorted(map(tuple, decode_cases(spark, read_topic_batch(spark, topic)).collect()), key=repr)
    assert landed == batch
    assert len(landed) == len(rows)


@pytest.mark.parametrize("method", ["ranges", "keys"])
def test_stream_dedupe_across_micro_batches(spark, scratch, method):
    rows = _messages()
    rows += [(None, bytearray(b"late copy"), "cases", 1, 70_000, BASE, 0)] * 2
    rows += [(None, bytearray(b"far offset"), "cases", 1, 10_000_000, BASE, 0)]
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _write_files(spark, rows, src, 4)
    topic = file_topic("cases", src, options={"maxFilesPerTrigger": "1"})
    out = os.path.join(scratch, "out")
    q = drain(cases.dedupe_stream(spark, topic, out, os.path.join(scratch, "ck"), method=method, drain=True))
    assert len(q.recentProgress) >= 4
    got = spark.read.schema(MESSAGE_SCHEMA).parquet(out)
    assert got.count() == len({(r[3], r[4]) for r in rows})
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()
    more = os.path.join(scratch, "more")
    os.makedirs(more)
    _write_files(spark, rows[:10] + [(None, bytearray(b"new"), "cases", 2, 99, BASE, 0)], more, 1)
    os.replace(os.path.join(more, "m000.parquet"), os.path.join(src, "m900.parquet"))
    drain(cases.dedupe_stream(spark, topic, out, os.path.join(scratch, "ck"), method=method, drain=True))
    assert spark.read.schema(MESSAGE_SCHEMA).parquet(out).count() == got.count() + 1


def _notice_file(spark, folder, name, rows):
    df = spark.createDataFrame(rows, "event_id long, received_at timestamp, body string")
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, part), os.path.join(folder, name))


def _notice(event_id, key):
    body = json.dumps({"Records": [{"s3": {"bucket": {"name": "bk"}, "object": {"key": key}}}]})
    return (event_id, BASE + dt.timedelta(minutes=event_id), body)


def test_arrivals_convert_each_object_once_across_restarts(spark, scratch):
    from feedline.plans import arrivals
    bucket = os.path.join(scratch, "bk")

    def put(key, body):
        os.makedirs(os.path.dirname(os.path.join(bucket, key)), exist_ok=True)
        with open(os.path.join(bucket, key), "w") as fh:
            fh.write(body)

    put("landing/drops/d1/a.csv", "1,alpha\n2,\n")
    put("landing/misc/x.txt", "other")
    notices_dir = os.path.join(scratch, "notices")
    os.makedirs(notices_dir)
    # Arrival notices made up for the test; one names an object that does not exist.
    _notice_file(spark, notices_dir, "n1.parquet", [_notice(1, "landing/drops/d1/a.csv"),
                                                    _notice(2, "landing/drops/d1/missing.csv")])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        stream = (spark.readStream.schema("event_id long, received_at timestamp, body string")
                  .option("pathGlobFilter", "*.parquet").parquet(notices_dir))
        drain(arrivals.ingest_on_arrival_stream(spark, stream, bucket, out, ck, bucket="bk",
                                                drain=True))
    run()
    # Both land after the first run; the second key looks like a pattern for the decoy beside it.
    put("landing/drops/d1/b.csv", "3,gamma\n")
    put("landing/drops/d1/c[1].csv", "4,delta\n")
    put("landing/drops/d1/c1.csv", "5,decoy\n")
    # One object of every other kind, under names that Spark's file readers would leave out.
    hidden = {"landing/daily/_r.csv": "header\n1,01/31/2026\n", "landing/series/.s.json": '{"Country": "C"}\n{"Country": null}\n',
              "landing/travel/_d/n.json": '[{"location": "A"},\n {"location": "B"}]', "landing/revgeo/_SUCCESS": '{"city": "X"}\n'}
    for key, body in hidden.items():
        put(key, body)
    _notice_file(spark, notices_dir, "n2.parquet", [_notice(3, "landing/drops/d1/a.csv"),
                                                    _notice(4, "landing/drops/d1/b.csv"),
                                                    _notice(6, "landing/drops/d1/c[1].csv"),
                                                    _notice(5, "landing/misc/x.txt"),
                                                    *[_notice(7 + i, key) for i, key in enumerate(hidden)]])
    run()
    run()
    converted = sorted((r.object_key, r.text or "") for r in spark.read.parquet(os.path.join(out, "drops")).collect())
    assert converted == [("landing/drops/d1/a.csv", ""), ("landing/drops/d1/a.csv", "alpha"),
                         ("landing/drops/d1/b.csv", "gamma"), ("landing/drops/d1/c[1].csv", "delta")]
    rows = {kind: spark.read.parquet(os.path.join(out, kind)) for kind in ("daily", "series", "travel", "revgeo")}
    assert [(r.object_key, r.ID, r.Updated) for r in rows["daily"].collect()] == [("landing/daily/_r.csv", "1", "01/31/2026")]
    assert [(r.object_key, r.Country) for r in rows["series"].collect()] == [("landing/series/.s.json", "C")]
    assert sorted((r.object_key, r.location) for r in rows["travel"].collect()) == [("landing/travel/_d/n.json", x) for x in "AB"]
    assert [(r.object_key, r.city) for r in rows["revgeo"].collect()] == [("landing/revgeo/_SUCCESS", "X")]
    done = spark.read.parquet(os.path.join(out, "converted")).select("object_key").collect()
    assert sorted(r.object_key for r in done) == sorted(
        [*hidden, "landing/drops/d1/a.csv", "landing/drops/d1/b.csv", "landing/drops/d1/c[1].csv"])
    report = {r.object_key: (r.n_notices, r.exists, r.kind) for r in arrivals.arrival_report(spark, out).collect()
              if r.object_key not in hidden}
    assert report == {"landing/drops/d1/a.csv": (2, True, "drops"), "landing/drops/d1/b.csv": (1, True, "drops"),
                      "landing/drops/d1/c[1].csv": (1, True, "drops"),
                      "landing/drops/d1/missing.csv": (1, False, "drops"), "landing/misc/x.txt": (1, True, "other")}


def test_text_drops_restart_reads_only_new_files(spark, scratch):
    from feedline.plans import conversions
    src = os.path.join(scratch, "drops", "d1")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write('1,"one, with comma"\n2,\n')
    topic = file_topic("drops", os.path.join(scratch, "topic"))
    ck = os.path.join(scratch, "ck")
    drain(conversions.publish_drops(spark, os.path.join(scratch, "drops", "*"), topic, ck, drain=True))
    with open(os.path.join(src, "b.csv"), "w") as fh:
        fh.write('3,"say ""hi"""\n')
    drain(conversions.publish_drops(spark, os.path.join(scratch, "drops", "*"), topic, ck, drain=True))
    got = sorted((r.value or "") for r in spark.read.schema("value string").parquet(topic.path).collect())
    assert got == ["", "one, with comma", 'say "hi"']


def test_quarantine_and_landing_partition_the_records(spark, sf_dir, scratch):
    topic = cases.case_topic(sf_dir)
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    drain(cases.land_with_quarantine(spark, topic, good, bad, os.path.join(scratch, "ck"), "earliest", drain=True))
    landed = spark.read.parquet(good).drop("batch_id")
    quarantined = spark.read.parquet(bad).drop("batch_id")
    everything = decode_cases(spark, read_topic_batch(spark, topic))
    fields = everything.columns
    assert landed.count() + quarantined.count() == everything.count()
    assert landed.exceptAll(everything).count() == 0
    left_out = everything.exceptAll(landed)
    assert left_out.count() == quarantined.count()
    assert left_out.filter(" OR ".join(f"`{c}` IS NOT NULL" for c in fields)).count() == 0


def test_refreshing_lookup_is_seen_from_the_next_batch(spark, scratch):
    rows = _messages()
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _write_files(spark, rows[:20], src, 1)
    lookup_path = os.path.join(scratch, "lookup")
    spark.createDataFrame([("aa", "Old name")], "country_code string, country_name string") \
        .write.mode("overwrite").parquet(lookup_path)
    topic = file_topic("cases", src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        drain(cases.enrich_with_fresh_lookup(spark, topic, lambda s: s.read.parquet(lookup_path), out, ck,
                                             drain=True))
    run()
    spark.createDataFrame([("aa", "New name")], "country_code string, country_name string") \
        .write.mode("overwrite").parquet(lookup_path)
    more = os.path.join(scratch, "more")
    os.makedirs(more)
    _write_files(spark, rows[20:], more, 1)
    os.replace(os.path.join(more, "m000.parquet"), os.path.join(src, "m900.parquet"))
    run()
    got = spark.read.parquet(out).filter("country_code = 'aa'").groupBy("batch_id").agg(
        F.collect_set("country_name").alias("names")).collect()
    assert {r.batch_id: sorted(r.names) for r in got} == {0: ["Old name"], 1: ["New name"]}


def test_new_files_are_read_once_and_tagged(spark, scratch):
    from feedline.functions.schemas import ID_TEXT_SCHEMA
    from feedline.plans.arrivals import ingest_new_files
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("1,one\n2,two\n")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(ingest_new_files(spark, folder, "csv", ID_TEXT_SCHEMA, out, ck, pattern="*.csv", drain=True))
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("3,three\n")
    drain(ingest_new_files(spark, folder, "csv", ID_TEXT_SCHEMA, out, ck, pattern="*.csv", drain=True))
    got = sorted((r.id, r.object_path.rsplit("/", 1)[-1]) for r in spark.read.parquet(out).collect())
    assert got == [("1", "a.csv"), ("2", "a.csv"), ("3", "b.csv")]


def test_relay_restart_resumes_after_committed_batches(spark, scratch):
    rows = _messages()
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _write_files(spark, rows[:25], src, 2)
    source = file_topic("cases", src)
    target = file_topic("relay", os.path.join(scratch, "relay"))
    ck = os.path.join(scratch, "ck")
    drain(cases.relay_topic(spark, source, target, ck, drain=True))
    more = os.path.join(scratch, "more")
    os.makedirs(more)
    _write_files(spark, rows[25:], more, 1)
    os.replace(os.path.join(more, "m000.parquet"), os.path.join(src, "m900.parquet"))
    drain(cases.relay_topic(spark, source, target, ck, drain=True))
    got = sorted(r.value for r in spark.read.schema("key string, value string").parquet(target.path).collect())
    assert got == sorted(bytes(r[1]).decode("utf-8", "replace") for r in rows)
