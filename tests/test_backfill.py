"""Backfills of landed objects, around an interrupted run and a notice that comes late."""

import json
import os

from feedline.plans import arrivals
from feedline.streaming.controls import drain


def test_backfill_and_late_notices_convert_each_object_once(spark, scratch):
    bucket, out, notices = f"{scratch}/bk", f"{scratch}/out", f"{scratch}/notices"
    # Objects and notices made up for the test.
    for key, body in {"drops/a.csv": "1,a\n", "drops/b.csv": "2,b\n3,bb\n", "drops/_c.csv": "", "series/s.json": "{}", "misc/x.csv": "1,x\n"}.items():
        os.makedirs(os.path.dirname(f"{bucket}/landing/{key}"), exist_ok=True)
        with open(f"{bucket}/landing/{key}", "w") as file:
            file.write(body)

    def arrive(number, key):
        body = json.dumps({"Records": [{"s3": {"bucket": {"name": "bk"}, "object": {"key": key}}}]})
        schema = "event_id long, received_at timestamp, body string"
        spark.createDataFrame([(number, None, body)], schema).write.mode("append").parquet(notices)
        drain(arrivals.ingest_on_arrival_stream(spark, spark.readStream.schema(schema).parquet(notices), bucket, out,
                                                f"{scratch}/checkpoint", bucket="bk", drain=True))

    arrive(1, "landing/drops/a.csv")
    # An interrupted backfill left rows but no entry in the ledger; then the notice of one of its objects came.
    spark.createDataFrame([("landing/drops/b.csv", "2", "b")], "object_key string, id string, text string").write.parquet(f"{out}/drops/batch_id=-1")
    arrive(2, "landing/drops/b.csv")
    expected = {("landing/drops/a.csv", "drops", False, 1), ("landing/drops/b.csv", "drops", False, 2),
                ("landing/drops/_c.csv", "drops", True, 0), ("landing/series/s.json", "series", True, 0)}
    for _ in range(2):
        arrivals.backfill_missed(spark, bucket, out)
        assert {tuple(r) for r in arrivals.converted_objects(spark, out).collect()} == expected
    arrive(3, "landing/series/s.json")
    assert {tuple(r) for r in arrivals.converted_objects(spark, out).collect()} == expected
    assert sorted(r.text for r in arrivals.converted_rows(spark, out, "drops").collect()) == ["a", "b", "bb"]
