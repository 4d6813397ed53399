"""Code that runs on executors pickles by value: a job works when only the
Spark driver can import this package, as on a cluster where it is not
installed on the workers."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))


def test_executor_code_needs_no_installed_package(tmp_path):
    script = textwrap.dedent(f"""
        import os, sys
        sys.path.insert(0, {REPO!r})
        from feedline.session import build_session
        from feedline.sources.objects import list_objects
        from feedline.operators.transfer import copy_objects
        from feedline.streaming.dedupe import first_deliveries
        from feedline.functions.schemas import MESSAGE_SCHEMA
        root = {str(tmp_path / "bucket")!r}
        for key in ["a/x.json", "b/y.json", "c/z.txt"]:
            os.makedirs(os.path.dirname(os.path.join(root, key)), exist_ok=True)
            open(os.path.join(root, key), "w").write(key)
        spark = build_session(master="local[2]", conf={{"spark.checkpoint.dir": {str(tmp_path / "ck")!r}}})
        listed = list_objects(spark, root)
        copied = copy_objects(listed, root, {str(tmp_path / "target")!r}).collect()
        src = {str(tmp_path / "topic")!r}
        rows = [(None, bytearray(b"v"), "t", 0, i % 3, None, 0) for i in range(6)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(src)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
        q = (first_deliveries(stream).writeStream.format("memory").queryName("firsts")
             .option("checkpointLocation", {str(tmp_path / "ck2")!r}).trigger(availableNow=True).start())
        q.awaitTermination()
        print("RESULT", listed.count(), sorted(r.status for r in copied),
              spark.sql("SELECT count(*) FROM firsts").first()[0])
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=str(tmp_path), env=env,
                         capture_output=True, text=True, timeout=600)
    line = [ln for ln in out.stdout.splitlines() if ln.startswith("RESULT")]
    assert line, out.stderr[-2000:]
    assert line[0] == "RESULT 3 ['copied', 'copied'] 3"
