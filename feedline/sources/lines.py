"""Lines and whole documents of objects named by key.

Spark's file readers leave out names that start with ``_`` or ``.``, while an
object store has no hidden objects.  Here executors open each object by its key,
so every name counts.  Large objects are cut into ranges of bytes that tasks read
independently: a line belongs to the range that it begins in, and no task holds
more than a block of lines.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import materialize

RANGE_BYTES = 128 << 20
READ_BYTES = 4 << 20


def _line_blocks():
    # Runs on executors: self-contained, so it pickles by value and needs only pyarrow there.
    def line_blocks(file, start, end, read_bytes):
        """Lists of the lines that begin from ``start`` to before ``end``, without their line feeds."""
        place = max(start - 1, 0)  # of the first byte not handed back yet
        file.seek(place)
        parts, skip = [], start > 0
        while place < end:
            chunk = file.read(read_bytes)
            parts.append(chunk)
            if chunk and b"\n" not in chunk:
                continue
            lines = b"".join(parts).split(b"\n")
            parts = [lines.pop()]
            if not chunk and parts[0]:
                lines.append(parts[0])  # the last line may lack its line feed
            if skip and lines:
                place, skip = place + len(lines[0]) + 1, False
                lines = lines[1:]
            size = sum(map(len, lines)) + len(lines)
            if place + size > end:
                for n, line in enumerate(lines):
                    if place >= end:
                        lines = lines[:n]
                        break
                    place += len(line) + 1
            else:
                place += size
            yield lines
            if not chunk:
                break
    return line_blocks


def _reader(root: str, count_only: bool, read_bytes: int):
    line_blocks = _line_blocks()

    def read(batches):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for row in batch.to_pylist():
                number = row["before"]
                with filesystem.open_input_file(f"{base.rstrip('/')}/{row['object_key']}") as file:
                    for lines in line_blocks(file, row["start"], row["stop"], read_bytes):
                        if not count_only and lines:
                            if number == 0:
                                lines[0] = lines[0].removeprefix(b"\xef\xbb\xbf")
                            yield pa.RecordBatch.from_arrays([
                                pa.repeat(row["object_key"], len(lines)),
                                pa.array(range(number + 1, number + len(lines) + 1), pa.int64()),
                                pa.array([line.removesuffix(b"\r") for line in lines], pa.binary())],
                                ["object_key", "line_number", "line"])
                        number += len(lines)
                if count_only:
                    yield pa.RecordBatch.from_pydict({"object_key": [row["object_key"]], "start": [row["start"]], "n": [number]})
    return read


def _spread(rows: DataFrame, pieces: int) -> DataFrame:
    """``rows``, each of which stands for much work, dealt to enough tasks."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, pieces // 8))


def read_lines(objects: DataFrame, root: str, range_bytes: int = RANGE_BYTES, read_bytes: int = READ_BYTES) -> DataFrame:
    """Every line of the given objects: ``object_key``, ``line_number`` (from 1) and ``line``.

    ``objects`` holds ``object_key`` (relative to ``root``) and ``size``.  Lines end with
    LF or CR LF, which is removed, as is a byte-order mark.  Blank lines count.
    Only objects of more than one range are read twice, first to count their lines.
    """
    objects = materialize(objects.select("object_key", "size"))
    pieces = objects.agg(F.sum(F.ceil(F.col("size") / range_bytes))).first()[0] or 0
    ranges = objects.filter("size > 0").select("object_key", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start")).select(
        "object_key", "start", F.least("size", F.col("start") + range_bytes).alias("stop"), F.lit(0).cast("long").alias("before"),
        (F.col("size") > range_bytes).alias("cut"))
    whole = ranges.filter("not cut").drop("cut")
    cut = ranges.filter("cut").drop("cut")
    if not cut.isEmpty():
        counts = _spread(cut, pieces).mapInArrow(_reader(root, True, read_bytes), "object_key string, start long, n long")
        above = Window.partitionBy("object_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        numbered = materialize(counts.select("object_key", "start", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before")))
        whole = whole.unionByName(cut.drop("before").join(numbered, ["object_key", "start"]))
    lines = _spread(whole, pieces).mapInArrow(_reader(root, False, read_bytes), "object_key string, line_number long, line binary")
    return lines.withColumn("line", F.col("line").cast("string"))


def read_documents(objects: DataFrame, root: str) -> DataFrame:
    """The whole text of each object that is one document: ``object_key`` and ``document``."""
    def read(batches):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for key in batch.column("object_key").to_pylist():
                with filesystem.open_input_file(f"{base.rstrip('/')}/{key}") as file:
                    yield pa.RecordBatch.from_pydict({"object_key": [key], "document": [file.read().removeprefix(b"\xef\xbb\xbf")]})

    objects = materialize(objects.select("object_key"))
    rows = _spread(objects, objects.count()).mapInArrow(read, "object_key string, document binary")
    return rows.withColumn("document", F.col("document").cast("string"))
