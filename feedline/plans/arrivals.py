"""Arrival-driven ingestion: arrival notices choose which landed objects to convert.

A stream of notices is decoded into notified keys.  For each micro-batch,
keys of the landing bucket are looked up in the bucket as it is then; each
existing object not converted before is read by the conversion job of its
kind, and its rows are tagged with the object's key.  Missing objects are
reported, never failed on.  The stream checkpoint records which notices were
read; a ledger of converted keys makes sure a key notified again later is not
converted twice.  Every output of a micro-batch lands in a folder named by the
batch id and is replaced on a replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.functions.schemas import with_field
from feedline.functions.stamps import stamp_epoch
from feedline.plans import conversions
from feedline.plans.objects import LANDING_BUCKET, arrivals, kind_of, notified_objects
from feedline.sinks.files import write_parquet_stream
from feedline.sources.objects import existing_objects, list_objects
from feedline.streaming.controls import with_checkpoint, with_trigger
from feedline.session import materialize

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("n_notices", T.LongType()),
    T.StructField("first_received_at", T.TimestampType()),
    T.StructField("exists", T.BooleanType()),
    T.StructField("kind", T.StringType()),
])


# Per kind: which keys it converts, and the rows of its objects under a root, each with its object's key.
CONVERTERS: dict[str, tuple[Callable[[Column], Column], Callable[[DataFrame, str], DataFrame]]] = {
    "daily": (lambda key: key.endswith(".csv"), conversions.read_daily_reports),
    "series": (lambda key: F.lit(True),
               lambda objects, root: conversions.time_series_rows(conversions.read_time_series(objects, root), ["object_key"])),
    "travel": (lambda key: F.lit(True),
               lambda objects, root: stamp_epoch(conversions.read_travel_notices(objects, root).drop("place"))),
    "revgeo": (lambda key: F.lit(True),
               lambda objects, root: conversions.read_reverse_geo(objects, root).drop("line_number", "place")),
    "drops": (lambda key: key.endswith(".csv"), conversions.read_text_drops),
}


def accepted(kind: str = "kind", key: str = "object_key") -> Column:
    """Whether the job of an object's kind takes it."""
    takes = F.lit(False)
    for name, (accepts, _) in CONVERTERS.items():
        takes = takes | ((F.col(kind) == name) & accepts(F.col(key)))
    return F.coalesce(takes, F.lit(False))


def convert_objects(objects: DataFrame, root: str, output: str, batch: str) -> None:
    """Convert each object by the job of its kind, then enter it in the ledger of converted keys.

    ``objects`` holds ``object_key``, ``size`` and ``kind`` and must not change between
    reads.  Rows go to ``<kind>/<batch>`` under ``output`` and replace what an
    interrupted run of the same batch left there.
    """
    for kind in [row[0] for row in objects.select("kind").distinct().collect()]:
        rows = CONVERTERS[kind][1](objects.filter(F.col("kind") == kind), root)
        rows.write.mode("overwrite").parquet(f"{output}/{kind}/{batch}")
    objects.select("object_key").write.mode("overwrite").parquet(f"{output}/converted/{batch}")


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("object_key string, batch_id long").parquet(path)
    except AnalysisException:
        return None


def ingest_on_arrival_stream(spark: SparkSession, notices: DataFrame, bucket_root: str,
                             output: str, checkpoint: str, bucket: str = LANDING_BUCKET,
                             interval: str | None = None, drain: bool = False) -> StreamingQuery:
    """Convert each newly notified object once, by the job of its kind.

    ``notices`` is a stream with ``event_id``, ``received_at`` and ``body``.  Outputs
    under ``output``: ``<kind>/batch_id=N`` (converted rows with ``object_key``),
    ``arrivals`` (per-batch notice summary) and ``converted`` (the ledger of done keys).
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        notified = materialize(notified_objects(batch))
        named = notified.filter((F.col("bucket") == bucket) & F.col("object_key").isNotNull()).select("object_key").distinct()
        present = materialize(existing_objects(named, bucket_root))
        summary = materialize(arrivals(notified, present, bucket))
        summary.write.mode("overwrite").parquet(f"{output}/arrivals/batch_id={batch_id}")
        todo = summary.filter(F.col("exists") & accepted()).select("object_key", "kind").join(present, "object_key")
        done = _ledger(s, f"{output}/converted")
        if done is not None:
            todo = todo.join(done.filter(F.col("batch_id") != batch_id), "object_key", "left_anti")
        convert_objects(materialize(todo), bucket_root, output, f"batch_id={batch_id}")

    writer = notices.writeStream.foreachBatch(apply)
    return with_trigger(with_checkpoint(writer, checkpoint), interval, drain).start()


def backfill_missed(spark: SparkSession, bucket_root: str, output: str, prefix: str = "") -> None:
    """Convert the objects under ``prefix`` that no earlier run converted, such as those whose notice never came.

    The jobs, targets and ledger are those of ingest on arrival, so a notice that comes
    later converts nothing again, nor does a second backfill.  Backfills are batches with negative
    numbers.  A run takes the number after the last complete one, so it replaces what an
    interrupted backfill left.  Do not run it while the arrival stream runs.
    """
    done = _ledger(spark, f"{output}/converted")
    objects = list_objects(spark, bucket_root, prefix).select("object_key", "size", kind_of("object_key").alias("kind")).filter(accepted())
    number = -1
    if done is not None:
        objects = objects.join(done, "object_key", "left_anti")
        number = min(done.agg(F.min("batch_id")).first()[0] or 0, 0) - 1
    convert_objects(materialize(objects), bucket_root, output, f"batch_id={number}")


def converted_rows(spark: SparkSession, output: str, kind: str) -> DataFrame | None:
    """The converted rows of one kind, without what interrupted runs left; None before its first object."""
    try:
        rows = spark.read.parquet(f"{output}/{kind}")
    except AnalysisException:
        return None
    done = _ledger(spark, f"{output}/converted")
    return rows.limit(0) if done is None else rows.join(done, ["object_key", "batch_id"], "left_semi")


def converted_objects(spark: SparkSession, output: str) -> DataFrame:
    """Per converted object: its ``kind``, whether a backfill converted it, and its number of rows."""
    done = _ledger(spark, f"{output}/converted")
    counts = spark.createDataFrame([], "object_key string, n_rows long")
    for kind in CONVERTERS:
        rows = converted_rows(spark, output, kind)
        if rows is not None:
            counts = counts.union(rows.groupBy("object_key").agg(F.count("*").alias("n_rows")))
    return done.join(counts, "object_key", "left").select(
        "object_key", kind_of("object_key").alias("kind"), (F.col("batch_id") < 0).alias("backfilled"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def arrival_report(spark: SparkSession, output: str) -> DataFrame:
    """The notified keys over all micro-batches: one row per key."""
    per_batch = spark.read.schema(with_field(ARRIVAL_SCHEMA, "batch_id", T.LongType())).parquet(f"{output}/arrivals")
    return per_batch.groupBy("object_key").agg(
        F.min("uri").alias("uri"),
        F.sum("n_notices").alias("n_notices"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("exists").alias("exists"),
        F.first("kind").alias("kind"))


def ingest_new_files(spark: SparkSession, folder: str, fmt: str, schema: T.StructType, target: str,
                     checkpoint: str, pattern: str | None = None, options: dict[str, str] | None = None,
                     max_files_per_trigger: int | None = None, interval: str | None = None,
                     drain: bool = False) -> StreamingQuery:
    """Read each file that lands in ``folder`` once, as a file stream, tagging its
    rows with the file's path (``object_path``), and append them to ``target``.

    The checkpoint remembers which files were read, so a restart reads only new ones.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**dict(options or {}))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    rows = reader.load(folder)
    rows = rows.select("*", F.col("_metadata.file_path").alias("object_path"))
    return write_parquet_stream(rows, target, checkpoint, interval, drain)
